"""Sample tables for tests. All people, addresses and sales are synthetic, and invalid values are intentional."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from math import inf, nan

from tillwise.operators.personas import AT_RISK, LOYAL, NEW, PERSONAS, VIP

MODEL_TABLES = {
    "model_features": [
        ("monetary", 600.0, 900.0, 0.6, 0.3),
        ("recency", 120.0, 150.0, -0.5, 0.9),
        ("frequency", 12.0, 20.0, 0.62, 0.31),
    ],
    "model_centroids": [
        (7, VIP, -0.7, 2.0, 2.0),
        (2, AT_RISK, 1.8, -0.5, -0.5),
        (5, NEW, -0.3, -0.4, -0.5),
        (3, LOYAL, -0.5, 0.3, 0.4),
    ],
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  Two  Spaces ",
    'Say "Hi", twice',
    '"',
    "Back\\slash \\",
    '\\"',
    "Line\nBreak",
    "Return\r\nFeed",
    "Lone\rReturn",
    "Tab\tInside",
    "# not a comment",
    "null",
    "Åsa Ünal",
    "ЖАННА Ли",
    "名前 🛒",
    "long " * 1500,
]
SEGMENTS = [
    *PERSONAS,
    *PERSONAS,
    "Unsegmented",
    None,
    "",
    "vip champions",
    "Loyal Customers ",
]
CATEGORIES = ["Bath", "Bath", "Bath", "bath", "Bath ", "Toys, Games", "Café", ""]
PRICES = [0.1, 0.335, 1.005, 2.675, 19.99, 10 / 3, 250.0, 0.0]
BAD_DATES = [
    None,
    "",
    "unknown",
    "2026-02-30",
    "0000-00-00",
    "0000-01-01",
    "2026-03",
    "17/03/2026",
    "2026-3-1 00",
    " 2026-03-01",
]
PERIOD_START_DATES = [
    date(2023, 12, 25),
    date(2024, 2, 20),
    date(2024, 12, 20),
    date(2025, 2, 10),
]


def _simulate_raw_extract(rows: list[tuple], rng: random.Random) -> list[tuple]:
    """Append non-contiguous row numbers, add duplicates and shuffle. One row makes up about a third of the result."""
    numbered_rows = [(*row, 5000 * index - 9000) for index, row in enumerate(rows)]
    extract_rows = (
        numbered_rows
        + rng.sample(numbered_rows, len(rows) // 10)
        + [numbered_rows[3]] * (len(rows) // 2)
    )
    rng.shuffle(extract_rows)
    return extract_rows


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Build a small dataset with many ties, half cents, gaps, orphan rows and unusual strings, plus skewed keys."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def skewed_key(hot_key, keys):
        return hot_key if rng.random() < 1 / 3 else choice(keys)

    def random_date() -> date:
        return choice(PERIOD_START_DATES) + timedelta(choice(range(40)))

    def random_date_string() -> str | None:
        return (
            choice(BAD_DATES)
            if rng.random() < 0.15
            else f"{random_date()}{choice(['', '', ' 14:05:09', 'T23:59:59Z'])}"
        )

    def make_email(customer_id: int) -> str:
        return f"user{customer_id}@example.com"

    near_duplicate_emails = {
        50: "USER1@example.com",
        51: " user1@example.com ",
        52: "User2@example.com",
        53: "",
        54: " ",
    }
    pca_values = [None, nan, inf, -0.1, -0.25, 0.0, 0.24, 0.25, 3.5, 0.1, 0.2]
    customers = [
        (
            n,
            choice(EDGE_CASE_TEXTS),
            near_duplicate_emails.get(n, make_email(n)),
            choice(SEGMENTS),
            random_date(),
            choice(pca_values),
            choice(pca_values),
        )
        for n in range(-2, 80)
    ] + [(90, "Never Bought", make_email(90), "Prospects", random_date(), None, None)]
    products = [
        (n, choice(EDGE_CASE_TEXTS), choice(CATEGORIES), choice(PRICES))
        for n in range(40)
    ] + [(60, "Rack", "Unsold", 9.5)]

    sales = []
    for index in range(900):
        units, product = choice([1, 1, 1, 2, 2, 3, 12, 0, -1]), skewed_key(1, range(43))
        price = products[product % 40][3] if rng.random() < 0.8 else choice(PRICES)
        sales.append(
            (
                2**33 + 3 * index,
                skewed_key(5, range(-4, 45)),
                product,
                units,
                units * price,
                random_date(),
            )
        )
    sales += [(n, n, 2, 1, 1.005, date(2024, 1, 31)) for n in range(45, 70)]

    units = [None, nan, inf, -inf, 1.0, 1.0, 1.5, 2.0, 2.9, 7.0, 0.0, -1.75]
    raw_sales = [
        (
            maybe_null(2**33 + choice(range(2600, 2900))),
            maybe_null(skewed_key(5, range(120))),
            maybe_null(skewed_key(1, range(58))),
            choice(units),
            choice([None, nan, 5.0]),
            random_date_string(),
            datetime(2025, 3, 1, 23, 59, 59, 999999)
            + timedelta(hours=choice(range(0, 500, 12))),
        )
        for _ in range(500)
    ]
    raw_customers = [
        (
            maybe_null(n),
            maybe_null(choice(EDGE_CASE_TEXTS)),
            maybe_null(make_email(choice([n, n, n, n + 1, 500]))),
            choice(["Unsegmented", None, ""]),
            random_date_string(),
        )
        for n in rng.choices(range(120), k=200)
    ] + [(*customer[:3], None, str(customer[4])) for customer in customers[10:15]]
    raw_prices = [*PRICES, -2.0, None, nan, inf]
    raw_products = [
        (
            maybe_null(n),
            maybe_null(choice(EDGE_CASE_TEXTS)),
            maybe_null(choice(CATEGORIES)),
            choice(raw_prices),
        )
        for n in rng.choices(range(55), k=110)
    ] + [
        (56, "Free", "Priceless", None),
        (57, "Shelf", "Unsold", nan),
        products[1],
        products[7],
    ]

    return {
        "dim_customers": customers,
        "dim_products": products,
        "fact_sales": sales,
        "raw_customers": _simulate_raw_extract(raw_customers, rng),
        "raw_products": _simulate_raw_extract(raw_products, rng),
        "raw_sales": _simulate_raw_extract(raw_sales, rng),
        **MODEL_TABLES,
    }


def make_sales_from_profiles(
    profiles: Iterable[tuple[int, int, float]],
    product: int = 1,
    first_customer: int = 0,
) -> list[tuple]:
    """Build sales for consecutive customers from (recency, frequency, monetary) profiles. Assumes minimum recency 1."""
    return [
        (
            customer_id * 1000 + n,
            customer_id,
            product,
            1,
            0.0 if n else monetary,
            date(2026, 1, 1) - timedelta(recency),
        )
        for customer_id, (recency, frequency, monetary) in enumerate(
            profiles, first_customer
        )
        for n in range(frequency)
    ]


def make_clustered_profiles(num_customers: int = 400) -> list[tuple[int, int, float]]:
    """Build RFM profiles with customer i near the centroid of ``PERSONAS[i % 4]``."""
    centroids = [(2, 40, 70_000), (20, 20, 20_000), (60, 4, 2_000), (250, 3, 1_500)]
    jitter = [(i % 3 - 1, i % 5 - 2, 10 * (i % 7 - 3)) for i in range(num_customers)]
    return [
        tuple(map(sum, zip(centroids[i % 4], jitter[i], strict=True)))
        for i in range(num_customers)
    ]


def make_worked_example() -> dict[str, list[tuple]]:
    """Build raw extracts small enough to verify by hand, with one missing price and one missing quantity."""
    received_at = datetime(2025, 3, 2, 9, 30)
    return {
        "raw_customers": [
            (1, "Ann Lee", "ann.lee@example.com", VIP, "2025-01-05", 1),
            (2, "Bo Park", "bo.park@example.com", LOYAL, "2025-01-20", 2),
            (3, "Cy Roy", "cy.roy@example.com", LOYAL, "2025-01-28", 3),
            (4, "Di Wu", "di.wu@example.com", "Unsegmented", "2025-02-10", 4),
        ],
        "raw_products": [
            (1, "A one", "A", 10.0, 1),
            (2, "A two", "A", 30.0, 2),
            (3, "A three", "A", None, 3),
            (4, "B one", "B", 5.0, 4),
            (5, "B two", "B", 7.0, 5),
        ],
        "raw_sales": [
            (1, 1, 1, 1.0, None, "2025-01-10", received_at, 1),
            (2, 1, 2, 4.0, None, "2025-02-15", received_at, 2),
            (3, 1, 3, nan, None, "2025-03-01 10:00:00", received_at, 3),
            (4, 2, 4, 1.0, 99.0, "2025-01-25", received_at, 4),
            (5, 3, 3, 2.0, None, "2025-02-15", received_at, 5),
        ],
    }
