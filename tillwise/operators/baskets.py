"""Market basket analysis: exact product pair counts for baskets of any size.

A basket is the set of distinct products that one customer bought on one day. Enumerating pairs is quadratic in basket
size, so a single trade account could dominate the job. The work is split into three cases that cover every pair:

* Regular baskets have a bounded size, so their pairs are counted by an aggregation that is linear in the sales.
* Bulk baskets are never exploded into pairs. For products in many bulk baskets, the co-occurrence matrix is split into
  fixed-size tiles; each task counts one tile and emits only the cells that meet the support threshold. A skewed tile
  is salted by basket across several tasks, and the threshold is applied after their partial counts are summed.
* A product in only a few bulk baskets cannot form a frequent pair without regular baskets, so its bulk baskets are
  probed only for the candidate pairs found in regular baskets.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    least,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillwise.operators.kernels import count_frequent_cells
from tillwise.operators.ranking import add_row_numbers
from tillwise.operators.relational import sum_by_key, attach, union_by_name
from tillwise.sources.scratch import materialize

BASKET_KEY = ["customer_id", "sale_date"]
PAIR_KEY = ["product_a", "product_b"]
TILE_KEY = ["band_a", "band_b"]

# Maximum line items in a regular basket, and products per tile side. At this size a tile's counters take 32 MB.
MAX_REGULAR_BASKET_SIZE = 64
TILE_SIDE = 2048

# Target cell increments per task (a few seconds of work). Each basket adds overhead equal to about 1,000 increments.
WORK_PER_TASK = 2**27
WORK_PER_BASKET = 1000


def find_frequent_pairs(
    sales: DataFrame,
    min_baskets: int = 5,
    max_regular_size: int = MAX_REGULAR_BASKET_SIZE,
    tile_side: int = TILE_SIDE,
    work_per_task: int = WORK_PER_TASK,
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their basket count and lift.

    The remaining parameters only control how the work is partitioned and do not affect the result.
    """
    lines = sales.filter("units_sold > 0").select(*BASKET_KEY, "product_id")
    bulk_keys, total_baskets = _find_bulk_baskets(lines, max_regular_size)
    if bulk_keys.isEmpty():
        pair_counts = _count_regular_pairs(lines)
    else:
        bulk_items = materialize(
            attach(lines, bulk_keys, *BASKET_KEY, how="left_semi").distinct()
        )
        bulk_support = materialize(
            bulk_items.groupBy("product_id").agg(count("*").alias("held_by"))
        )
        regular_pairs = materialize(
            _with_basket_counts(
                _count_regular_pairs(
                    attach(lines, bulk_keys, *BASKET_KEY, how="left_anti")
                ),
                bulk_support,
            )
        )
        both_frequent = least("held_by_a", "held_by_b") >= min_baskets
        frequent_products = bulk_support.filter(col("held_by") >= min_baskets)
        tiled_counts = _count_pairs_by_tile(
            regular_pairs.filter(both_frequent),
            bulk_items,
            frequent_products,
            min_baskets,
            tile_side,
            work_per_task,
        )
        pair_counts = union_by_name(
            [
                tiled_counts,
                _count_pairs_by_probing(
                    regular_pairs.filter(~both_frequent), bulk_items, min_baskets
                ),
            ]
        )

    # Self-pairs give the number of baskets that contain each product.
    frequent_pairs = materialize(pair_counts.filter(col("baskets") >= min_baskets))
    product_support = frequent_pairs.filter("product_a = product_b").drop("product_b")
    pairs = _with_basket_counts(
        frequent_pairs.filter("product_a < product_b"), product_support
    )
    return pairs.selectExpr(
        *PAIR_KEY,
        "baskets",
        f"baskets * {total_baskets}D / held_by_a / held_by_b AS lift",
    )


def _find_bulk_baskets(
    lines: DataFrame, max_regular_size: int
) -> tuple[DataFrame, int]:
    """Return the keys of baskets with more than ``max_regular_size`` lines and the total basket count, in one pass."""
    basket_sizes = lines.groupBy(*BASKET_KEY).agg(count("*").alias("lines"))
    bulk_key = when(col("lines") > max_regular_size, struct(*BASKET_KEY)).alias("bulk")
    counts = materialize(basket_sizes.groupBy(bulk_key).count())
    return (
        counts.filter("bulk IS NOT NULL").select("bulk.*"),
        counts.agg(F.sum("count")).first()[0] or 0,
    )


def _with_basket_counts(pairs: DataFrame, product_support: DataFrame) -> DataFrame:
    """Add each product's basket count as ``held_by_a`` and ``held_by_b``, defaulting to 0."""
    for side in "ab":
        pairs = pairs.join(
            product_support.toDF(f"product_{side}", f"held_by_{side}"),
            f"product_{side}",
            "left",
        )
    return pairs.fillna(0, ["held_by_a", "held_by_b"])


def _count_regular_pairs(lines: DataFrame) -> DataFrame:
    """Count pairs in baskets already known to be within the size limit, aggregating map-side before the shuffle."""
    return (
        lines.repartition(*BASKET_KEY)
        .groupBy(*BASKET_KEY)
        .agg(expr("sort_array(collect_set(product_id)) AS products"))
        .selectExpr("products", "posexplode(products) AS (place, product_a)")
        .selectExpr(
            "product_a",
            "explode(slice(products, place + 1, size(products))) AS product_b",
        )
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("baskets"))
    )


def _count_pairs_by_probing(
    regular_pairs: DataFrame, bulk_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Return total counts for pairs that can meet the threshold by probing the rarer product's bulk baskets."""
    candidates = regular_pairs.filter(
        expr("baskets + least(held_by_a, held_by_b)") >= min_baskets
    )
    bulk_matches = (
        candidates.selectExpr(
            *PAIR_KEY, "IF(held_by_a <= held_by_b, product_a, product_b) AS product_id"
        )
        .join(bulk_items, "product_id")
        .withColumn(
            "product_id", expr("IF(product_id = product_a, product_b, product_a)")
        )
        .join(bulk_items, [*BASKET_KEY, "product_id"], "left_semi")
        .selectExpr(*PAIR_KEY, "1L AS baskets")
    )
    return (
        union_by_name([candidates.select(*PAIR_KEY, "baskets"), bulk_matches])
        .groupBy(*PAIR_KEY)
        .agg(F.sum("baskets").alias("baskets"))
    )


def _remap_product_ids(pairs: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Remap both product ids of each pair using an (old, new) lookup table, putting the lower new id first."""
    return (
        pairs.join(id_mapping.toDF("product_a", "one"), "product_a")
        .join(id_mapping.toDF("product_b", "other"), "product_b")
        .selectExpr(
            "least(one, other) AS product_a",
            "greatest(one, other) AS product_b",
            "baskets",
        )
    )


def partition_tiles(
    basket_blocks: DataFrame, cell_counts: DataFrame, work_per_task: int
) -> DataFrame:
    """Union and salt the tile records, adding the tile's bucket count (``shares``) and the record's salt (``share``)."""
    tile_costs = basket_blocks.groupBy(*TILE_KEY).agg(
        expr(f"sum(size(rows) * size(columns) + {WORK_PER_BASKET}) AS work")
    )
    skewed_tiles = materialize(
        tile_costs.selectExpr(
            *TILE_KEY, f"ceil(work / {work_per_task}) AS shares"
        ).filter("shares > 1")
    )
    records = attach(
        union_by_name([basket_blocks, cell_counts]), skewed_tiles, *TILE_KEY
    ).fillna({"shares": 1})
    return records.withColumn(
        "share", pmod(xxhash64(*BASKET_KEY, "cell"), "shares")
    ).drop(*BASKET_KEY)


def _count_pairs_by_tile(
    regular_pairs: DataFrame,
    bulk_items: DataFrame,
    frequent_products: DataFrame,
    min_baskets: int,
    tile_side: int,
    work_per_task: int,
) -> DataFrame:
    """Return the frequent pairs among ``frequent_products``, summing their bulk and regular basket counts.

    Products are indexed and split into bands of ``tile_side``; a tile is a pair of bands. Each tile streams the basket
    items in its two bands, so memory use is independent of the number of baskets.
    """
    ranked, _ = add_row_numbers(frequent_products, desc("held_by"), "product_id")
    product_indices = ranked.selectExpr("product_id", "position - 1 AS number")
    basket_bands = materialize(
        bulk_items.join(product_indices, "product_id")
        .groupBy(*BASKET_KEY, expr(f"number DIV {tile_side} AS band"))
        .agg(expr(f"sort_array(collect_list(SMALLINT(number % {tile_side}))) AS slots"))
    )
    basket_blocks = (
        basket_bands.toDF(*BASKET_KEY, "band_a", "rows")
        .join(basket_bands.toDF(*BASKET_KEY, "band_b", "columns"), BASKET_KEY)
        .filter("band_a <= band_b")
    )
    cell_counts = _remap_product_ids(regular_pairs, product_indices).selectExpr(
        f"product_a DIV {tile_side} AS band_a",
        f"product_b DIV {tile_side} AS band_b",
        f"product_a % {tile_side} * {tile_side} + product_b % {tile_side} AS cell",
        "baskets AS count",
    )

    def count_tile_pairs(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        band_a, band_b, num_buckets, _ = (part.as_py() for part in key)
        rows, columns, counts = count_frequent_cells(
            batches, tile_side, min_baskets if num_buckets == 1 else 1
        )
        pairs = {
            "product_a": band_a * tile_side + rows,
            "product_b": band_b * tile_side + columns,
        }
        yield pa.record_batch(pairs | {"baskets": counts})

    # Tiles are small but CPU-intensive, so set the partition count explicitly to stop AQE coalescing them by size.
    num_partitions = int(
        bulk_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partial_counts = (
        partition_tiles(basket_blocks, cell_counts, work_per_task)
        .repartition(num_partitions, *TILE_KEY, "shares", "share")
        .groupBy(*TILE_KEY, "shares", "share")
        .applyInArrow(
            count_tile_pairs, "product_a bigint, product_b bigint, baskets bigint"
        )
    )
    frequent_pairs = sum_by_key(
        [partial_counts.filter("product_a <= product_b")], PAIR_KEY, ["baskets"]
    ).filter(col("baskets") >= min_baskets)
    return _remap_product_ids(
        frequent_pairs, product_indices.select("number", "product_id")
    )
