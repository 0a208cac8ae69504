"""Date parsing and monthly bucketing, independent of the current time and time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_format, datediff, expr, trunc

# Reject '2026-03', '2026-3-1' and year 0, all of which Spark's cast would accept.
ISO_DATE_PATTERN = "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_iso_date(column: str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any time component. Return null if there is no valid date."""
    return expr(
        f"IF({column} RLIKE '{ISO_DATE_PATTERN}', try_cast(left({column}, 10) AS DATE), NULL)"
    )


def truncate_to_month(date_col: Column | str) -> Column:
    """Return the first day of the month. Group by this before formatting, because formatting every row is slow."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def calendar_months_between(end: str, start: str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return expr(f"12 * (year({end}) - year({start})) + month({end}) - month({start})")


def recency(last_sale: Column | str, as_of: Column | str) -> Column:
    """Return the days from a customer's last sale to the day after ``as_of``, so a sale on ``as_of`` gives 1."""
    return (datediff(as_of, last_sale) + 1).cast("long")
