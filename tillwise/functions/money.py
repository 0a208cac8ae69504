"""Exact monetary sums that are independent of row order.

Amounts are stored as doubles. Floating-point sums depend on how the input is partitioned, which can change half-cent
rounding or break a tie; casting every row to a decimal is exact but several times slower. Instead, each amount is
split into whole cents and a remainder in units of 1e-10. Both parts are integers, which doubles sum exactly (up to
90 trillion dollars, and to 16 significant digits beyond that), and they are recombined once per group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, format_number, lit, translate


def _split_sum_exprs(amount: str) -> tuple[str, str]:
    cents = f"rint(({amount}) * 100)"
    return f"sum({cents})", f"sum(rint((({amount}) - {cents} / 100) * 1e10))"


def total(amount: str) -> Column:
    """Sum a column or SQL expression as a double. Return null for empty input."""
    cents, remainder = _split_sum_exprs(amount)
    return expr(f"({cents} + {remainder} / 1e8) / 100")


def exact_total(amount: str) -> Column:
    """Sum amounts as a decimal with scale 10, for subtotals that are re-aggregated before rounding."""
    cents, remainder = _split_sum_exprs(amount)
    dollars = f"CAST({cents} AS DECIMAL(29, 0)) * 0.01"
    return expr(
        f"CAST({dollars} AS DECIMAL(37, 10)) + CAST({remainder} AS DECIMAL(26, 0)) * 0.0000000001"
    )


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to two decimals, half away from zero, and cast it to double."""
    return F.round(amount, 2).cast("double")


def _rounded_ratio(numerator: str, denominator: str, factor: int) -> Column:
    """Compute ``factor * numerator / denominator`` to two decimals, using integer division to avoid rounding twice."""
    abs_numerator, abs_denominator = (
        f"CAST(abs({amount}) AS DECIMAL(30, 10))" for amount in (numerator, denominator)
    )
    hundredths = f"({abs_numerator} * {200 * factor} + {abs_denominator}) DIV nullif(2 * {abs_denominator}, 0)"
    return expr(
        f"BIGINT(sign({numerator}) * sign({denominator})) * ({hundredths}) / 100"
    )


def rounded_mean(exact_sum: str, count: str) -> Column:
    """Return ``exact_sum / count`` rounded half away from zero to two decimals, or null if the count is zero."""
    return _rounded_ratio(exact_sum, count, 1)


def percentage(exact_part: str, exact_whole: str) -> Column:
    """Return the percentage of the total, rounded half away from zero to two decimals, or null if the total is zero."""
    return _rounded_ratio(exact_part, exact_whole, 100)


def format_dollars(amount: Column, *, commas: bool) -> Column:
    """Format a decimal like ``$1,234.50`` or ``$-3.10``, with half-even rounding, regardless of locale."""
    formatted = format_number(amount, 2)
    return concat(lit("$"), formatted if commas else translate(formatted, ",", ""))
