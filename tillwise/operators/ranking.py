"""Exact ranks, running totals and medians over tables that are too large for one task.

A window without a partition key moves every row to a single task. These operators instead range-partition the rows,
number each partition independently, and add the total of the preceding partitions as an offset.

The range partitioner samples its input to find the boundaries, so the input is materialized to avoid computing it
twice. The partitioned output is also materialized, since recomputing it after an executor loss could move rows between
partitions.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tillwise.sources.scratch import materialize

# Up to this many distinct values, a column's median is computed on the driver from its value counts.
LOW_CARDINALITY_THRESHOLD = 10_000

# Accuracy for percentile_approx: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def _partition_offsets(partitioned_df: DataFrame, weight: Column) -> tuple[Column, int]:
    """Return the summed weight of a row's preceding partitions, and the total. Collects one value per partition."""
    weights = dict(partitioned_df.groupBy("_slice").agg(F.sum(weight)).collect())
    offsets = list(
        accumulate(
            (weights.get(index, 0) for index in range(max(weights, default=0) + 1)),
            initial=0,
        )
    )
    return (
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"),
        offsets[-1],
    )


def add_row_numbers(df: DataFrame, *order_by: Column | str) -> tuple[DataFrame, int]:
    """Add a 1-based ``position`` column in the given sort order, and return the result with its row count.

    The last sort column should be unique, to break ties and let a skewed value span multiple partitions.
    """
    partitioned_df = materialize(
        materialize(df)
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    offset, row_count = _partition_offsets(partitioned_df, lit(1))
    # The generated ID stores the partition ID in its upper bits and the row index within it in the lower 33.
    position = offset + expr("_row - shiftleft(BIGINT(_slice), 33) + 1")
    return (
        partitioned_df.withColumn("position", position).drop("_slice", "_row"),
        row_count,
    )


def get_row_at_position(
    df: DataFrame,
    row_count: int,
    position: int,
    measure_col: str,
    unique_col: str,
    max_collect_rows: int = LOW_CARDINALITY_THRESHOLD,
) -> Row:
    """Return the row at a 1-based ``position``, ordered by the numeric ``measure_col`` and then ``unique_col``.

    ``df`` should be materialized and contain ``row_count`` rows. Approximate percentiles bound the target value, so
    only the narrow range around it is ranked.
    """
    margin = 2 / SKETCH_ACCURACY + 1 / row_count
    percentiles = [
        max(position / row_count - margin, 0.0),
        min(position / row_count + margin, 1.0),
    ]
    lower_bound, upper_bound = df.agg(
        percentile_approx(measure_col, percentiles, SKETCH_ACCURACY)
    ).first()[0]
    candidates_df = df.filter(
        col(measure_col).between(lower_bound, upper_bound)
    ).select(measure_col, unique_col)
    position -= df.filter(col(measure_col) < lower_bound).count()
    if position <= max_collect_rows:
        return candidates_df.orderBy(measure_col, unique_col).take(position)[-1]
    return (
        add_row_numbers(candidates_df, measure_col, unique_col)[0]
        .filter(col("position") == position)
        .drop("position")
        .first()
    )


def compute_cumulative_counts(df: DataFrame, *columns: str) -> tuple[DataFrame, int]:
    """Return cumulative counts for each distinct combination of ``columns``, and the total row count.

    ``below`` counts the rows that sort before the combination, and ``through`` also includes its own rows. Values are
    pre-aggregated before any shuffle, so a skewed value costs no more than a rare one.
    """
    counts_df = materialize(df.groupBy(*columns).agg(F.count("*").alias("_rows")))
    partitioned_df = materialize(
        counts_df.repartitionByRange(*columns).withColumn(
            "_slice", spark_partition_id()
        )
    )
    offset, row_count = _partition_offsets(partitioned_df, col("_rows"))
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = partitioned_df.withColumn(
        "through", offset + F.sum("_rows").over(running_window)
    )
    return (
        cumulative_df.select(*columns, expr("through - _rows AS below"), "through"),
        row_count,
    )


def exact_median(
    df: DataFrame, column: str, max_collect_values: int = LOW_CARDINALITY_THRESHOLD
) -> float | None:
    """Return the exact median of a column's non-null values, or None if there are none.

    For an even count, the two middle values are averaged. Spark's built-in ``median`` gathers every distinct value in
    one task. This collects the value counts only if cardinality is low, and otherwise uses distributed cumulative counts.
    """
    values_df = df.select(col(column).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    value_counts = sorted(
        values_df.groupBy("value").count().limit(max_collect_values + 1).collect()
    )
    if not value_counts:
        return None
    if len(value_counts) <= max_collect_values:
        cumulative_counts = list(accumulate(count for _, count in value_counts))
        middle_values = [
            value_counts[bisect_left(cumulative_counts, rank)].value
            for rank in _middle_ranks(cumulative_counts[-1])
        ]
    else:
        cumulative_df, row_count = compute_cumulative_counts(values_df, "value")
        lower_rank, upper_rank = _middle_ranks(row_count)
        middle_values = [
            row.value
            for row in cumulative_df.filter(
                f"through >= {lower_rank} AND below < {upper_rank}"
            ).collect()
        ]
    return sum(middle_values) / len(middle_values)


def _middle_ranks(row_count: int) -> tuple[int, int]:
    return (row_count + 1) // 2, row_count // 2 + 1


def top_per_group(
    df: DataFrame, group_col: str, limit: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``limit`` rows per group in the given sort order, with their ``position``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the per-group limit in each task
    before the shuffle, so no task receives all of a large group. Above that, a salted first pass has the same effect.
    """

    def select_top_rows(input_df: DataFrame, *partition_by: Column | str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn("position", position).filter(
            col("position") <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = select_top_rows(df, group_col, pmod(xxhash64(*df.columns), lit(num_salts)))
    return select_top_rows(df, group_col)
