"""Join and union helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit

from tillwise.sources.scratch import materialize

# Bloom filter sizing: one 64-bit word per KEYS_PER_WORD keys, capped at 32 MB.
KEYS_PER_WORD = 4
MAX_BLOOM_WORDS = 2**22


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(
    dfs: Iterable[DataFrame], keys: Sequence[str], measures: Iterable[str]
) -> DataFrame:
    """Sum measures by key across DataFrames, such as existing totals and their deltas."""
    return (
        union_by_name(dfs)
        .groupBy(*keys)
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )


def attach(
    rows: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using a null-safe, skew-tolerant join.

    A small ``lookup_df`` is broadcast once Spark knows its size. A large one is shuffled, and adaptive query execution
    (AQE) splits skewed partitions across tasks. AQE skips this for a plain join that shares its partitioning with an
    upstream or downstream aggregation on the same key. The null-safe comparison hashes differently, so this join always
    gets its own shuffles. Use it alongside such aggregations, and instead of a window partitioned by the key.
    """
    aliases = {key: f"_attached_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def flag_matching_keys(
    rows: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key exists in ``lookup_df``, which must have unique keys."""
    flagged_df = rows.join(
        lookup_df.select(key, lit(True).alias(flag_col)), key, "left"
    )
    return flagged_df.withColumn(flag_col, col(flag_col).isNotNull())


def build_bloom_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate for the keys in ``keys_df``, with a false positive rate of about 1%.

    Use it to pre-filter a large table before a shuffle join. Beyond roughly 16 million keys the size is capped and the
    false positive rate rises, but there are never false negatives. ``keys_df`` is read twice.
    """
    num_words = min(keys_df.count() // KEYS_PER_WORD + 1, MAX_BLOOM_WORDS)
    word_index = expr(f"INT(pmod(xxhash64({key}), {num_words}))")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, (hash({key}) >> {6 * probe}) & 63)" for probe in range(4)
        )
    )
    zero_words_df = keys_df.sparkSession.range(num_words).selectExpr(
        "INT(id) AS word", "0L AS bits"
    )
    words_df = (
        zero_words_df.union(keys_df.select(word_index, bit_mask))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bitmap = words_df.selectExpr(
        "sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return bitmap[word_index].bitwiseAND(bit_mask) == bit_mask


def build_duplicate_key_filter(rows: DataFrame, key: str) -> Column:
    """Build a Bloom filter of the duplicate keys in ``rows``. Only the keys are shuffled to find them."""
    return build_bloom_filter(
        materialize(rows.groupBy(key).count().filter("count > 1").select(key)), key
    )


def clustered(rows: DataFrame, key: str | list[str]) -> DataFrame:
    """Range-partition and sort by key so each output file has a narrow key range, letting scans and merges skip files."""
    columns = [key] if isinstance(key, str) else key
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)


def filter_to_key_range(
    existing_df: DataFrame, rows: DataFrame, column: str
) -> DataFrame:
    """Filter ``existing_df`` to the min/max range of ``column`` in ``rows``.

    The bounds are pushed down to the Parquet scan. IDs and dates follow load order, so most historical data is skipped.
    """
    if existing_df.isLocal():
        return existing_df
    return existing_df.filter(
        col(column).between(*rows.agg(F.min(column), F.max(column)).first())
    )


def matching(existing_df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return the records in ``existing_df`` whose key appears in ``rows``."""
    return filter_to_key_range(existing_df, rows, key).join(
        rows.select(key), key, "left_semi"
    )


def prune_dimension(dimension_df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a dimension table to the keys referenced by ``rows``.

    Outer-joining a few rows to a large dimension shuffles the whole dimension. Pruning it first only requires a scan.
    """
    return dimension_df.join(rows.select(key).distinct(), key, "left_semi")


def exclude_existing_keys(
    rows: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``.

    A direct anti join would shuffle all of ``existing_df``. Finding the matches first lets Spark broadcast ``rows``
    when it is small.
    """
    return rows.join(matching(existing_df, rows, key).select(key), key, "left_anti")
