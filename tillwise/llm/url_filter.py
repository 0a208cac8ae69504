"""URL allowlist and blocklist filtering by hash prefix lookup.

Each URL is expanded into expressions, each a host suffix followed by a path prefix. These are joined to the rules with
the first four bytes of their SHA-256 as the join key. Matches are verified against the full digest, and the longest
matching rule takes precedence.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    conv,
    explode,
    left,
    lit,
    regexp_extract,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from tillwise.llm.corpus import broadcast_if_small
from tillwise.operators.relational import attach
from tillwise.sources.scratch import create_local_table

ALLOW, BLOCK = "allow", "block"
RULE_COLUMNS = {"verdict": "string", "host": "string", "path": "string"}

# Rule tables up to this size are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_RULES = 200_000

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of (verdict, host, path) rules."""
    return create_local_table(spark, rules, RULE_COLUMNS)


def _with_hash_prefix(
    df: DataFrame, host_col: str, path_col: str, digest_col: str, prefix_bytes: int
) -> DataFrame:
    hashed_df = df.withColumn(digest_col, sha2(concat(host_col, path_col), 256))
    return hashed_df.withColumn(
        "prefix",
        conv(substring(digest_col, 1, 2 * prefix_bytes), 16, 10).cast("bigint"),
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK)
        & (col("host") != "")
        & ~col("host").contains("/")
    )
    host = translate("host", UPPER, LOWER)
    path = coalesce("path", lit(""))
    normalized_rules = valid_rules.select(
        "verdict", host.alias("rule_host"), path.alias("rule_path")
    )
    return normalized_rules.filter(
        "rule_path = '' OR startswith(rule_path, '/')"
    ).distinct()


def _host_and_path_candidates(rules: DataFrame) -> tuple[Column, Column]:
    """Build arrays of the host suffixes and path prefixes that could match a rule, regardless of URL length.

    Path prefixes end after each slash up to the maximum rule depth, and at the length of each rule path that has no
    trailing slash.
    """
    max_labels, max_depth, extra_lengths = rules.selectExpr(
        "coalesce(max(size(split(rule_host, '[.]'))), 1)",
        "coalesce(max(regexp_count(rule_path, '/')), 0)",
        "collect_set(IF(endswith(rule_path, '/'), NULL, length(rule_path)))",
    ).first()
    suffixes = [
        substring_index("host", ".", -count) for count in range(1, max_labels + 1)
    ]
    lengths = [
        F.length(substring_index("path", "/", count)) + 1
        for count in range(1, max(max_depth, 1) + 1)
    ]
    prefixes = [left("path", length) for length in [*lengths, *map(lit, extra_lengths)]]
    return array_distinct(array(*suffixes)), array_distinct(array(*prefixes))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, best matching ``rule`` (host plus path) and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path follows the host, up to any query or fragment.
    Both are empty for a null URL or one without ``://``. A rule matches its host and all subdomains when the URL path
    starts with the rule's path. The longest rule takes precedence; ties go to block rules, then to the longer host. If
    no rule matches, ``rule`` is null and the verdict is ``default``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A null or empty path matches the whole host. Rules
    with a missing host, an unknown verdict or a path that does not start with a slash are ignored.
    """
    host, path = (
        coalesce(regexp_extract("url", HOST_AND_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed_urls = pages.select(
        "page_id", translate(host, UPPER, LOWER).alias("host"), path.alias("path")
    )
    rules = _prepare_rules(rules)
    suffixes, prefixes = _host_and_path_candidates(rules)

    distinct_urls = parsed_urls.select("host", "path").distinct()
    expressions = distinct_urls.withColumn("suffix", explode(suffixes)).withColumn(
        "start", explode(prefixes)
    )
    hashed_rules = broadcast_if_small(
        _with_hash_prefix(rules, "rule_host", "rule_path", "rule_digest", prefix_bytes),
        MAX_BROADCAST_RULES,
    )
    candidates = _with_hash_prefix(
        expressions, "suffix", "start", "digest", prefix_bytes
    ).join(hashed_rules, "prefix")

    rule = concat("rule_host", "rule_path")
    is_block = col("verdict") == BLOCK
    precedence = struct(
        F.length(rule), is_block, F.length("rule_host"), rule.alias("rule"), "verdict"
    )
    verified_match = when(col("digest") == col("rule_digest"), precedence)
    best_matches = candidates.groupBy("host", "path").agg(
        F.max(verified_match).alias("winner")
    )
    return attach(parsed_urls, best_matches, "host", "path").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )
