"""Tests comparing hash-prefix URL lookup with brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import read_rows
from tests.support import assert_rows
from tillwise.llm import jobs, url_filter
from tillwise.sources.scratch import create_local_table


def make_pages_df(spark, urls):
    pages_df = create_local_table(
        spark, enumerate(urls), {"page_id": "bigint", "url": "string"}
    )
    return pages_df.withColumns(
        dict.fromkeys(("host", "path", "verdict", "prefix"), lit("extra"))
    )


def brute_force_verdict(url: str | None, rules) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, tail = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + tail
    matching_rules = [
        (
            len(domain + path_prefix),
            verdict == "block",
            len(domain),
            domain + path_prefix,
            verdict,
        )
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


@pytest.mark.parametrize("prefix_bytes", [4, 1])
def test_edge_case_urls_match_brute_force_despite_hash_collisions(spark, prefix_bytes):
    rules = [
        *jobs.URL_RULES,
        ("block", "org", ""),
        ("allow", "org", "/e"),
        ("allow", "net", "/es/"),
    ]
    rules += [
        ("block", "a.com", "/"),
        ("allow", "com", "/en"),
        ("block", "com", "/en/a/b.html"),
    ]
    rules += [("block", f"filler{n}.test", "/") for n in range(600)]
    hosts = [
        "com",
        "example.com",
        "WWW.Example.COM",
        "x.www.example.com",
        "badexample.com",
        "a.com",
        "a.net",
        "É.org",
    ]
    hosts += [
        "",
        ".com",
        "example.com.",
        "example.com:80",
        "user@example.com",
        "a." * 3000 + "net",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/en/a/b.html5",
        "/es/x?u=http://b.com/",
        "?/en/",
        "#/fr/",
        "//fr/",
        "/\n",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        None,
        "",
        "example.com/en/",
        "://",
        urls[14],
        "ftp://a.net/fr/" + "x/" * 20_000,
    ]
    result_df = url_filter.apply_url_rules(
        make_pages_df(spark, urls),
        url_filter.create_rules_df(spark, rules),
        prefix_bytes=prefix_bytes,
    )
    assert_rows(
        result_df, [(n, *brute_force_verdict(url, rules)) for n, url in enumerate(urls)]
    )


def test_handles_invalid_rules_and_empty_tables(spark):
    invalid_rules = [
        (None, "com", "/"),
        ("allow", None, "/"),
        ("maybe", "com", "/"),
        ("allow", "co", "m/"),
    ]
    for rules in (invalid_rules, []):
        result_df = url_filter.apply_url_rules(
            make_pages_df(spark, ["http://a.com/"]),
            url_filter.create_rules_df(spark, rules),
            "block",
        )
        assert_rows(result_df, [(0, "a.com", "/", None, "block")])
    assert url_filter.apply_url_rules(
        make_pages_df(spark, []), url_filter.create_rules_df(spark, jobs.URL_RULES)
    ).isEmpty()


def test_job_matches_brute_force(spark, medium):
    expected = [
        (row["page_id"], *brute_force_verdict(row["url"], jobs.URL_RULES))
        for row in read_rows(medium, "pages")
    ]
    assert_rows(jobs.url_verdicts(spark, medium), expected)
