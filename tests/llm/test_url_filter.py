"""Tests for URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, when

from raincheck.llm import queries, sql
from raincheck.llm.url_filter import HostRule, TermBlocklist, classify_urls
from raincheck.operators.frames import create_local_dataframe
from tests.llm.corpora import assert_matches_corpus_sql
from tests.support import collect_rows


def run_url_filter(spark, urls, *columns, **options):
    pages_df = create_local_dataframe(
        spark, enumerate(urls), "page_id long, url string"
    )
    conflicting_columns_df = pages_df.withColumns(
        {name: lit(1) for name in ("host", "path", "rule", "verdict")}
    )
    return [
        row[1:]
        for row in collect_rows(
            classify_urls(conflicting_columns_df, **options), "page_id", *columns
        )
    ]


def test_parses_host_and_path_and_applies_rules(spark):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "https://example.org?x=/es/": ("example.org", "", None, "allow"),
        "https://WWW.Example.ORG/es/1?q#f": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://a.b.c.example.org/en/19": (
            "a.b.c.example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "https://É.com/de/\nx#://y": ("É.com", "/de/\nx", "com/de/", "block"),
        "https://com:80/de/": ("com:80", "/de/", None, "allow"),
        "https://example.com/fr/porn": ("example.com", "/fr/porn", "com/fr/", "allow"),
        "https://example.com/it/porn": ("example.com", "/it/porn", None, "block"),
    }
    result = run_url_filter(
        spark, expected, "host", "path", "rule", "verdict", rules=queries.SITE_RULES
    )
    assert result == list(expected.values())


def test_terms_match_on_word_boundaries_and_soft_terms_block_only_in_combination(spark):
    expected = {
        "http://essex.example/xxxl/pornography-law": ("allow", 0, 0),
        "http://example.net/XXX2": ("block", 1, 0),
        "http://example.net/?q=%70orn": ("block", 1, 0),
        "http://online-casino.example/": ("block", 1, 1),
        "http://casino.example/casino/casino": ("allow", 0, 3),
        "http://casino.example/jackpot": ("block", 0, 2),
        "http://example.net/free/bonus": ("allow", 0, 2),
        "http://example.net/" + "a/" * 200_000 + "warez": ("block", 1, 0),
    }
    assert run_url_filter(
        spark, expected, "verdict", "strict_hits", "soft_hits"
    ) == list(expected.values())


def test_block_rule_wins_length_tie_and_empty_blocklist_allows(spark):
    rules = [HostRule("allow", "a.net"), HostRule("block", "net", "/xy")]
    urls = ["x://a.net/xy", "x://b.com/porn"]
    assert run_url_filter(
        spark, urls, "verdict", rules=rules, vocabulary=TermBlocklist([], {})
    ) == [("block",), ("allow",)]
    with pytest.raises(ValueError, match="verdict"):
        run_url_filter(spark, urls, rules=[HostRule("deny", "net")])


def test_host_matching_is_case_insensitive(spark):
    rules = [HostRule("block", "Shop.Example")]
    assert run_url_filter(
        spark, ["x://www.shop.EXAMPLE/a"], "rule", "verdict", rules=rules
    ) == [("Shop.Example/", "block")]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages_df = create_local_dataframe(
        spark, [(None, "x://a"), (1, "x://b"), (1, "x://b")], "page_id long, url string"
    )
    assert collect_rows(classify_urls(pages_df), "page_id", "host") == [
        (None, "a"),
        (1, "b"),
        (1, "b"),
    ]
    assert run_url_filter(spark, []) == []


def test_query_matches_reference_sql(spark, medium_data):
    result_df = queries.url_verdicts(spark, medium_data)
    rule_verdicts_df = result_df.withColumn(
        "rule_verdict", when(col("rule").isNotNull(), col("verdict"))
    )
    assert_matches_corpus_sql(rule_verdicts_df, medium_data, sql.URL_RULE_VERDICTS)
