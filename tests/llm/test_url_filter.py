"""Tests for the indexed URL filter, including a comparison with brute-force matching. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from marginloom.llm.queries import SITE_RULES, url_verdicts
from marginloom.llm.url_filter import (
    filter_urls,
    index_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from marginloom.operators.frames import create_local_df
from tests.llm.corpus import run_reference_sql


def pages(spark, rows):
    return create_local_df(spark, rows, "page_id long, url string")


def make_site_rules(spark, rows=SITE_RULES):
    return compile_site_rules(
        create_local_df(spark, rows, "host string, path string, action string")
    )


def make_pattern_rules(spark, rows):
    return compile_pattern_rules(
        create_local_df(spark, rows, "pattern string, action string")
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "HTTP://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?b.net/", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://É.org/fr/\n://b.net/", "É.org", "/fr/\n://b.net/", "org/fr/", "allow"),
        (
            "http://a.com/example.com/de/#.net/",
            "a.com",
            "/example.com/de/",
            None,
            "allow",
        ),
        (
            "://example.com/de/" + "x" * 200_000,
            "example.com",
            "/de/" + "x" * 200_000,
            "example.com/de/",
            "block",
        ),
        ("a.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls_df = pages(spark, enumerate(case[0] for case in cases)).withColumns(
        {"rule": lit(1), "token": lit(2)}
    )
    result_df = filter_urls(urls_df, make_site_rules(spark)).orderBy("page_id")
    assert result_df.select("url", "host", "path", "rule", "verdict").collect() == cases


def test_indexed_filter_matches_brute_force(spark, as_if_large):
    rng = random.Random(3)
    parts = ["ad", "ads", "Bad", "x1", "/", ".", "-", "?", "é", "(", "\\"]
    urls = ["s://" + "".join(rng.choices(parts, k=7)) for _ in range(300)]
    patterns = {
        "".join(rng.choices([*parts, "*", "^", "^"], k=rng.randint(3, 5)))
        for _ in range(150)
    }
    rules = [(pattern, rng.choice(["allow", "block"])) for pattern in sorted(patterns)]

    def find_best_match(url):
        wildcards = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\A|\Z)"}
        regexes = (
            "".join(wildcards.get(c, re.escape(c)) for c in pattern)
            for pattern, _ in rules
        )
        matches = [
            (len(p), a, p)
            for (p, a), regex in zip(rules, regexes)
            if re.search(regex, url[4:], re.I | re.A)
        ]
        return max(matches, default=(0, "allow", None))[1:]

    result_df = filter_urls(
        pages(spark, enumerate(urls)), make_pattern_rules(spark, rules)
    ).orderBy("page_id")
    assert result_df.select("verdict", "pattern").collect() == list(
        map(find_best_match, urls)
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = create_local_df(
        spark, [("com",)] * 3 + [("shop",)] * 2 + [("cart",)], "token string"
    )
    rules_df = make_site_rules(
        spark, [("shop.com", "/cart/", "block"), ("shop.com", "/cart", "block")]
    )
    index_df = index_rules(
        rules_df.unionByName(
            make_pattern_rules(spark, [("cart*.com/", "block"), ("cart", "block")])
        ),
        tokens_df,
    )
    token_by_rule = dict(index_df.select("rule.text", "token").collect())
    assert token_by_rule == {
        "shop.com/cart/": "cart",
        "shop.com/cart": "shop",
        "cart*.com/": "com",
        "cart": "",
    }


def test_handles_ties_duplicates_nulls_and_empty_tables(spark):
    urls_df = pages(spark, [(None, "s://a.org/long-path")] * 2)
    tied_df = make_site_rules(
        spark,
        [
            ("a.org", "", "allow"),
            ("A.org", "", "block"),
            (None, "/", "allow"),
            ("org", "/", None),
        ],
    )
    rules_df = tied_df.unionByName(make_pattern_rules(spark, [("/long-path", "allow")]))
    assert (
        filter_urls(urls_df, rules_df).select("page_id", "rule", "verdict").collect()
        == [(None, "a.org", "block")] * 2
    )
    assert (
        filter_urls(urls_df, make_site_rules(spark, []), default="block")
        .first()
        .verdict
        == "block"
    )
    assert filter_urls(pages(spark, []), rules_df).collect() == []
    with pytest.raises(Exception, match="allow or block"):
        filter_urls(urls_df, make_site_rules(spark, [("org", "/", "deny")]))


def test_skewed_duplicates_are_preserved_and_spread_across_partitions(
    spark, as_if_large
):
    urls_df = pages(spark, [(7, "s://a.net/")] * 400 + [(8, "s://a.org/")])
    rows = (
        filter_urls(urls_df, make_site_rules(spark))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter((row.page_id, row.verdict) for row in rows) == {
        (7, "block"): 400,
        (8, "allow"): 1,
    }
    assert max(Counter(row.task for row in rows).values()) < 100


def test_url_verdicts_matches_reference_sql(spark, sample_data):
    assert sorted(url_verdicts(spark, sample_data).collect()) == run_reference_sql(
        "url_verdicts", sample_data
    )
