"""Test that trie-based URL matching agrees with a linear scan of the rules."""

import random

import pytest

from relist.llm.queries import URL_RULES
from relist.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm import brute_force
from tests.llm.made_up import random_texts
from tests.support.compare import values


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(1)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/a?b#c": ("www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("example.com/en/", "block"),
        "http://example.com/EN/": ("com/", "allow"),
        "http://example.com/en?/": ("com/", "allow"),
        "http://badexample.com/en/": ("com/", "allow"),
        "http://a.net/fr/x://com/": ("net/fr/", "block"),
        **dict.fromkeys(
            ["http://a.com", "http://a.com:80/", "a.com/", "", None], (None, "allow")
        ),
    }
    result_df = apply_url_rules(
        create_urls_df(spark, expected), create_rule_table(spark, URL_RULES)
    )
    assert {row.url: (row.rule, row.verdict) for row in result_df.collect()} == expected


@pytest.mark.parametrize("max_trie_bytes", [600, 10**6])
def test_random_rules_match_brute_force(spark, max_trie_bytes):
    rng = random.Random(0)
    host_path_pairs = zip(
        random_texts(1, 60, ["a", "b", ".a", ".b"], 2),
        random_texts(2, 60, ["/", "/x", "y"], 3),
    )
    rules = [
        (rng.choice(["allow", "block"]), host or "a", path)
        for host, path in host_path_pairs
    ]
    hosts, paths = random_texts(3, 2000, "abA..É", 5), random_texts(
        4, 2000, ["/", "/x", "y", "?", "#", "\n"], 5
    )
    urls_df = create_urls_df(
        spark, (f"x://{host}{path}" for host, path in zip(hosts, paths))
    )
    for row in apply_url_rules(
        urls_df, create_rule_table(spark, rules), max_trie_bytes=max_trie_bytes
    ).collect():
        assert row[1:] == brute_force.classify_url(row.url, rules)


def test_null_empty_and_invalid_rules(spark):
    urls_df = create_urls_df(spark, ["x://a", "x://b/", "x:///"])
    rules_df = create_rule_table(
        spark, [("allow", "A", None), (None, "b", "/"), ("allow", None, "/")]
    )
    result_df = apply_url_rules(urls_df, rules_df, default="block")
    assert values(result_df, "host", "verdict") == [
        ("", "block"),
        ("a", "allow"),
        ("b", "block"),
    ]
    assert (
        values(apply_url_rules(urls_df, create_rule_table(spark, [])), "rule")
        == [None] * 3
    )
    with pytest.raises(ValueError, match="deny"):
        apply_url_rules(urls_df, create_rule_table(spark, [("deny", "a", "/")]))
