"""Allow and block lists for URLs, as a broadcast trie of reversed host labels and path segments."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relist.llm.batches import apply_kernel
from relist.llm.frames import Corpus, apply_broadcast_index

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

# Matches are compared field by field, so the maximum is the longest rule and block wins ties.
_MATCH_SCHEMA = (
    "struct<host_length: int, path_length: int, verdict: string, rule: string>"
)
Match = tuple[int, int, str, str]

# Sentinel keys for a host's path trie and for the rules ending at a node. As integers, they cannot
# collide with host labels or path segments.
_PATHS, _RULES = 0, 1


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a small rules DataFrame for `apply_url_rules` from (verdict, host, path) tuples."""
    rule_array = F.from_json(F.lit(json.dumps(list(rules))), "array<array<string>>")
    return spark.tvf.explode(rule_array).selectExpr(
        "col[0] verdict", "col[1] host", "col[2] path"
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    max_trie_bytes: int = 8 * 1024**2,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's `host`, `path`, most specific matching `rule` and `verdict`.

    The host runs from the first "://" to "/", "?" or "#", with A-Z lowercased, and the path
    continues to "?" or "#". `rules` has the columns `verdict` (allow or block), `host` and `path`.
    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest host takes precedence, then the longest path, then block. If no rule matches, `rule` is
    null and the verdict is `default`.

    Rule sets larger than `max_trie_bytes` are split into several tries and applied sequentially.

    A null URL, or one without "://", has an empty host and path. Long URLs are not truncated.
    Rules without a host or a verdict are ignored, and a null path matches all paths. Duplicate
    rules count once, duplicate rows are preserved, and empty input returns an empty result. Other
    columns pass through unless an output column overwrites them.
    """
    _validate_verdict(default)
    corpus, rule_corpus = Corpus(pages), Corpus(rules)
    url = F.coalesce(corpus.text(url_col), F.lit(""))
    parsed_df = corpus.rows.withColumns(
        {
            "host": _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
            "best": F.lit(None).cast(_MATCH_SCHEMA),
        }
    )
    normalized_rules_df = rule_corpus.rows.select(
        rule_corpus.text("verdict").alias("verdict"),
        _lower_ascii(rule_corpus.text("host")).alias("host"),
        F.coalesce(rule_corpus.text("path"), F.lit("")).alias("path"),
    ).filter("verdict IS NOT NULL AND host != ''")

    def apply_trie(df: DataFrame, trie_bc: Broadcast) -> DataFrame:
        def match_batch(paths: pa.Array, hosts: pa.Array) -> dict:
            return {
                "match": list(
                    map(trie_bc.value.match, hosts.to_pylist(), paths.to_pylist())
                )
            }

        matched_df = apply_kernel(
            df, match_batch, f"match {_MATCH_SCHEMA}", F.col("path"), F.col("host")
        )
        return matched_df.withColumn("best", F.greatest("best", "match")).drop("match")

    classified_df = apply_broadcast_index(
        parsed_df, normalized_rules_df, max_trie_bytes, RuleTrie, apply_trie
    ).withColumns(
        {
            "rule": F.col("best.rule"),
            "verdict": F.coalesce("best.verdict", F.lit(default)),
        }
    )
    return corpus.restore(classified_df, "host", "path", "rule", "verdict")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _validate_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {verdict!r}")


class RuleTrie:
    """A trie of nested dicts, keyed by reversed host labels and then by complete path segments."""

    def __init__(self, rules: pa.Table) -> None:
        self._root: dict = {}
        # Most hosts in a large list have identical rules, so cache and share their path tries.
        get_path_trie = cache(_build_path_trie)
        sorted_rules = sorted(
            zip(*rules.select(["host", "path", "verdict"]).to_pydict().values())
        )
        for host, host_rules in groupby(sorted_rules, key=lambda rule: rule[0]):
            node = self._root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            node[_PATHS] = get_path_trie(tuple(rule[1:] for rule in host_rules))

    def match(self, host: str, path: str) -> Match | None:
        """Return the longest matching rule, or None if no rule matches."""
        best_match = None
        node = self._root
        host_length = -1
        for label in reversed(host.split(".")):
            if (node := node.get(label)) is None:
                break
            host_length += len(label) + 1
            if matches := _find_matching_paths(node.get(_PATHS, {}), path):
                # All matches are prefixes of the same path, so the maximum is also the longest.
                rule_path, verdict = max(matches)
                best_match = (
                    host_length,
                    len(rule_path),
                    verdict,
                    host[-host_length:] + rule_path,
                )
        return best_match


def _build_path_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Build a trie from one host's sorted (path, verdict) rules, with block overwriting allow.

    The text after a rule's last "/" may be a partial segment, so it is stored with the rule.
    """
    root: dict = {}
    for path, verdict in rules:
        _validate_verdict(verdict)
        *segments, segment_prefix = path.split("/")
        node = root
        for key in (*segments, _RULES, len(segment_prefix)):
            node = node.setdefault(key, {})
        node[segment_prefix] = path, verdict
    return root


def _find_matching_paths(node: dict, path: str) -> list[tuple[str, str]]:
    matches = []
    for segment in path.split("/"):
        for prefix_length, rules in node.get(_RULES, {}).items():
            if rule := rules.get(segment[:prefix_length]):
                matches.append(rule)
        if (node := node.get(segment)) is None:
            break
    return matches
