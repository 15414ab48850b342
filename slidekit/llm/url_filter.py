"""Allow and block lists for URLs, matched in a trie over reversed host labels and path segments."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidekit.llm.text import lower_ascii

MAX_TRIE_RULES = 200_000


class Rule(NamedTuple):
    """``host`` covers itself and all subdomains; ``path`` is the start of the URL's path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass
class Node:
    """A label or segment of the trie.  ``ends`` holds rules whose last piece is the start of the
    next segment, by that piece."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    ends: dict[str, Rule] = field(default_factory=dict)


class RuleTrie:
    """Finds the longest rule for a host and path: the most host labels, then the longest path.

    Of two rules for the same host and path, the block rule holds."""

    def __init__(self, rules: list[Rule]):
        self.root = Node()
        for rule in one_per_place(rules):
            node = self.root
            for label in reversed(rule.host.lower().split(".")):
                node = node.labels.setdefault(label, Node())
            *whole, last = rule.path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, Node())
            node.ends[last] = rule

    def match(self, host: str, path: str) -> Rule | None:
        node, hosts = self.root, []
        for label in reversed(host.split(".")):
            node = node.labels.get(label)
            if node is None:
                break
            hosts.append(node)
        for node in reversed(hosts):
            found = None
            for segment in path.split("/"):
                fitting = [e for e in node.ends if segment.startswith(e)]
                if fitting:
                    found = node.ends[max(fitting, key=len)]
                node = node.segments.get(segment)
                if node is None:
                    break
            if found:
                return found
        return None


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower-cased) and path of a URL; both empty for null or where ``://`` is missing."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def _with_trie(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    trie = rows.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, rule_verdict string")
    def longest(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [trie.value.match(h, p) for h, p in zip(host, path, strict=True)]
        return pd.DataFrame({"rule": [r and r.name for r in found],
                             "rule_verdict": [r and r.verdict for r in found]}, dtype=object)

    return rows.withColumn("_found", longest("host", "path"))


def _with_join(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """The same match as an equi-join, for rule lists too large to send to every executor.

    Each URL looks up one key for every combination of label count and path length that some rule
    has."""
    spark = rows.sparkSession
    table = spark.createDataFrame(
        [(r.host.lower(), r.path, r.name, r.verdict) for r in one_per_place(rules)],
        "_host string, _path string, rule string, rule_verdict string")
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    labels = F.split("host", r"\.")
    keys = F.array(*[F.struct(
        F.when(F.size(labels) >= n, F.substring_index("host", ".", -n)).alias("h"),
        F.when(F.length("path") >= m, F.substring("path", 1, m)).alias("p"),
        F.lit(n).alias("n"), F.lit(m).alias("m")) for n, m in shapes])
    ids = rows.select("host", "path").distinct()
    best = (ids.withColumn("_k", F.explode(keys))
            .join(table, (F.col("_k.h") == F.col("_host")) & (F.col("_k.p") == F.col("_path")))
            .groupBy("host", "path")
            .agg(F.max_by(F.struct("rule", "rule_verdict"), F.struct("_k.n", "_k.m")).alias("_found")))
    return rows.join(best, ["host", "path"], "left")


def one_per_place(rules: list[Rule]) -> list[Rule]:
    """One rule for each host and path; a block rule replaces an allow rule."""
    return list({(r.host.lower(), r.path): r for r in sorted(set(rules))}.values())


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow",
               max_trie_rules: int = MAX_TRIE_RULES) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (host and path of the longest fitting rule, else null) and
    ``verdict`` (the rule's, or ``default`` where none fits) to every page.

    A null URL or one without ``://`` has an empty host and path and fits no rule.  Columns of the
    input with these names are replaced.
    """
    host, path = host_and_path(F.col(url))
    added = {"host", "path", "rule", "verdict"}
    rows = pages.select(F.struct("*").alias("_row"), host.alias("host"), path.alias("path"))
    judged = (_with_trie if len(rules) <= max_trie_rules else _with_join)(rows, rules)
    keep = [F.col("_row").getField(c).alias(c) for c in pages.columns if c not in added]
    return judged.select(*keep, "host", "path", "_found.rule", F.coalesce(
        "_found.rule_verdict", F.lit(default)).alias("verdict"))
