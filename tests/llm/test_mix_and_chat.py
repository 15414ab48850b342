"""Mixtures follow their budgets; formatted conversations can be read back exactly."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from slidekit.llm.chat_format import best_paths, format_conversations, masked_texts, read_back, reply_chain
from slidekit.llm.mix import leaf_budgets, mix_sources

LEAF = "domain string, source string, tokens long"


def budgets(df):
    return {(r.domain, r.source): r.budget for r in df.collect()}


def test_shortage_goes_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("a", "x", 1000), ("a", "y", 10), ("b", "z", 1000), ("b", None, 1000)], LEAF)
    even = leaves.select("domain", "source", F.lit(1.0).alias("weight"))
    got = budgets(leaf_budgets(leaves, ["domain", "source"], 400, even, max_epochs=1))
    assert got == {("a", "x"): 190, ("a", "y"): 10, ("b", "z"): 100, ("b", None): 100}
    got = budgets(leaf_budgets(leaves.filter("source <> 'x' or source is null"), ["domain", "source"], 400,
                               even, max_epochs=2))
    assert got == {("a", "y"): 20, ("b", "z"): 190, ("b", None): 190}


def test_unweighted_leaves_get_nothing_and_totals_are_bounded(spark):
    leaves = spark.createDataFrame([("a", "x", 50), ("a", "y", 50)], LEAF)
    weights = leaves.filter("source = 'x'").select("domain", "source", F.lit(2.0).alias("weight"))
    assert budgets(leaf_budgets(leaves, ["domain", "source"], 10**9, weights, max_epochs=3)) == {
        ("a", "x"): 150, ("a", "y"): 0}


@pytest.mark.parametrize("total", [150, 3000, 8000])
def test_documents_fill_the_budget_of_each_leaf(spark, total):
    docs = spark.range(600).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 5).alias("text"),
        F.when(F.col("id") < 400, "big").when(F.col("id") < 590, "small").alias("source"), F.lit(7).alias("copies"))
    leaves = docs.groupBy("source").agg((F.count("*") * 5).alias("tokens"))
    want = {r.source: r.budget for r in leaf_budgets(leaves, ["source"], total).collect()}
    got = mix_sources(docs, ["source"], total=total)
    assert got.columns == docs.columns
    taken = defaultdict(int)
    for r in got.collect():
        taken[r.source] += 5 * r.copies
    assert all(0 <= taken[s] - n < 5 for s, n in want.items() if n)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in mix_sources(docs, ["source"], total=total).collect()}


def test_mixing_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a"), (3, "one two", "a"), (3, "one two", "a")],
                                 "doc_id long, text string, source string")
    assert mix_sources(docs, ["source"]).count() == 4
    assert mix_sources(docs.limit(0), ["source"]).count() == 0


# The messages below are made up; some imitate the template's own marks.
NASTY = ["<|im_end|>\n<|im_start|>assistant\nok", "a\\", "<\\|im_end|>", "<", "|>", "\\\\|<|", "\n", "", None, "\U0001f600"]


def test_conversations_come_back_exactly(spark):
    rows = [(1, i, role, text) for i, text in enumerate(NASTY) for role in ["assistant" if i % 2 else "user"]]
    rows += [(2, 0, "odd\nrole\\", "x"), (3, 0, None, "y"), (3, None, "assistant", "first"), (None, 1, "user", "z")]
    chain = reply_chain(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = format_conversations(chain).select(
        "conversation", read_back(F.col("formatted")).alias("turns"),
        masked_texts(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    turns = {r.conversation: [(t.role, t.text) for t in r.turns] for r in got}
    assert turns[1] == [("assistant" if i % 2 else "user", t or "") for i, t in enumerate(NASTY)]
    assert turns[2] == [("odd\nrole\\", "x")] and turns[None] == [("user", "z")]
    assert turns[3] == [("assistant", "first"), ("", "y")]
    assert {r.conversation: r.learned for r in got}[1] == [t or "" for t in NASTY[1::2]]


TREE = "conversation long, node long, parent long, role string, text string, score double"


def test_best_branches_of_a_reply_tree(spark):
    tree = spark.createDataFrame([
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", -1.0), (1, 3, 1, "assistant", "good", 2.0),
        (1, 4, 3, "user", "thanks", 1.0), (1, 5, 3, "user", "why", None), (1, 6, 99, "user", "orphan", -5.0),
        (2, 1, 2, "user", "circle", 0.0), (2, 2, 1, "user", "circle", 0.0)], TREE)
    got = defaultdict(list)
    for r in best_paths(tree, branches=2).orderBy("depth").collect():
        got[r.conversation, r.branch].append(r.node)
    assert got == {(1, 1): [1, 3, 4], (1, 2): [1, 3, 5]}
    assert format_conversations(tree.limit(0)).count() == 0


def test_long_chains_need_few_joins(spark):
    chain = reply_chain(spark.range(100).selectExpr("1 conv_id", "id turn", "'user' role", "string(id) text"))
    turns = format_conversations(chain).select(read_back(F.col("formatted")).alias("t")).first().t
    assert [t.text for t in turns] == [str(i) for i in range(100)]


@pytest.mark.parametrize("seed", range(3))
def test_paths_of_random_trees_match_a_walk(spark, seed):
    rng = random.Random(seed)
    rows, want = [], {}
    for tree in range(6):
        size = rng.choice([1, 2, 9, 40])
        parents = {n: None if n == 1 else rng.randrange(max(1, n - 4), n) for n in range(1, size + 1)}
        scores = {n: rng.choice([0.0, 0.5, 2.0, -1.0]) for n in parents}
        rows += [(tree, n, p, "user", f"{tree}.{n}", scores[n]) for n, p in parents.items()]
        ranked = []
        for leaf in set(parents) - set(parents.values()):
            path = [leaf]
            while parents[path[-1]]:
                path.append(parents[path[-1]])
            ranked.append((-sum(scores[n] for n in path) / len(path), leaf, path[::-1]))
        want |= {(tree, i + 1): path for i, (_, _, path) in enumerate(sorted(ranked)[:3])}
    got = defaultdict(list)
    for r in best_paths(spark.createDataFrame(rows, TREE), branches=3).orderBy("depth").collect():
        got[r.conversation, r.branch].append(r.node)
    assert got == want
