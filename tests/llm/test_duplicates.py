"""Exact and near duplicates against brute force, on small and odd rows."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from slidekit.llm.components import connected_components
from slidekit.llm.exact_dedup import drop_exact_duplicates, exact_groups
from slidekit.llm.ngram_join import Blocks, drop_near_duplicates, near_duplicate_groups

DOC = "doc_id long, text string"


def test_equal_texts_share_the_smallest_id(spark):
    rows = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (4, "a b "), (1, None), (2, ""), (8, "A b")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept)
           for r in exact_groups(spark.createDataFrame(rows, DOC)).collect()}
    assert got == {5: (3, 3, False), 3: (3, 3, True), 9: (3, 3, False), 4: (4, 1, True),
                   1: (1, 2, True), 2: (1, 2, False), 8: (8, 1, True)}


def test_colliding_hashes_are_told_apart_by_their_bytes(spark):
    rows = [(1, "aa"), (2, "bb"), (3, "aa"), (4, "ccc")]
    got = exact_groups(spark.createDataFrame(rows, DOC),
                       content_hash=lambda t: F.length(t).cast("string")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {
        1: (1, 2), 2: (2, 1), 3: (1, 2), 4: (4, 1)}


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(spark):
    docs = spark.createDataFrame(
        [(1, "x", "k"), (1, "x", "k"), (2, "x", "l"), (None, "x", "m"), (3, None, "n")],
        "doc_id long, text string, keep_id string")
    got = drop_exact_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == [(1, "x", "k"), (3, None, "n")]


def test_different_texts_stay_under_one_key_or_none(spark):
    docs = spark.createDataFrame([(None, "p"), (None, "q"), (None, "q"), (7, "r"), (7, "s"), (3, "t"), (7, "t")], DOC)
    got = sorted(map(tuple, drop_exact_duplicates(docs).collect()), key=str)
    assert got == [(3, "t"), (7, "r"), (7, "s"), (None, "p"), (None, "q")]


def brute_force(texts: dict, size: int, percent: int) -> dict:
    sets = {}
    for key, text in texts.items():
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} \
            if words else set()
    found = {k: k for k in texts}

    def top(k):
        while found[k] != k:
            k = found[k]
        return k

    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    x, y = sorted((top(a), top(b)))
                    found[y] = x
    return {k: (len(sets[k]), top(k)) for k in texts}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 60)])
def test_near_duplicates_match_brute_force(spark, size, percent):
    rng = random.Random(size)
    words = [f"w{i}" for i in range(400)]
    texts, key = {}, 0
    for length in (1, 2, 4, 9, 20, 60, 150, 400):
        for _ in range(4):
            base = rng.choices(words, k=length)
            for edits in (0, 0, 1, 2, 3, 5, 9):
                copy = list(base)
                for _ in range(min(edits, length - 1)):
                    at = rng.randrange(len(copy))
                    copy[at:at + 1] = rng.choice([[], [rng.choice(words)], [copy[at]] * 2])
                texts[key] = " ".join(copy)
                key += 1
    texts |= {key: None, key + 1: "", key + 2: " \n", key + 3: "W1", key + 4: "w1"}
    docs = spark.createDataFrame(list(texts.items()), DOC)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicate_groups(docs, size=size, percent=percent).collect()}
    assert got == brute_force(texts, size, percent)


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_linked_sets_agree_in_the_promised_number_of_blocks(percent):
    draw = np.random.default_rng(1)
    blocks, linked = Blocks(percent), 0
    for _ in range(4000):
        size = int(np.exp(draw.uniform(0, 7)))
        values = draw.integers(0, 2**64, 2 * size, dtype=np.uint64)
        lost, added = draw.integers(0, size // 4 + 1, 2)
        a, b = np.unique(values[:size]), np.unique(values[lost:size + added])
        both = len(np.intersect1d(a, b))
        union = len(a) + len(b) - both
        if both == union or 100 * both < percent * union:
            continue
        linked += 1
        for one, other in ((a, b), (b, a)):
            theirs = np.concatenate([found for found, _ in blocks.signatures(other)])
            assert any(np.isin(found, theirs).sum() >= common > 0
                       for found, common in blocks.signatures(one))
    assert linked > 100


def test_dropping_near_copies_leaves_other_documents_alone(spark):
    text = " ".join(f"t{i}" for i in range(80))
    docs = spark.createDataFrame(
        [(4, text, "a"), (7, text + " end", "b"), (8, "other words", "c"), (9, None, "d")],
        "doc_id long, text string, set string")
    got = drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [4, 8, 9]


def test_one_key_for_different_texts_loses_only_near_copies(spark):
    text = " ".join(f"t{i}" for i in range(80))
    docs = spark.createDataFrame(
        [(3, text, 1), (7, text + " end", 2), (7, "wholly other words", 3), (None, text + " fin", 4),
         (None, "words without a key", 5), (None, None, 6), (3, text.upper(), 7)], "doc_id long, text string, row int")
    assert {r.row for r in drop_near_duplicates(docs).collect()} in ({1, 3, 5, 6}, {7, 3, 5, 6})


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_columns_of_any_name_come_back_unchanged(spark, drop):
    text = " ".join(f"t{i}" for i in range(40))
    names = ["doc_id", "text", "_sha", "_keep", "score", "key", "digest", "row", "own", "content", "sha", "id", "count"]
    docs = spark.createDataFrame([(i, t, *[f"{n}{i}" for n in names[2:]]) for i, t in enumerate([text, text, "x y"])],
                                 ", ".join(f"{n} {'long' if n == 'doc_id' else 'string'}" for n in names))
    got = drop(docs)
    assert got.columns == names
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, docs.filter("doc_id <> 1").collect()))


def test_very_long_texts_are_compared_whole(spark):
    words = [f"w{i}" for i in range(60_000)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:-3_000])), (3, " ".join(words[:30_000]))], DOC)
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3}
    assert drop_exact_duplicates(docs).count() == 3


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOC)
    assert exact_groups(empty).count() == 0
    assert drop_exact_duplicates(empty).count() == 0
    assert near_duplicate_groups(empty).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    random.Random(1).shuffle(edges)
    got = defaultdict(set)
    for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect():
        got[r.component].add(r.node)
    assert got == {0: set(range(41)), 100: set(range(100, 130))}
