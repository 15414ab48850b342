"""Language identification and class-based perplexity: held-out accuracy and exact counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from slidekit.llm.class_lm import exchange_clusters, fit_class_model, score_texts
from slidekit.llm.language_id import _sample, fit_language_model, identify_language

DOC = "doc_id long, text string, lang string"
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "über", "ung"], "cc": ["eau", "oi", "qu", "é"]}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        lang = rng.choice(sorted(SYLLABLES))
        text = " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
                        for _ in range(rng.randint(3, 60)))
        rows.append((i, text, lang))
    return spark.createDataFrame(rows, DOC)


def test_languages_are_told_apart_on_held_out_texts(spark, labelled):
    model = fit_language_model(labelled.filter("doc_id % 3 <> 0"), per_language=60)
    found = identify_language(labelled.filter("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) >= 0.95
    assert all(0 <= r.score <= 1 for r in found) and np.mean([r.rejected for r in found]) <= 0.05


@pytest.mark.parametrize("learned", [["aa"], ["aa", "bb"]])
def test_languages_that_were_not_learned_are_rejected(spark, labelled, learned):
    model = fit_language_model(labelled.filter(F.col("lang").isin(learned) & (F.col("doc_id") % 3 != 0)))
    found = identify_language(labelled.filter("doc_id % 3 = 0"), model).collect()
    assert np.mean([r.rejected for r in found if r.lang == "cc"]) >= 0.95
    assert np.mean([r.rejected for r in found if r.lang in learned]) <= 0.1


def test_copies_enter_the_sample_once(spark, labelled):
    copies = labelled.filter("lang = 'aa'").limit(3).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(400))))
    sample = _sample(labelled.unionByName(copies.drop("n")), "text", "lang", 40, 10).collect()
    assert Counter(r.lang for r in sample) == {"aa": 40, "bb": 40, "cc": 40}
    assert len({r.text for r in sample}) == 120


def test_texts_without_letters_are_undetermined(spark, labelled):
    model = fit_language_model(labelled, per_language=30)
    odd = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "12 ## ²", 0.5), (4, "ka" * 400_000, 0.5),
                                 (5, "中", 0.5)], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in identify_language(odd, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[1].score == 0 and got[1].rejected
    assert got[4].lang_pred == "aa" and got[5].lang_pred in SYLLABLES


def test_without_labels_nothing_is_known(spark, labelled):
    model = fit_language_model(labelled.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in identify_language(labelled.limit(3), model).collect()} == {"und"}


def test_exchange_finds_planted_classes():
    # Words 0 to 9 are always followed by words 10 to 19, and the other way round.
    counts = np.zeros((20, 20))
    counts[:10, 10:] = counts[10:, :10] = 5
    member = exchange_clusters(counts, 2)
    assert len(set(member[:10])) == len(set(member[10:])) == 1 and member[0] != member[10]


@pytest.mark.parametrize("most_frequent", [0, 12, 10_000])
def test_base_score_equals_a_plain_word_model(spark, labelled, most_frequent):
    train = labelled.filter("doc_id % 3 <> 0")
    odd = spark.createDataFrame([(900, None, ""), (901, "  ", ""), (902, "Unseen words KA", ""),
                                 (902, "Unseen words KA", "")], DOC)
    every = labelled.unionByName(odd)
    model = fit_class_model(train, classes=6, most_frequent=most_frequent)
    got = score_texts(every, model).collect()
    lower = str.maketrans("KA", "ka")
    tokens = {r.doc_id: (r.text or "").translate(lower).lower().split() + [None] for r in every.collect()}
    counts = Counter(w for r in train.collect() for w in tokens[r.doc_id])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.n_tokens, model.n_words) == (total, distinct)
    assert sorted(r.doc_id for r in got) == sorted(r.doc_id for r in every.collect())
    for r in got:
        mine = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in mine)
        assert r.base_score == pytest.approx(base, abs=1e-6)
        assert (r.n_tokens, r.n_known) == (len(mine), sum(counts[w] > 0 for w in mine))
        assert r.score < 0 and r.perplexity >= 1


def test_classes_predict_held_out_texts_better_than_single_words(spark, labelled):
    model = fit_class_model(labelled.filter("doc_id % 3 <> 0"), classes=6)
    sums = score_texts(labelled.filter("doc_id % 3 = 0"), model).agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_scoring_without_training_texts(spark, labelled):
    model = fit_class_model(labelled.limit(0))
    got = score_texts(labelled.limit(2), model).collect()
    assert len(got) == 2 and all(math.isfinite(r.score) and r.n_known == 0 for r in got)
