"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords: two to four consecutive bytes of the
lower-cased text, word boundaries included.  Embeddings and classifier are trained together by
stochastic gradient descent on a bounded sample of labelled texts; prediction reads every text whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from slidekit.llm.text import CHUNK_BYTES, chunks, string_bytes

BUCKETS = 1 << 14
UNKNOWN = "und"
_SIZES = (2, 3, 4)
_MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917, 668265263], dtype=np.uint32)
# Letters and all non-ASCII bytes stay; everything else is a word boundary.
_LETTER = np.full(256, 32, dtype=np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def subwords(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each subword size, the hash bucket of every subword and the offsets of the texts.

    Each text gets a boundary on either side, so even one letter has subwords."""
    raw, offsets = string_bytes(pa.array([f" {t.lower()} " for t in texts], pa.large_string()))
    data = _LETTER[raw].astype(np.uint32)
    out = []
    for size in _SIZES:
        n = len(data) - size + 1
        value = np.full(max(n, 0), size, dtype=np.uint32)
        for i in range(size):
            value = (value ^ data[i:i + len(value)]) * _MULTIPLIERS[i]
            value ^= value >> np.uint32(15)
        out.append((value & np.uint32(BUCKETS - 1), np.minimum(offsets, len(value))))
    return out


@dataclass
class LanguageModel:
    """``table`` is the embedding table times the classifier, one row per subword bucket.

    ``usual`` has the log probability of each bucket in texts of each language, and ``least_usual`` the mean
    of it below which a text is not taken for one of the language."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    usual: np.ndarray
    least_usual: np.ndarray

    def judge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the most probable language, its calibrated probability, and whether the text's
        subwords are usual in it."""
        logits = np.zeros((len(texts), len(self.languages)), dtype=np.float64)
        seen = np.zeros(len(texts))
        found = subwords(texts)
        for buckets, offsets in found:
            if len(buckets):
                for k in range(len(self.languages)):
                    total = np.concatenate(([0.0], np.cumsum(self.table[:, k][buckets],
                                                             dtype=np.float64)))
                    logits[:, k] += total[offsets[1:]] - total[offsets[:-1]]
            seen += np.diff(offsets)
        p = softmax((logits / np.maximum(seen, 1)[:, None] + self.bias) / self.temperature)
        best = p.argmax(axis=1)
        usual = np.zeros(len(texts))
        for buckets, offsets in found:
            own = self.usual[buckets[:offsets[-1]], np.repeat(best, np.diff(offsets))]
            total = np.concatenate(([0.0], np.cumsum(own, dtype=np.float64)))
            usual += total[offsets[1:]] - total[offsets[:-1]]
        return best, p.max(axis=1), usual / np.maximum(seen, 1) >= self.least_usual[best]


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _sample(docs: DataFrame, text: str, language: str, per_language: int,
            max_languages: int) -> DataFrame:
    """At most ``per_language`` different labelled texts of each language, chosen by a hash of the text."""
    rows = docs.select(F.col(text).alias("text"), F.col(language).cast("string").alias("lang")) \
        .filter(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    rows = rows.withColumn("order", F.xxhash64("text", "lang"))
    sizes = rows.select("lang", "order").distinct().groupBy("lang").count() \
        .orderBy(F.desc("count"), "lang").limit(max_languages)
    share = F.least(F.lit(1.0), F.lit(2.0 * per_language) / F.col("count"))
    return (rows.join(F.broadcast(sizes), "lang")
            .filter(F.pmod(F.col("order"), F.lit(1_000_000)) < share * 1_000_000)
            .groupBy("lang", "order").agg(F.min("text").alias("text"))
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
            .filter(F.col("rank") <= per_language).select("text", "lang"))


def _features(sample: DataFrame) -> DataFrame:
    """Subwords of each text: how many, and the share of each bucket (at most as long as the hash table)."""

    def run(batches):
        for batch in chunks(batches, "text"):
            ids, shares, sizes = [], [], []
            for text in batch.column("text").to_pylist():
                counts = np.bincount(np.concatenate([b for b, _ in subwords([text])]),
                                     minlength=BUCKETS)
                ids.append(np.flatnonzero(counts).astype(np.int32))
                sizes.append(int(counts.sum()))
                shares.append((counts[ids[-1]] / max(counts.sum(), 1)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array(ids, pa.list_(pa.int32())),
                 pa.array(shares, pa.list_(pa.float32())), pa.array(sizes, pa.int64())],
                ["lang", "ids", "shares", "size"])

    return sample.mapInArrow(run, "lang string, ids array<int>, shares array<float>, size long")


def fit_language_model(docs: DataFrame, text: str = "text", language: str = "lang",
                       per_language: int = 300, max_languages: int = 256, dim: int = 16,
                       epochs: int = 12, rate: float = 30.0, seed: int = 3) -> LanguageModel:
    """Trains on at most ``per_language`` different texts of each of the ``max_languages`` most frequent labels.

    Rows with a null label or without a letter are not used.  A fifth of the sample sets the temperature of
    the softmax and, for each language, how usual the subwords of a text must be for it to be accepted.  That
    does not depend on how many other languages there are.
    Without usable rows the model knows no language and predicts ``und`` throughout.
    """
    found = _features(_sample(docs, text, language, per_language, max_languages)).toPandas()
    found = found.sort_values(["lang"], kind="stable").reset_index(drop=True)
    found["order"] = [hash_order(i, s) for i, s in zip(found["ids"], found["shares"], strict=True)]
    found = found.sort_values(["order", "lang"], kind="stable").reset_index(drop=True)
    languages = sorted(found["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, np.zeros((BUCKETS, 0)),
                             np.zeros(0))
    rng = np.random.default_rng(seed)
    label = found["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    held = np.arange(len(found)) % 5 == 4
    embedding = rng.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32)
    weights = rng.normal(0, 0.1, (dim, len(languages)))
    bias = np.zeros(len(languages))

    def dense(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), BUCKETS), dtype=np.float32)
        for i, r in enumerate(rows):
            x[i, found["ids"][r]] = found["shares"][r]
        return x

    train = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for rows in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            x = dense(rows)
            hidden = x @ embedding
            error = softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), label[rows]] -= 1
            error /= len(rows)
            back = error @ weights.T
            weights -= 0.1 * step * (hidden.T @ error)
            bias -= 0.01 * step * error.sum(axis=0)
            embedding -= step * (x.T @ back.astype(np.float32))
    table = embedding @ weights
    check = np.flatnonzero(held) if held.any() else train
    logits = np.vstack([dense(part) @ table + bias
                        for part in np.array_split(check, max(1, len(check) // 64))])
    temperatures = np.geomspace(0.2, 5, 30)
    losses = [-np.log(softmax(logits / t)[np.arange(len(check)), label[check]] + 1e-12).mean()
              for t in temperatures]
    temperature = float(temperatures[int(np.argmin(losses))])
    usual, least = _usual_subwords(found, label, held, len(languages))
    return LanguageModel(languages, table.astype(np.float32), bias, temperature, usual, least)


def _usual_subwords(found: pd.DataFrame, label: np.ndarray, held: np.ndarray,
                    languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each bucket in each language's texts, and the least mean of it in an accepted text.

    The limit lies a third of the way from the median of held-out texts to a text whose subwords are spread
    evenly over all buckets, or lower where more than one in twenty held-out texts would miss it."""
    usual = np.zeros((BUCKETS, languages), dtype=np.float32)
    least = np.zeros(languages)
    for k in range(languages):
        own = np.flatnonzero(label == k)
        train = own[~held[own]] if not held[own].all() else own
        check = own[held[own]] if held[own].any() else own
        counts = np.full(BUCKETS, 0.5)
        for r in train:
            counts[found["ids"][r]] += np.multiply(found["shares"][r], found["size"][r])
        usual[:, k] = np.log(counts / counts.sum())
        means = [float(np.dot(usual[found["ids"][r], k], found["shares"][r])) for r in check]
        middle = np.median(means)
        least[k] = min(np.quantile(means, 0.05), middle - (middle - usual[:, k].mean()) / 3)
    return usual, least


def hash_order(ids: np.ndarray, shares: np.ndarray) -> float:
    """A reproducible pseudo-random position of a sampled text, whatever order it arrived in."""
    return float(np.modf(np.dot(np.sin(np.asarray(ids, dtype=np.float64)), shares) * 1e4)[0])


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``rejected`` to every row, reading its whole text.

    ``lang_pred`` is the most probable learned language and ``score`` its calibrated probability.  A
    text that is null or has no letter gets ``und`` and 0.  ``rejected`` marks those and texts whose
    subwords are unusual in the predicted language, as in languages that were not learned.  Only the text is looked at.  Columns of the input with
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
             T.StructField("rejected", T.BooleanType())]
    names = [f.name for f in added]
    rows = docs.drop(*names)

    def run(batches):
        m = shared.value
        for batch in chunks(batches, text, CHUNK_BYTES // 2):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            known = np.array([bool(m.languages) and has_letter(t) for t in texts], dtype=bool)
            names_, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            accepted = np.zeros(len(texts), dtype=bool)
            if known.any():
                best, scores[known], accepted[known] = m.judge(
                    [t for t, k in zip(texts, known, strict=True) if k])
                names_[known] = np.array(m.languages, dtype=object)[best]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names_, pa.string()), pa.array(scores),
                 pa.array(~accepted)], [*batch.schema.names, *names])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *added]))


def remainder(key: Column, parts: int) -> Column:
    """The part, from 0 to ``parts`` - 1, that a key falls into by the CRC-32 of its text."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(parts))
