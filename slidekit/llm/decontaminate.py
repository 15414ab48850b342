"""Finds and removes benchmark passages in training documents.

Windows of consecutive benchmark words go to the executors as sorted hashes.  Every window of a document is
looked up there, and hits are verified word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidekit.llm.text import UPPER, Words, chunks, mix

# Letters and digits of ASCII and every other non-ASCII character.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(UPPER, UPPER.lower())
WORD_BYTES = np.array([x > 127 or chr(x).isalnum() for x in range(256)])
MAX_TABLE_CHARS = 16_000_000  # at most six times as many bytes in the table
_STEPS = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def _window_hashes(words: Words, length: int) -> np.ndarray:
    """A hash for ``length`` words from each word on, whatever text they belong to."""
    n = max(len(words.hashes) - length + 1, 0)
    return mix(sum((words.hashes[i:i + n] * _STEPS[i] for i in range(length)), np.zeros(n, np.uint64)))


def _first_words(words: Words, length: int, exact: bool = False) -> np.ndarray:
    """Words from which ``length`` words follow in the same text; ``exact``: which are the whole text."""
    sizes = np.diff(words.bounds)
    left = np.repeat(words.bounds[1:], sizes) - np.arange(words.bounds[0], words.bounds[-1])
    return np.flatnonzero(np.repeat(sizes, sizes) == length if exact else left >= length)


class Windows:
    """The word windows of benchmark items as sorted hashes, with the words to verify hits.

    An item of at least ``size`` words has one window per start; a shorter one is a single window."""

    def __init__(self, items: list[tuple], size: int):
        self.items = [str(item) for item, _ in items]
        words = Words(pa.array([text for _, text in items], pa.string()), WORD_BYTES)
        self.bounds, self.low, self.starts, self.ends = words.bounds, words.low, words.starts, words.ends
        self.by_length = {}
        for length in range(1, size + 1):
            first = _first_words(words, length, exact=length < size)
            if length < size:
                first = first[np.isin(first, self.bounds[:-1])]
            if len(first):
                hashes = _window_hashes(words, length)[first]
                order = np.argsort(hashes, kind="stable")
                self.by_length[length] = hashes[order], first[order]

    def _same(self, words: Words, at: int, own: int, length: int) -> bool:
        return all(np.array_equal(words.low[words.starts[at + i]:words.ends[at + i]],
                                  self.low[self.starts[own + i]:self.ends[own + i]]) for i in range(length))

    def scan(self, words: Words) -> dict[int, tuple[list[tuple[int, int]], set[str]]]:
        """For each text with hits: stretches of word positions covered by windows, and the items they are from."""
        found: dict[int, tuple[list, set]] = {}
        for length, (hashes, starts) in self.by_length.items():
            first = _first_words(words, length)
            wanted = _window_hashes(words, length)[first]
            low = np.searchsorted(hashes, wanted)
            hit = hashes[np.minimum(low, len(hashes) - 1)] == wanted
            high = np.searchsorted(hashes, wanted[hit], side="right")
            texts = np.searchsorted(words.bounds, first[hit], side="right") - 1
            for at, text, a, b in zip(first[hit].tolist(), texts.tolist(), low[hit].tolist(), high.tolist(), strict=True):
                same = [own for own in starts[a:b].tolist() if self._same(words, at, own, length)]
                if same:
                    spans, items = found.setdefault(text, ([], set()))
                    start = at - int(words.bounds[text])
                    spans.append((start, start + length))
                    items.update(self.items[i] for i in np.searchsorted(self.bounds, same, side="right") - 1)
        return {text: (merge(spans), items) for text, (spans, items) in found.items()}


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Unites overlapping and touching stretches."""
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def _tables(benchmark: DataFrame, item: str, text: str, size: int) -> Iterator[Windows]:
    """Window tables of bounded size that together hold every item.

    A benchmark beyond the bound is cut by item into several tables, one at a time."""
    rows, chars = [], 0
    for row in benchmark.select(item, text).toLocalIterator():
        rows.append((row[0], row[1]))
        chars += len(row[1] or "")
        if chars > MAX_TABLE_CHARS:
            yield Windows(rows, size)
            rows, chars = [], 0
    yield Windows(rows, size)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def hit_words(docs: DataFrame, benchmark: DataFrame, text: str, item: str, item_text: str,
              size: int) -> DataFrame:
    """Adds ``_words`` (their number), ``_spans`` (word positions hit) and ``_items`` to each row."""
    out = docs.withColumns({
        "_words": F.lit(0).cast("long"), "_items": F.array().cast("array<string>"),
        "_spans": F.array().cast("array<struct<start:bigint,end:bigint>>")})
    names = out.columns
    for windows in _tables(benchmark, item, item_text, size):
        table = docs.sparkSession.sparkContext.broadcast(windows)

        def run(batches, table=table):
            for batch in chunks(batches, text, 1 << 19):
                words = Words(batch.column(text), WORD_BYTES)
                spans, items = batch.column("_spans").to_pylist(), batch.column("_items").to_pylist()
                for i, (hits, found) in table.value.scan(words).items():
                    known = [(x["start"], x["end"]) for x in spans[i]]
                    spans[i] = [{"start": a, "end": b} for a, b in merge(hits + known)]
                    items[i] = sorted(found | set(items[i]))
                done = {"_words": pa.array(np.diff(words.bounds), pa.int64()), "_spans": pa.array(spans, _SPANS),
                        "_items": pa.array(items, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays(
                    [done.get(n, batch.column(n)) for n in names], names)

        out = out.mapInArrow(run, out.schema)
    return out


def _n_hit():
    return F.aggregate("_spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", size: int = 10) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a benchmark window) and ``items``.

    Words are lower-cased runs of letters, digits and non-ASCII characters.  A window is ``size``
    consecutive words of an item; an item of fewer words is one window.  Null or empty texts have no
    words and no hits, on either side; an empty benchmark hits nothing.  Repeated rows are judged
    each for itself.  ``items`` holds item ids as strings, sorted.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    return hit_words(rows, benchmark, "_text", item, item_text, size).select(
        F.col("_key").alias(key), F.col("_words").alias("n_words"), _n_hit().alias("n_hit"),
        F.col("_items").alias("items"))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                         item: str = "item_id", item_text: str = "text", size: int = 10,
                         drop_share: float = 0.5) -> DataFrame:
    """Cuts benchmark passages out of texts and drops documents that mostly consist of them.

    A document goes when at least ``drop_share`` of its words are hit; otherwise the hit stretches
    are removed, with what lies between their words, and the rest stays as it was.  Columns are those
    of the input.  Documents without a hit are returned unchanged, null texts included.
    """

    @F.pandas_udf("string")
    def cut(values: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without(t, [(x["start"], x["end"]) for x in s])
                          for t, s in zip(values, spans, strict=True)], dtype=object)

    names = docs.columns
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    at = f"c{names.index(text)}"
    return (hit_words(rows, benchmark, at, item, item_text, size)
            .filter((F.size("_spans") == 0) | (_n_hit() < drop_share * F.col("_words")))
            .withColumn(at, cut(at, "_spans"))
            .drop("_words", "_spans", "_items").toDF(*names))


def without(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """The text without the characters from the first to the last word of each stretch."""
    if not spans:
        return text
    places = [m.span() for m in WORD.finditer(text.translate(_LOWER))]
    kept, at = [], 0
    for a, b in spans:
        kept.append(text[at:places[a][0]])
        at = places[b - 1][1]
    return "".join(kept) + text[at:]
