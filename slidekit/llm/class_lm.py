"""Perplexity of texts under a class-based bigram model.

Every word belongs to a class, and a text's probability is the product, over its words, of the
probability of the word's class after the class before and of the word within its class.  Classes come
from exchange clustering: words move one at a time to the class where the likelihood of the training
texts' class bigrams is highest.

A few hundred words are clustered first, one by one, and the rest by shape, the last letters of the word.
Then Spark counts which classes stand before and after each word, and every word moves to its best class,
all at once, in sweeps over the texts.  Words are sent to every task up to a bound; words beyond it, the rarest,
keep the class of their shape.  Word counts cover the whole vocabulary: those of rare words meet the texts'
words in a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidekit.llm.storage import stored
from slidekit.llm.text import Words, chunks

SINGLE_WORDS = 384
SHAPES = 128
UNITS = SINGLE_WORDS + SHAPES
END_WORD = np.uint64(0x5851F42D4C957F2D)
_FLUSH_WORDS = 3_000_000


def word_shapes(words: Words) -> np.ndarray:
    """The group of each word by its last three bytes (fewer in shorter words)."""
    value = np.zeros(len(words.ends), dtype=np.int64)
    for back in (1, 2, 3):
        at = words.ends - back
        value = value * 257 + np.where(at >= words.starts, words.low[np.maximum(at, 0)], 0)
    return (value * 2654435761 >> 7) % SHAPES


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (hash), ``shape`` and ``n`` of every distinct word, and of the end of a text."""

    def run(batches):
        waiting, size = [], 0

        def flush():
            hashes, shapes = (np.concatenate(x) for x in zip(*waiting, strict=True))
            word, first, n = np.unique(hashes, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(word.view(np.int64)), pa.array(shapes[first].astype(np.int32)),
                 pa.array(n.astype(np.int64))], ["word", "shape", "n"])

        for batch in chunks(batches, text):
            words = Words(batch.column(text))
            ends = np.full(batch.num_rows, END_WORD)
            waiting.append((np.concatenate((words.hashes, ends)),
                            np.concatenate((word_shapes(words), np.full(len(ends), -1)))))
            size += len(waiting[-1][0])
            if size > _FLUSH_WORDS:
                yield flush()
                waiting, size = [], 0
        if waiting:
            yield flush()

    parts = docs.select(text).mapInArrow(run, "word long, shape int, n long")
    return parts.groupBy("word").agg(F.max("shape").alias("shape"), F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, sorted, counts and shapes of the words above the count that at most ``most`` words reach.

    They arrive as a few packed byte strings, not as rows."""
    step = F.floor(F.log2("n") * 8).cast("int")
    sizes = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    total, least = 0, None
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        least = row["step"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def pack(batches):
        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy() for i in range(3)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["packed"])

    packed = counts.filter(step >= least).select("word", "n", "shape").mapInArrow(pack, "packed binary").collect()
    rows = np.frombuffer(b"".join(r.packed for r in packed), dtype=np.int64).reshape(-1, 3)
    words = rows[:, 0].astype(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], rows[order, 1], rows[order, 2]


def look_up(table: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each word in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return at, table[at] == words


def _units(words: Words, single: np.ndarray) -> np.ndarray:
    """The clustered unit of each word: itself if frequent, else its shape."""
    at, known = look_up(single, words.hashes)
    return np.where(known, at, SINGLE_WORDS + word_shapes(words))


def _with_edges(units: np.ndarray, bounds: np.ndarray, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """Previous and next unit of every step; each text starts and ends at ``edge``."""
    following = np.insert(units, bounds[1:], edge)
    previous = np.insert(units, bounds[:-1], edge)
    return previous, following


def count_bigrams(docs: DataFrame, single: np.ndarray, text: str = "text") -> np.ndarray:
    """How often each unit follows each other in the texts; unit ``UNITS`` stands for their edges."""
    side = UNITS + 1
    table = docs.sparkSession.sparkContext.broadcast(single)

    def run(batches):
        total = np.zeros(side * side, dtype=np.int64)
        for batch in chunks(batches, text):
            words = Words(batch.column(text))
            before, after = _with_edges(_units(words, table.value), words.bounds, UNITS)
            total += np.bincount(before * side + after, minlength=side * side)
        cell = np.flatnonzero(total)
        for part in np.array_split(cell, len(cell) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int32)), pa.array(total[part])], ["cell", "n"])

    found = (docs.select(text).mapInArrow(run, "cell int, n long").groupBy("cell")
             .agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(side * side)
    out[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(np.float64)
    return out.reshape(side, side)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange_clusters(bigrams: np.ndarray, classes: int, sweeps: int = 12, seed: int = 5) -> np.ndarray:
    """Assigns each unit to one of ``classes`` so that class bigrams are as likely as can be.

    Starts from a seeded random assignment.  Moves one unit at a time, the most frequent first, to its
    best class until a sweep changes nothing.
    """
    n = len(bigrams)
    order = np.argsort(-bigrams.sum(axis=0), kind="stable")
    member = np.random.default_rng(seed).integers(0, classes, n)
    onehot = np.eye(classes)[member]
    cells = onehot.T @ bigrams @ onehot
    for _ in range(sweeps):
        moved = False
        for u in order:
            own = bigrams[u, u]
            nexts = np.bincount(member, bigrams[u], classes)
            befores = np.bincount(member, bigrams[:, u], classes)
            if not nexts.any() and not befores.any():
                continue
            k = member[u]
            nexts[k] -= own
            befores[k] -= own
            cells[k] -= nexts
            cells[:, k] -= befores
            cells[k, k] -= own
            cells = np.maximum(cells, 0)
            rows, columns = cells.sum(axis=1), cells.sum(axis=0)
            gain = (_xlogx(cells + nexts) - _xlogx(cells)).sum(axis=1) \
                + (_xlogx(cells + befores[:, None]) - _xlogx(cells)).sum(axis=0)
            inner = np.diag(cells)
            gain += _xlogx(inner + nexts + befores + own) + _xlogx(inner) \
                - _xlogx(inner + nexts) - _xlogx(inner + befores)
            gain -= _xlogx(rows + nexts.sum() + own) - _xlogx(rows)
            gain -= _xlogx(columns + befores.sum() + own) - _xlogx(columns)
            best = int(np.argmax(gain))
            if gain[best] <= gain[k] + 1e-9:
                best = k
            moved |= best != k
            member[u] = best
            cells[best] += nexts
            cells[:, best] += befores
            cells[best, best] += own
        if not moved:
            break
    return member


@dataclass
class WordClasses:
    """The class of every word: its own if it is in the sorted table ``frequent``, else that of its shape."""

    frequent: np.ndarray
    member: np.ndarray
    of_shape: np.ndarray

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class, position in the table, and whether the word is there."""
        at, known = look_up(self.frequent, words.hashes)
        own = self.member[at] if len(self.member) else at
        return np.where(known, own, self.of_shape[word_shapes(words)]), at, known


def count_class_bigrams(docs: DataFrame, found: WordClasses, classes: int, text: str) -> np.ndarray:
    """How often each class follows each other; class ``classes`` stands for the edges of a text."""
    side = classes + 1
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def run(batches):
        total = np.zeros(side * side, dtype=np.int64)
        for batch in chunks(batches, text):
            words = Words(batch.column(text))
            before, after = _with_edges(shared.value.of(words)[0], words.bounds, classes)
            total += np.bincount(before * side + after, minlength=side * side)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(side * side)), pa.array(total)], ["cell", "n"])

    out = np.zeros(side * side)
    for cell, n in docs.select(text).mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        out[cell] = n
    return out.reshape(side, side)


def move_words(docs: DataFrame, found: WordClasses, fixed: np.ndarray, classes: int, text: str) -> WordClasses:
    """One exchange sweep: every word of the table but the ``fixed`` ones moves to the class where the
    likelihood is highest, as long as all others stay.

    Tasks count neighbouring classes by word.  The counts of a range of words meet in one task, which returns
    their classes as bytes."""
    side, width = classes + 1, 4096
    cells = count_class_bigrams(docs, found, classes, text) + 0.5
    bond = np.log(cells) - np.log(cells.sum(axis=1))[:, None] - np.log(cells.sum(axis=0))
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def neighbours(batches):
        waiting, size = [], 0

        def flush():
            cell, n = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n.astype(np.int64))], ["cell", "n"])

        for batch in chunks(batches, text):
            words = Words(batch.column(text))
            kind, at, known = shared.value.of(words)
            padded = np.insert(kind, words.bounds[1:], classes)  # each text is followed by an edge
            place = np.arange(len(kind)) + np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
            before = np.where(np.isin(np.arange(len(kind)), words.bounds[:-1]), classes, padded[place - 1])
            first = at[known] * (2 * side)
            waiting += [first + padded[place[known] + 1], first + side + before[known]]
            size += 2 * len(first)
            if size > _FLUSH_WORDS:
                yield flush()
                waiting, size = [], 0
        if waiting:
            yield flush()

    def choose(group: pa.Table) -> pa.Table:
        start = group["part"][0].as_py() * width
        seen = np.zeros((width, 2 * side))
        seen.ravel()[group["cell"].to_numpy() - start * 2 * side] = group["n"].to_numpy()
        score = seen[:, :side] @ bond.T + seen[:, side:] @ bond
        best = score[:, :classes].argmax(axis=1).astype(np.int16)
        return pa.table({"part": group["part"][:1], "best": pa.array([best.tobytes()], pa.binary())})

    counts = docs.select(text).mapInArrow(neighbours, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    member = found.member.copy()
    for part, best in counts.withColumn("part", F.expr(f"cell div {2 * side * width}")).groupBy("part").applyInArrow(
            choose, "part long, best binary").collect():
        own = member[part * width:(part + 1) * width]
        own[:] = np.frombuffer(best, dtype=np.int16)[:len(own)]
    member[fixed] = found.member[fixed]
    return WordClasses(found.frequent, member, found.of_shape)


@dataclass
class ClassModel:
    """Log10 probabilities of class after class (``steps``) and of a word's class as a divisor of its count
    (``within``), with the word counts.  Only ``counts``, a DataFrame, grows with the texts."""

    counts: DataFrame
    n_tokens: int
    n_words: int
    classes: WordClasses
    steps: np.ndarray
    within: np.ndarray
    frequent_n: np.ndarray


def fit_class_model(docs: DataFrame, text: str = "text", classes: int = 48,
                    most_frequent: int = 200_000, sweeps: int = 2) -> ClassModel:
    """Learns word counts, classes and class bigrams from all texts.  Null texts count as empty.

    ``most_frequent`` bounds the words that are clustered by their neighbours and whose counts are sent to
    every task; rarer ones are clustered by shape.  ``sweeps`` is how often all of them move.  Without training
    texts all counts are zero and the model is uniform over classes.
    """
    counts = stored(count_words(docs, text), "word-counts")
    totals = counts.agg(F.sum("n"), F.count("*")).first()
    frequent, frequent_n, shapes = frequent_words(counts, most_frequent)
    words = np.flatnonzero(frequent != END_WORD)
    top = np.sort(words[np.argsort(-frequent_n[words], kind="stable")[:SINGLE_WORDS]])
    seeds = exchange_clusters(count_bigrams(docs, frequent[top], text)[:UNITS, :UNITS], classes)
    of_shape = seeds[SINGLE_WORDS:]
    member = of_shape[shapes]
    member[top] = seeds[:len(top)]
    found = WordClasses(frequent, member, of_shape)
    for _ in range(sweeps if len(frequent) else 0):
        found = move_words(docs, found, top, classes, text)
    cells = count_class_bigrams(docs, found, classes, text) + 0.5
    steps = np.log10(cells / cells.sum(axis=1, keepdims=True))
    sizes = np.zeros((classes, 2))
    np.add.at(sizes, found.member[words], np.column_stack((frequent_n[words], np.ones(len(words)))))
    rare = counts.filter("shape >= 0")
    if len(frequent):
        rare = rare.filter(F.floor(F.log2("n") * 8) < int(np.floor(np.log2(frequent_n.min()) * 8)))
    for row in rare.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[of_shape[row["shape"]]] += row["n"], row["words"]
    within = -np.log10(sizes[:, 0] + 0.5 * (sizes[:, 1] + 1))
    return ClassModel(counts, totals[0] or 0, totals[1], found, steps, within, frequent_n)


def score_texts(docs: DataFrame, model: ClassModel, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Log10 probability of every whole text, and what a plain word model gives.

    Returns the key, ``n_tokens`` (words and one end), ``n_known`` (those seen in training),
    ``base_score`` (words drawn independently, with half a count added to each), ``score`` (the class
    model) and ``perplexity`` per token under the latter.  Null and empty texts consist of their end.
    Repeated rows give repeated results.
    """
    spark = docs.sparkSession
    parts = (model.classes, model.steps, model.within, model.frequent_n)
    shared = spark.sparkContext.broadcast(parts)
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"),
                       F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def run(batches):
        classes, steps, within, frequent_n = shared.value
        logs = np.log10(frequent_n + 0.5)
        edge = len(within)
        for batch in chunks(batches, "text"):
            words = Words(batch.column("text"))
            n = batch.num_rows
            doc = np.repeat(np.arange(n), np.diff(words.bounds))
            kind, at, known = classes.of(words)
            before, after = _with_edges(kind, words.bounds, edge)
            with_end = np.repeat(np.arange(n), np.diff(words.bounds) + 1)
            inner = np.bincount(with_end, steps[before, after], n) + \
                np.bincount(doc, within[kind], n)
            common = np.bincount(doc[known], logs[at[known]], n)
            n_common = np.bincount(doc[known], minlength=n)
            rare, rare_doc = words.hashes[~known], doc[~known]
            _, first, times = np.unique(rare * np.uint64(0x9E3779B97F4A7C15)
                                        + rare_doc.astype(np.uint64), return_index=True,
                                        return_counts=True)
            place = np.concatenate((np.arange(n), rare_doc[first]))
            none = np.zeros(len(first))
            # A row for each text, under a made-up word that occurs no times, and one for each rare word.
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(place)),
                batch.column("version").take(pa.array(place)),
                pa.array(np.concatenate((np.random.default_rng(n).integers(-2**63, 2**63 - 1, n),
                                         rare[first].view(np.int64)))),
                pa.array(np.concatenate((np.zeros(n), times)).astype(np.int64)),
                pa.array(np.concatenate((np.ones(n), none)).astype(np.int64)),
                pa.array(np.concatenate((np.diff(words.bounds) + 1, none)).astype(np.int64)),
                pa.array(np.concatenate((n_common, none)).astype(np.int64)),
                pa.array(np.concatenate((common, none))),
                pa.array(np.concatenate((inner, none)))],
                ["key", "version", "word", "times", "copies", "tokens", "common", "logs", "inner"])

    found = rows.mapInArrow(
        run, f"key {key_type}, version long, word long, times long, copies long, tokens long, "
        "common long, logs double, inner double")
    rare_counts = model.counts.select(F.col("word").alias("_word"), "n")
    joined = found.join(rare_counts, F.col("word") == F.col("_word"), "left")
    count = F.coalesce("n", F.lit(0))
    total = joined.groupBy("key", "version").agg(
        F.sum("copies").alias("copies"), F.sum("tokens").alias("tokens"), F.sum("inner").alias("inner"),
        F.sum(F.col("common") + F.when(count > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("logs") + F.col("times") * F.log10(count + 0.5)).alias("logs"))
    ends = int(model.frequent_n[model.classes.frequent == END_WORD].sum())
    if not ends:
        row = model.counts.filter(F.col("word") == int(END_WORD.view(np.int64))).first()
        ends = row["n"] if row else 0
    divisor = float(np.log10(model.n_tokens + 0.5 * (model.n_words + 1)))
    tokens = F.col("tokens") / F.col("copies")
    words = F.col("logs") / F.col("copies")
    return (total.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select(F.col("key").alias(key), tokens.cast("long").alias("n_tokens"),
                    (F.col("known") / F.col("copies") + int(ends > 0)).cast("long").alias("n_known"),
                    (words + float(np.log10(ends + 0.5)) - tokens * divisor).alias("base_score"),
                    (words + F.col("inner") / F.col("copies")).alias("score"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
