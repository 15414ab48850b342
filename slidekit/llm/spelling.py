"""Groups spelling variants: pairs of words one edit apart, found by composing finite-state machines.

The machine that accepts pairs of near words is the vocabulary's minimal acceptor, composed with a
transducer that makes one edit, composed with the acceptor again.  It is never built as a whole.  Before the
edit both words have taken the same path, and after it too, so the pairs fall apart by the state in which the
composed machine starts a short stretch that holds the edit, and by what follows the stretch.  Spark deals out
these partitions; the few letters in between bound how many words one can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidekit.llm.storage import stored
from slidekit.llm.text import lower_ascii

LETTERS = r"A-Za-zÀ-ÿ"
STRETCH = 4  # letters between the known parts of a partition; more only where a word has over MAX_STRETCHES
MAX_STRETCHES = 8


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 7) -> DataFrame:
    """``key`` and ``word`` for every maximal run of letters (A to Z and U+00C0 to U+00FF, in both cases) with
    at least ``least`` of them.  Only A to Z are lower-cased.  Null and empty texts have none."""
    runs = F.regexp_extract_all(text, F.lit(f"([{LETTERS}]{{{least},}})"), F.lit(1))
    return docs.select(key, F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


class Acceptor:
    """The minimal acyclic automaton of a sorted list of distinct words; its first state is ``start``."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        states: dict[tuple, int] = {}
        path: list[list] = [[{}, False]]  # the states along the last word, which can still get arcs
        last = ""

        def close(keep: int) -> None:
            while len(path) > keep:
                arcs, final = path.pop()
                state = states.setdefault((final, *arcs.items()), len(self.arcs))
                if state == len(self.arcs):
                    self.arcs.append(arcs)
                    self.final.append(final)
                if path:
                    path[-1][0][last[len(path) - 1]] = state
                else:
                    self.start = state

        for word in words:
            same = 0
            while same < len(last) and same < len(word) and last[same] == word[same]:
                same += 1
            close(same + 1)
            path.extend([{}, False] for _ in word[same:])
            path[-1][1] = True
            last = word
        close(0)

    def common(self, one: int, other: int) -> Iterator[str]:
        """What both states accept."""
        ahead = [(one, other, "")]
        while ahead:
            one, other, read = ahead.pop()
            if self.final[one] and self.final[other]:
                yield read
            left, right = self.arcs[one], self.arcs[other]
            for letter in left.keys() & right.keys():
                ahead.append((left[letter], right[letter], read + letter))

    def one_edit_pairs(self) -> Iterator[tuple[str, str, int]]:
        """Accepted pairs that differ by one replaced or inserted letter, each once: the shorter or smaller
        word, the other, and the length of what both start with."""
        ahead = [(self.start, "")]
        while ahead:
            state, read = ahead.pop()
            arcs = sorted(self.arcs[state].items())
            for i, (letter, target) in enumerate(arcs):
                ahead.append((target, read + letter))
                for rest in self.common(state, target):  # the letter is inserted, after all equal ones
                    if not rest.startswith(letter):
                        yield read + rest, read + letter + rest, len(read)
                for other, across in arcs[i + 1:]:
                    for rest in self.common(target, across):
                        yield read + letter + rest, read + other + rest, len(read)


def _partitions(words: DataFrame) -> DataFrame:
    """``size`` (of the shorter word), ``start`` and ``end`` (of the stretch in it), with ``word`` and ``n``.

    Pairs of words with ``size`` and ``size`` or ``size + 1`` letters meet where they begin to differ."""
    length = F.length("word")
    by_size = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    width = F.greatest(F.lit(STRETCH), F.ceil(F.col("size") / MAX_STRETCHES)).cast("int")
    starts = F.when(F.col("size") > 0, F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), width))
    return by_size.select("word", "n", "size", width.alias("width"), F.explode(F.coalesce(
        starts, F.array(F.lit(0)))).alias("start")).select(
        "word", "n", "size", "start", F.least(F.col("start") + F.col("width"), "size").alias("end"))


def _near_in_group(words: list[str], counts: list[int], size: int, start: int, end: int) -> dict[str, list]:
    """For each word of a partition the number of near words found there and the most frequent of them."""
    after = size - end
    middle = {w[start:len(w) - after]: (w, n) for w, n in zip(words, counts, strict=True)}
    found: dict[str, list] = {}
    for a, b, same in Acceptor(sorted(middle)).one_edit_pairs():
        if len(a) != end - start or (same == len(a) and after):
            continue  # another partition has this pair
        for (word, _), (near, n) in ((middle[a], middle[b]), (middle[b], middle[a])):
            known = found.get(word)
            if known is None:
                found[word] = [1, n, near]
            else:
                known[0] += 1
                if (-n, near) < (-known[1], known[2]):
                    known[1:] = n, near
    return found


def near_words(words: DataFrame) -> DataFrame:
    """For every word with near ones: ``n_near``, and ``best`` with ``best_n``, the most frequent of them.

    ``words`` has distinct ``word`` and ``n``.  Words are near when one inserted, deleted or replaced code
    point makes them equal.  Of equally frequent ones the first in code-point order is the best."""
    around = F.xxhash64("size", "start", F.substring("word", F.lit(1), F.col("start")),
                        F.expr("substring(word, length(word) - (size - end) + 1)"))
    groups = _partitions(words).groupBy("size", "start", "end", around.alias("around")).agg(
        F.collect_list("word").alias("words"), F.collect_list("n").alias("counts")).filter(F.size("words") > 1)

    def run(batches):
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                known = {}
                for w, n in zip(r["words"], r["counts"], strict=True):  # different surroundings may share a hash
                    known.setdefault((w[:r["start"]], w[len(w) - r["size"] + r["end"]:]), []).append((w, n))
                for same in known.values():
                    if len(same) > 1:
                        found = _near_in_group(*map(list, zip(*same, strict=True)), r["size"], r["start"], r["end"])
                        rows += [(word, *best) for word, best in found.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                    [pa.string(), pa.int64(), pa.int64(), pa.string()])], ["word", "near", "n", "best"])

    found = groups.select("size", "start", "end", "words", "counts").mapInArrow(
        run, "word string, near long, n long, best string")
    best = F.min(F.struct((-F.col("n")).alias("rank"), "best"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", F.col("b.best").alias("best"), (-F.col("b.rank")).alias("best_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at the word.

    Every round doubles the steps taken.  Frequencies grow along a chain, so it cannot close."""
    now = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(now.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "spelling-roots")
        if moved.filter("moved").isEmpty():
            return now
        now = moved.drop("moved")


def group_variants(occurrences: DataFrame, word: str = "word", least_letters: int = 7, least_count: int = 2,
                   ratio: int = 10) -> DataFrame:
    """Names for every word the accepted spelling that it is probably a variant of.

    ``occurrences`` has one row per occurrence.  Words with fewer than ``least_letters`` code points or
    ``least_count`` occurrences are left out, and null ones.  Returns ``word``, ``n`` (occurrences), ``n_near``
    (words one edit away), ``form`` (the most frequent of these if it occurs at least ``ratio`` times as often,
    else null), ``form_n`` (its occurrences) and ``root`` (where following forms ends; the word itself if it has
    none).
    """
    words = stored(occurrences.select(F.col(word).alias("word")).filter(F.length("word") >= least_letters)
                   .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count), "spelling-words")
    accepted: Column = F.col("best_n") >= F.col("n") * ratio
    found = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(accepted, F.col("best")).alias("form"), F.when(accepted, F.col("best_n")).alias("form_n")),
        "spelling-forms")
    roots = _roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
