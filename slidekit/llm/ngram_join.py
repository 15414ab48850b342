"""Near duplicates: documents linked by the Jaccard similarity of their word n-grams.

The overlaps of all documents are the product of the sparse document by n-gram matrix with its
transpose, added up over blocks of n-grams.  Three exact steps keep that product small:

1. The n-gram axis is cut into blocks.  The sizes of two linked documents bound the number of n-grams in
   which they differ.  With more blocks than that they agree in whole blocks, and in how many follows from
   the sizes too.  Only documents that have so many blocks in common with others go on.
2. An n-gram of a single document adds to no overlap, so only its number is kept.  Of the others,
   the rarest few are enough to meet every linked partner, again by the sizes.
3. Overlaps are counted first with one document of each n-gram's column.  Documents it links form a
   component, and later only pairs between components are counted.  Pairs are discarded before counting
   where their sizes, or a short digest of what they share with others, leave no room for the overlap.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidekit.llm.components import connected_components
from slidekit.llm.storage import sent_if_small, stored
from slidekit.llm.text import Words, chunks, mix

_STEPS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
FILTER_BITS = 1 << 24
FILTER_PARTS = 64
SLICE_BYTES = 1 << 18  # of text at a time; working arrays take many times that
PARITY = [f"p{i}" for i in range(8)]
BLOCKS = [f"g{i}" for i in range(8)]  # the n-grams of a set by their last three bits


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct ``size``-grams of words of every text, hashed and sorted.

    A text with fewer words, but not none, has its whole word sequence as its only one."""
    words = Words(texts)
    h = words.hashes
    n = max(len(h) - size + 1, 0)
    grams = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        grams += h[i:i + n] * _STEPS[i]
    grams = mix(grams)
    out = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(grams[a:b - size + 1]))
        elif b > a:
            short = np.uint64(b - a) + (h[a:b] * _STEPS[:b - a]).sum(dtype=np.uint64)
            out.append(mix(np.array([short], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def set_id(grams: np.ndarray) -> int:
    """One number for a set of n-grams; equal sets have equal numbers."""
    total = mix(grams ^ np.uint64(0xA0761D6478BD642F)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(grams))], dtype=np.uint64)).view(np.int64)[0])


@dataclass(frozen=True)
class Blocks:
    """How the n-gram axis is cut for documents of similar size, at a similarity of ``percent``.

    Sizes fall into bands such that linked documents are in one band or in neighbouring ones.  The
    cut of a band serves pairs whose smaller document is in it."""

    percent: int

    @lru_cache(maxsize=4096)
    def first_size(self, band: int) -> int:
        return 1 if band == 0 else 100 * self.first_size(band - 1) // self.percent + 1

    def band(self, size: int) -> int:
        band = 0
        while self.first_size(band + 1) <= size:
            band += 1
        return band

    @lru_cache(maxsize=4096)
    def edges(self, band: int) -> tuple[np.ndarray, int] | None:
        """Limits between blocks, and how many empty blocks there are to spare.

        None where linked documents cannot differ."""
        largest = self.first_size(band + 1) - 1
        differing = (100 - self.percent) * largest // self.percent
        if not differing:
            return None
        spare = 0
        for _ in range(8):  # more blocks mean more empty ones
            count = differing + 1 + spare
            empty = count * np.exp(-self.first_size(band) / count)
            spare = int(empty + 2 * np.sqrt(empty))
        count = differing + 1 + spare
        return (np.arange(1, count, dtype=np.float64) * (2.0**64 / count)).astype(np.uint64), spare

    def signatures(self, grams: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """For each cut the document takes part in, a number for the content of each block, and how many of
        these numbers any linked document with other n-grams has too; that is at least one.

        Two documents of which one has no more empty blocks than are spared agree in a block that is not
        empty.  Those with more also give their empty blocks."""
        size = len(grams)
        band = self.band(size)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)))
        out = []
        for cut in (band, band - 1):
            found = self.edges(cut) if cut >= 0 else None
            if found is None:
                continue
            limits, spare = found
            places = np.concatenate(([0], np.searchsorted(grams, limits), [len(grams)]))
            content = total[places[1:]] - total[places[:-1]]
            names = (np.arange(len(content), dtype=np.uint64) + np.uint64(cut << 32)) * _STEPS[20]
            empty = places[1:] == places[:-1]
            signs = mix(content * _STEPS[21] + names)
            # In the lower cut the linked document is the smaller one, and below this one's band.
            partner = 100 * size // self.percent if cut == band else self.first_size(band) - 1
            differing = min((size + partner) * (100 - self.percent) // (100 + self.percent),
                            len(content) - 1 - spare)
            common = len(content) - differing - min(int(empty.sum()), spare)
            out.append((signs if empty.sum() > spare else signs[~empty], common))
        return out


def _read_sets(docs: DataFrame, size: int, kind: str, row) -> DataFrame:
    """Runs ``row(set)`` for every text of ``docs`` (``id``, ``text``); null results are left out."""
    names = [f.strip().split(" ")[0] for f in kind.split(",")]
    types = {"long": pa.int64(), "array<long>": pa.list_(pa.int64())}
    kinds = [types[f.strip().split(" ")[1]] for f in kind.split(",")]

    def run(batches):
        for batch in chunks(batches, "text", SLICE_BYTES):
            found = [row(s) for s in ngram_sets(batch.column("text"), size)]
            keep = [i for i, x in enumerate(found) if x is not None]
            columns = [pa.array([found[i][c] for i in keep], t) for c, t in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(keep, pa.int64())), *columns], ["id", *names])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, f"id {id_type}, {kind}")


def _signature_rows(docs: DataFrame, size: int, blocks: Blocks) -> DataFrame:
    """``sign`` and ``set`` for every block of every document."""

    def run(batches):
        for batch in chunks(batches, "text", SLICE_BYTES):
            signs, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for grams in ngram_sets(batch.column("text"), size):
                for found, _ in blocks.signatures(grams) if len(grams) else []:
                    signs.append(found)
                    owners.append(np.full(len(found), set_id(grams)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(signs).view(np.int64)), pa.array(np.concatenate(owners))],
                ["sign", "set"])

    return docs.select("text").mapInArrow(run, "sign long, set long")


def _bitmap(signs: DataFrame) -> np.ndarray:
    """A bit for the hash of every signature: a filter of fixed size that lets all of them through.

    The executors pack the bits, so the Spark driver receives ``FILTER_PARTS`` byte strings."""
    width = FILTER_BITS // FILTER_PARTS // 8
    place = F.col("sign").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = signs.select(F.shiftright(place, 3).cast("int").alias("at"),
                        F.expr("shiftleft(1, cast(sign & 7 as int))").alias("bit")) \
        .groupBy("at").agg(F.bit_or("bit").alias("bits")).withColumn("part", F.expr(f"at div {width}"))

    def pack(group: pa.Table) -> pa.Table:
        out = np.zeros(width, dtype=np.uint8)
        out[group["at"].to_numpy() % width] = group["bits"].to_numpy()
        return pa.table({"part": group["part"][:1], "packed": pa.array([out.tobytes()], pa.binary())})

    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, packed in bits.groupBy("part").applyInArrow(pack, "part long, packed binary").collect():
        out[part * width:(part + 1) * width] = np.frombuffer(packed, dtype=np.uint8)
    return out


def _room(percent: int) -> Column:
    """Whether two sets can reach the similarity, by their sizes, the n-grams they share with any other
    set, and the parities of these.  The second set's columns start with an underscore."""
    apart = sum((F.bit_count(F.col(p).bitwiseXOR(F.col("_" + p))) for p in PARITY), F.lit(0))
    most = F.least("shared", "_shared", (F.col("shared") + F.col("_shared") - apart) / 2)
    return most * (100 + percent) >= (F.col("size") + F.col("_size")) * percent


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets reach the similarity.

    Overlaps are added up block by block of the n-gram axis.  After each block a pair is discarded when
    all that is left of the smaller set could not bring it to the overlap that the sizes demand.

    Files understate the size of n-gram arrays and parities, which repeat a lot, so here and below the
    joins that carry them are sorted: Spark would otherwise broadcast tables many times its limit."""
    left, right = [sets.select(F.col("set").alias(name), F.col("size").alias(f"n{name}"),
                               *[F.col(g).alias(g + name) for g in BLOCKS]) for name in "ab"]
    found = pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b")
    demanded = (F.col("na") + F.col("nb")) * percent
    overlap = F.lit(0)
    for i, g in enumerate(BLOCKS):
        overlap = overlap + F.size(F.array_intersect(g + "a", g + "b"))
        rest = [sum((F.size(later + name) for later in BLOCKS[i + 1:]), F.lit(0)) for name in "ab"]
        found = found.filter((overlap + F.least(*rest)) * (100 + percent) >= demanded)
    return found.select("a", "b")


def _links(grams: DataFrame, percent: int) -> DataFrame:
    """Edges between sets (``set``, ``size``, ``grams``) that join exactly those which links join."""
    cells = grams.select("set", "size", F.explode("grams").alias("gram"))
    columns = cells.groupBy("gram").count().filter("count > 1")
    # The parity of the n-grams that fall on each of 512 bits: sets differ in at least as many n-grams as
    # their parities differ in bits.
    bit = F.expr("shiftleft(1L, cast(gram & 63 as int))")
    word = F.expr("shiftright(gram, 6) & 7")
    parity = [F.bit_xor(F.when(word == i, bit).otherwise(0)).alias(p) for i, p in enumerate(PARITY)]
    # By document: its n-grams that others have too, rarest first.
    shared = F.size("grams")
    enough = (shared - F.ceil(F.col("size") * percent / 100 - 1e-9) + 1).cast("int")
    sets = stored(cells.join(columns, "gram").groupBy("set", "size")
                  .agg(F.sort_array(F.collect_list(F.struct("count", "gram"))).alias("c"), *parity)
                  .select("set", "size", F.col("c.gram").alias("grams"), *PARITY)
                  .filter(shared * 100 >= F.col("size") * percent)
                  .select("set", "size", shared.alias("shared"), *PARITY,
                          F.slice("grams", 1, enough).alias("rarest"),
                          *[F.expr(f"filter(grams, g -> g & 7 = {i})").alias(name)
                            for i, name in enumerate(BLOCKS)]), "shared-grams")
    rare = stored(sets.select("set", "size", "shared", *PARITY, F.explode("rarest").alias("gram")),
                  "rare-grams")
    facts = ["set", "size", "shared", *PARITY]
    # The hub of a column has the fewest n-grams of its own, and then the most in all.
    hubs = rare.groupBy("gram").agg(F.min(F.struct(
        (F.col("size") - F.col("shared")).alias("own"), (-F.col("size")).alias("rank"), *facts))
        .alias("hub")).select("gram", *[F.col("hub." + c).alias("_" + c) for c in facts])
    first = rare.join(hubs.hint("merge"), "gram").filter((F.col("set") != F.col("_set")) & _room(percent)).select(
        F.col("set").alias("a"), F.col("_set").alias("b")).distinct()
    links = stored(_linked(first, sets, percent), "links")
    parts = connected_components(links)
    placed = rare.join(parts.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    open_columns = placed.groupBy("gram").agg(
        (F.min("component") != F.max("component")).alias("open")).filter("open").select("gram")
    rest = stored(placed.join(open_columns, "gram", "left_semi"), "open-grams")
    other = rest.select("gram", *[F.col(c).alias("_" + c) for c in [*facts, "component"]])
    later = rest.join(other.hint("merge"), (rest["gram"] == other["gram"])
                      & (F.col("component") < F.col("_component")) & _room(percent)).select(
        F.col("set").alias("a"), F.col("_set").alias("b")).distinct()
    return links.unionByName(_linked(later, sets, percent))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                          percent: int = 80) -> DataFrame:
    """Groups documents that are linked, directly or over others, by similar word n-grams.

    Two documents are linked when their sets of ``size``-grams have at least ``percent`` hundredths of
    their union in common.  Returns one row per input row: the key, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest key that links reach, the document's own included.  Words are
    lower-cased (A to Z) and split at white space.  A text with fewer words than ``size`` has its whole
    sequence as one n-gram; null texts and texts without words have none and are linked with nothing.
    Rows that repeat a key or a text are separate documents with equal sets.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    blocks = Blocks(percent)
    signs = stored(_signature_rows(rows, size, blocks).groupBy("sign").agg(
        (F.min("set") != F.max("set")).alias("shared")).filter("shared").select("sign"), "shared-blocks")
    bits = docs.sparkSession.sparkContext.broadcast(_bitmap(signs))

    def describe(grams: np.ndarray) -> tuple:
        if not len(grams):
            return None, 0, [], 0, [], 0
        cuts = []
        for found, common in blocks.signatures(grams):
            at = found & np.uint64(FILTER_BITS - 1)
            hit = (bits.value[(at >> np.uint64(3)).astype(np.int64)]
                   >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1)
            cuts += [found[hit == 1].view(np.int64) if hit.sum() >= common else [], common]
        return set_id(grams), len(grams), *cuts, *[[], 0] * (2 - len(cuts) // 2)

    known = stored(_read_sets(rows, size, "set long, size long, signs_0 array<long>, common_0 long, "
                              "signs_1 array<long>, common_1 long", describe), "sets")
    cuts = F.array(*[F.struct(F.lit(i).alias("cut"), F.col(f"common_{i}").alias("common"),
                              F.col(f"signs_{i}").alias("signs")) for i in range(2)])
    found = (known.select("set", F.explode(cuts).alias("c"))
             .select("set", "c.cut", "c.common", F.explode("c.signs").alias("sign")).distinct()
             .join(signs, "sign", "left_semi")
             .groupBy("set", "cut", "common").count().filter("count >= common")
             .select("set").distinct())
    least = known.filter("set is not null").groupBy("set").agg(F.min("id").alias("least"))
    wanted = stored(least.join(found, "set").select(F.col("least").alias("id")).distinct(), "candidates")
    grams = _read_sets(rows.join(sent_if_small(wanted), "id", "left_semi"), size,
                       "set long, size long, grams array<long>",
                       lambda g: (set_id(g), len(g), g.view(np.int64)) if len(g) else None)
    grams = stored(grams.select("set", "size", "grams").dropDuplicates(["set"]), "candidate-grams")
    parts = connected_components(_links(grams, percent))
    ids = least.join(parts.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    lowest = ids.groupBy("component").agg(F.min("least").alias("component_id"))
    by_set = stored(ids.join(lowest, "component").select("set", "component_id"), "set-components")
    linked = known.join(by_set, "set").select("id", "size", "component_id")
    alone = known.filter("set is null").select("id", "size", F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(key), F.col("size").alias("n_shingles"),
                                            "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                         percent: int = 80) -> DataFrame:
    """Keeps one document of every group: that with the smallest key.  All columns are returned unchanged.

    A document is known by its key and its text, so different texts under one key, or without a key, are
    judged each for itself; a document with a key stays before one without.  Documents without words stay.
    Rows that repeat both key and text of one that stays are kept, as they are the same document.
    """
    name = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"),
                    F.xxhash64(text).alias("digest"))
    groups = near_duplicate_groups(docs.select(name.alias("id"), F.col(text).alias("text")), "id", "text",
                                   size, percent)
    gone = stored(groups.filter(F.col("id") != F.col("component_id"))
                  .select("id.key", "id.digest").distinct(), "near-duplicates")
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("own"), F.xxhash64(text).alias("content"))
    return rows.join(sent_if_small(gone), F.col("own").eqNullSafe(F.col("key"))
                     & (F.col("content") == F.col("digest")), "left_anti").select("row.*")
