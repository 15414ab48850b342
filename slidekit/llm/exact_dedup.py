"""Exact duplicates by content hash, with the bytes compared inside each group of equal hashes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slidekit.llm.storage import sent_if_small, stored
from slidekit.llm.text import SPACES


def _normalised(text: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " ")


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Groups rows of equal text and names the row that stays: the one with the smallest key.

    Texts are equal when identical after each run of white space is replaced by one space; null
    counts as empty.  Returns one row per input row: the key, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` of the normalised text.  Rows with a null key never stay where another row
    of the group has a key.  Of rows that repeat the smallest key, all are marked as kept, as they
    cannot be told apart (:func:`drop_exact_duplicates` keeps one of them).

    Rows are grouped by a 128-bit hash.  The smallest and largest text of a group are found along
    the way, partly before the shuffle, so a large group of copies arrives as a few rows; where both
    are identical all members are.  Only hashes with two different texts are grouped again by text.
    """
    rows = docs.select(F.col(key).alias("_key"), _normalised(text).alias("_text"))
    rows = rows.withColumn("_hash", content_hash(F.col("_text")))
    sums = [F.min("_key").alias("_keep"), F.count("*").alias("_size")]
    groups = stored(rows.groupBy("_hash").agg(
        *sums, (F.min("_text") != F.max("_text")).alias("_mixed")), "exact-groups")
    members = rows.select("_key", "_hash", F.sha2("_text", 256).alias("_sha"))
    found = members.join(groups.filter(~F.col("_mixed")), "_hash")
    columns = ["_key", "_keep", "_size", "_sha"]
    mixed = groups.filter("_mixed").select("_hash")
    if not mixed.isEmpty():
        clashing = rows.join(mixed, "_hash", "left_semi")
        by_text = clashing.groupBy("_hash", "_text").agg(*sums)
        found = found.select(columns).unionByName(
            clashing.join(by_text, ["_hash", "_text"])
            .withColumn("_sha", F.sha2("_text", 256)).select(columns))
    return found.select(
        F.col("_key").alias(key), F.col("_keep").alias("keep_id"),
        F.col("_size").alias("group_size"),
        F.col("_key").eqNullSafe(F.col("_keep")).alias("kept"), F.col("_sha").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keeps one whole row of every group of equal texts: that with the smallest key.

    Repeats of a row that stays, with its key and text, are dropped too, whatever their other columns hold.
    Different texts all stay, also where they share a key or have none.  All columns of the input are
    returned unchanged.
    """
    kept = stored(exact_groups(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key", "text")
                  .filter("kept").groupBy(F.col("keep_id").alias("key"), F.col("text_sha256").alias("sha"))
                  .count(), "exact-kept")
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("own"),
                       F.sha2(_normalised(text), 256).alias("content"))
    rows = rows.join(sent_if_small(kept), F.col("own").eqNullSafe(F.col("key"))
                     & (F.col("content") == F.col("sha")), "left_semi")
    repeated = not kept.filter("count > 1").isEmpty()
    return (rows.dropDuplicates(["own", "content"]) if repeated else rows).select("row.*")
