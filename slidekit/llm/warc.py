"""Web archives (WARC 1.1) compressed record by record with a Zstandard dictionary.

Each file starts with a skippable frame that holds the dictionary, so it can be read on its own, and each
record is a frame of its own, so it can be read alone from its offset.  Pages whose payload another page has
too are written as ``revisit`` records that name that page.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slidekit.llm.storage import sent_if_small, stored
from slidekit.session import scratch_dir

DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that WARC readers take for a dictionary
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SAMPLE_BYTES = 65_536  # of a record that the dictionary learns from


def _page(key) -> str:
    return "<urn:page:" + ("" if key is None else quote(str(key), safe="")) + ">"


def _key(page: str | None) -> str | None:
    return unquote(page[len("<urn:page:"):-1]) or None if page else None


def record(key, url: str | None, payload: bytes, refers_to, revisit: bool, date: str) -> bytes:
    """One WARC record with the HTTP response that delivered the payload; a revisit leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_page(key)}",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:?#[]@!$&'()*+,;=~-._"))
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_page(refers_to)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(source: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of a compressed archive."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    content = source.read(size)
    words = zstandard.ZstdCompressionDict(content) if content else None
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=words).stream_reader(
        source, read_across_frames=True), 1 << 18)
    while plain.readline():
        head = {}
        while (line := plain.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            head[name.lower()] = value
        block = plain.read(int(head["content-length"]))
        if plain.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {head['warc-record-id']} is damaged")
        yield head, block


def train_dictionary(pages: DataFrame, text: str, size: int, samples: int) -> bytes:
    """A dictionary of up to ``size`` bytes from the start of ``samples`` different payloads, picked by hash.

    Empty where there is too little to learn from."""
    marked = pages.filter(F.length(text) > 0).select(F.xxhash64(text).alias("mark"), F.col(text).alias("t"))
    marks = marked.select("mark").distinct().orderBy("mark").limit(samples)
    picked = marked.join(F.broadcast(marks), "mark").groupBy("mark").agg(
        F.first(F.substring("t", 1, SAMPLE_BYTES)).alias("t")).orderBy("mark")
    found = [record(i, None, r.t.encode(), None, False, "") for i, r in enumerate(picked.toLocalIterator())]
    try:
        return zstandard.train_dictionary(size, found).as_bytes()
    except zstandard.ZstdError:
        return b""


def with_originals(pages: DataFrame, key: str, text: str, least_bytes: int) -> DataFrame:
    """Adds ``original``: the smallest key among pages with the same payload, where this page has another.

    Payloads of fewer than ``least_bytes`` have none.  A large group arrives as a few rows, and its members find
    the original in a table that holds only shared payloads."""
    payload = F.coalesce(F.col(text), F.lit(""))
    content = F.sha2(payload, 256)
    shared = stored(pages.filter(F.octet_length(payload) >= least_bytes).groupBy(content.alias("content"))
                    .agg(F.min(key).alias("least"), F.count("*").alias("n")).filter("n > 1"), "warc-originals")
    rows = pages.withColumn("content", content).join(sent_if_small(shared.select("content", "least")), "content", "left")
    return rows.withColumn("original", F.when(~F.col(key).eqNullSafe(F.col("least")), F.col("least"))) \
        .drop("content", "least")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", text: str = "html",
                   least_bytes: int = 0, dictionary_bytes: int = 112_640, samples: int = 1_000,
                   file_bytes: int = 1 << 30, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes one record per page below ``folder`` and returns their index: key, ``path``, ``offset``, ``length``.

    The payload is the text in UTF-8, empty where it is null.  Of pages with equal payloads of at least
    ``least_bytes``, that with the smallest key is a response and the others revisit it; rows that repeat the
    smallest key are all responses, and a row without a key revisits.  ``folder`` must be on storage that all
    executors reach, named as pyarrow's file systems do.  Every attempt of a task writes files of its own, and
    only those in the index count, so lost executors and repeated tasks do no harm.  The dictionary is learned
    from at most ``samples`` payloads; ``date`` is the capture date of all records.
    """
    named = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(text).alias("text"))
    words = pages.sparkSession.sparkContext.broadcast(train_dictionary(named, "text", dictionary_bytes, samples))
    kind = pages.schema[key].dataType.simpleString()

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        content = words.value
        squeeze = zstandard.ZstdCompressor(
            level=3, write_content_size=True, dict_data=zstandard.ZstdCompressionDict(content) if content else None)
        out, path, at = None, "", 0
        try:
            for batch in batches:
                places = []
                for k, u, t, original in zip(*(batch.column(i) for i in range(4)), strict=True):
                    if out is None or at > file_bytes:
                        if out is not None:
                            out.close()
                        path = f"{root}/{uuid.uuid4().hex}.warc.zst"
                        out = store.open_output_stream(path, compression=None)
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
                        at = 8 + len(content)
                    body = (t.as_py() or "").encode()
                    frame = squeeze.compress(record(k.as_py(), u.as_py(), body, original.as_py(),
                                                    original.is_valid, date))
                    out.write(frame)
                    places.append((path, at, len(frame)))
                    at += len(frame)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *[pa.array([p[i] for p in places], t) for i, t in enumerate(
                        [pa.string(), pa.int64(), pa.int64()])]], ["key", "path", "offset", "length"])
        finally:
            if out is not None:
                out.close()

    rows = with_originals(named, "key", "text", least_bytes).select("key", "url", "text", "original")
    return stored(rows.mapInArrow(run, f"key {kind}, path string, offset long, length long"),
                  "warc-index").withColumnRenamed("key", key)


def read_archives(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the files that an index names, whole files at a time.

    Returns ``key`` and ``refers_to`` (as text), ``url``, ``record_type``, ``payload_bytes``,
    ``payload_digest`` and, if wanted, ``payload``, which revisits leave null.  Damaged payloads are an error.
    """

    def run(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(path, compression=None) as source:
                    rows, size = [], 0
                    for head, block in read_records(source):
                        http, _, body = block.partition(b"\r\n\r\n")
                        length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                        digest = head["warc-payload-digest"].removeprefix("sha1:")
                        revisit = head["warc-type"] == "revisit"
                        if not revisit and (len(body) != length or base64.b32encode(
                                hashlib.sha1(body).digest()).decode() != digest):
                            raise ValueError(f"payload of {head['warc-record-id']} does not match its digest")
                        rows.append((_key(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"],
                                     length, digest, _key(head.get("warc-refers-to")),
                                     body if payloads and not revisit else None))
                        size += len(body) if payloads else 200
                        if size > 1 << 22:
                            yield table(rows)
                            rows, size = [], 0
                    yield table(rows)

    names = {"key": pa.string(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
             "payload_digest": pa.string(), "refers_to": pa.string(), "payload": pa.binary()}

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate(names.values())], list(names))

    files = stored(index.select("path").distinct(), "warc-files")
    found = files.repartition(max(1, files.count()), "path").mapInArrow(
        run, "key string, url string, record_type string, payload_bytes long, payload_digest string, "
             "refers_to string, payload binary")
    return found if payloads else found.drop("payload")


def archive_pages(spark: SparkSession, pages: DataFrame, key: str = "page_id") -> DataFrame:
    """Writes pages to archives in the shared folder and returns what reading them back gives."""
    folder = scratch_dir(spark, "warc")
    index = write_archives(pages, folder, key)
    kind = pages.schema[key].dataType
    found = read_archives(index, folder, payloads=False)
    return found.withColumns({"key": F.col("key").cast(kind), "refers_to": F.col("refers_to").cast(kind)}) \
        .withColumnRenamed("key", key)
