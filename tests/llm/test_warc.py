"""Pages come back from archives exactly, as files and as single records."""

import base64
import hashlib

import pytest
import zstandard

from slidekit.llm.storage import scratch_dir
from slidekit.llm.warc import read_archives, write_archives

PAGES = "page_id long, url string, html string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages():
    body = "<html><body>" + "menu item " * 40
    rows = [(i, f"https://example.com/{i}?q=a b", f"{body}{i % 50}\r\n\r\nWARC/1.1\r\n") for i in range(300, 0, -1)]
    return rows + [(400, None, None), (401, "no scheme\r\nX: y", ""), (402, "u", "é😀" * 200_000), (403, "v", "tiny"),
                   (404, "v", "tiny"), (404, "v", "tiny"), (None, "w", "tiny"), (None, "w", "keyless")]


@pytest.mark.parametrize("least", [0, 5])
def test_pages_come_back(spark, pages, least):
    folder = scratch_dir(spark, "test-warc")
    index = write_archives(spark.createDataFrame(pages, PAGES).repartition(3), folder, least_bytes=least, file_bytes=9_000)
    got = {(r.key, r.url): r for r in read_archives(index, folder).collect()}
    assert index.count() == len(pages) and index.select("path").distinct().count() > 3
    first = {}
    for key, _, text in pages:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    by_key = {r.key: r for r in got.values()}
    for key, _, text in pages:
        if key is None:
            continue
        r, size = by_key[str(key)], len((text or "").encode())
        assert (r.payload_bytes, r.payload_digest) == (size, digest(text))
        original = first[text or ""] if size >= least else key
        if original == key:
            assert (r.record_type, r.refers_to, bytes(r.payload).decode()) == ("response", None, text or "")
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", str(original), None)
    one = index.filter("page_id = 402").first()
    with open(one.path, "rb") as source:
        content = source.read()
    words = zstandard.ZstdCompressionDict(content[8:8 + int.from_bytes(content[4:8], "little")])
    alone = zstandard.ZstdDecompressor(dict_data=words).decompress(content[one.offset:one.offset + one.length])
    assert alone.startswith(b"WARC/1.1\r\n") and "é😀".encode() * 9 in alone


def test_no_pages_and_too_few_for_a_dictionary(spark):
    empty = spark.createDataFrame([], PAGES)
    folder = scratch_dir(spark, "test-warc")
    assert read_archives(write_archives(empty, folder), folder).count() == 0
    few = spark.createDataFrame([(1, "u", "x")], PAGES)
    assert read_archives(write_archives(few, folder), folder).first().payload == b"x"
