"""Words of texts, as Spark columns and as NumPy arrays inside Arrow batches.

Words are maximal runs of characters other than the space and the control characters 0x09 to 0x0D,
after lower-casing A to Z.  The array form hashes every word of many texts at once: a word's hash is
taken from running polynomial sums over the bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = r"[\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SOLID = np.ones(256, dtype=bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def lower_ascii(text: Column) -> Column:
    """Lower-cases A to Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    have = _powers.get("up")
    if have is None or len(have) < n:
        size = n + n // 4
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


class Words:
    """Hashed words of a run of texts: words ``bounds[i]`` to ``bounds[i + 1]`` belong to text ``i``.

    ``solid`` says for each byte whether it belongs to a word."""

    def __init__(self, texts: pa.Array, solid: np.ndarray = _SOLID):
        texts = texts.cast(pa.large_string()).fill_null("")
        raw, offsets = string_bytes(texts)
        n = len(raw)
        low = _LOWER[raw]
        solid = solid[raw]
        edge = np.zeros(n + 1, dtype=bool)
        edge[offsets] = True
        before = np.concatenate(([False], solid[:-1])) if n else solid
        after = np.concatenate((solid[1:], [False])) if n else solid
        starts = np.flatnonzero(solid & (~before | edge[:-1]))
        ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
        up, down = _power_tables(n + 1)
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[low] * up[:n], out=total[1:])
        self.hashes = mix((total[ends] - total[starts]) * down[starts])
        self.bounds = np.searchsorted(starts, offsets)
        self.raw, self.low, self.starts, self.ends = raw, low, starts, ends


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large-string array without nulls, and each text's offsets in them."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches into slices whose ``column`` holds about ``limit`` bytes, so that working
    arrays stay small; a longer text forms a slice of its own."""
    for batch in batches:
        sizes = np.frombuffer(
            pc.fill_null(pc.binary_length(
                batch.column(column).cast(pa.large_string())), 0)
            .cast(pa.int64()).buffers()[1], dtype=np.int64)[:batch.num_rows]
        total = np.cumsum(sizes)
        at = 0
        while at < batch.num_rows:
            base = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, base + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end
