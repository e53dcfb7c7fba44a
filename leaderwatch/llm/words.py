"""Words of many texts as 64-bit hashes, computed on whole byte buffers.

Two words count as equal when their hashes are equal. With a billion different
words the chance of any false match is below three percent, and the operators
that use these hashes compare runs of words, which makes it negligible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a longer word makes its slice longer.
SLICE = 1 << 19
#: Text bytes that the packing operators handle at a time.
GROUP_BYTES = 8 << 20

SPACES = b"\t\n\v\f\r"


def byte_table(lower: bool, separators: bytes = SPACES) -> bytes:
    """A translation table: A-Z lower-cased if ``lower``, separators made spaces."""
    table = bytearray(range(256))
    for b in separators:
        table[b] = 32
    if lower:
        table[65:91] = range(97, 123)
    return bytes(table)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; equal values stay equal."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


#: An odd multiplier has an inverse modulo 2**64, so sums of any stretch can be shifted.
BASE = 0x9E3779B97F4A7C15
VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
VALUES[32] = 0


def powers(n: int, base: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base % 2**64, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


class RollingSums:
    """Polynomial hashes of any stretches of a sequence of 64-bit values."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = len(values)
        if len(self.up) <= n:
            self.up, self.down = powers(n + 1, BASE), powers(n + 1, pow(BASE, -1, 2**64))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self.up[:n], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts])


BYTES = RollingSums()


def word_hashes(blob: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each space-separated word of ``blob``."""
    hashes, firsts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(blob):
        end = len(blob)
        if end - at > SLICE:
            end = blob.rfind(b" ", at, at + SLICE) + 1 or blob.find(b" ", at + SLICE) + 1 or end
        data = np.frombuffer(blob, np.uint8, end - at, at)
        inside = np.zeros(len(data) + 2, bool)
        np.not_equal(data, 32, out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        hashes.append(BYTES.of(VALUES[data], edges[::2], edges[1::2]))
        firsts.append(edges[::2] + at)
        at = end
    return np.concatenate(hashes), np.concatenate(firsts)


def hashed_texts(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and where each text's words start (n + 1 offsets)."""
    parts = [b"" if t is None else t.encode().translate(table) for t in texts.to_pylist()]
    hashes, firsts = word_hashes(b" ".join(parts))
    begins = np.cumsum([0] + [len(p) + 1 for p in parts])
    return hashes, np.searchsorted(firsts, begins)


def groups_by_size(batch: pa.RecordBatch, text: str, size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, at least one row."""
    sizes = np.array(batch[text].cast(pa.binary()).to_pandas().str.len().fillna(0), np.int64) \
        if batch.num_rows else np.zeros(0, np.int64)
    marks = np.cumsum(sizes) // size
    cuts = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
