"""Rows of whole numbers sent between tasks in compressed blocks.

Operators that compare every word of a corpus would move a row per word. They
send blocks instead: a task sorts its rows by a 64-bit hash and makes one block
for each stretch of the hash range, and all blocks of a stretch meet in one task.
A row takes a few bytes that way, and sorting stays within small arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from leaderwatch.llm.words import mixed

BLOCKS = "stretch int, block binary"


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of numbers from 0 to 2**64 - 1 as compressed byte planes; high zero bytes are left out."""
    parts = [np.array([len(arrays)], "<u8").tobytes()]
    for a in arrays:
        width = (int(a.max()).bit_length() + 7) // 8 if len(a) else 0
        planes = np.ascontiguousarray(a.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width]
        parts += [np.array([len(a), width], "<u8").tobytes(), planes.T.tobytes()]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))


def unpack(block: bytes) -> list[np.ndarray]:
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(block), np.uint8)
    arrays, at = [], 8
    for _ in range(int(data[:8].view("<u8")[0])):
        n, width = (int(x) for x in data[at : at + 16].view("<u8"))
        planes = np.zeros((n, 8), np.uint8)
        planes[:, :width] = data[at + 16 : at + 16 + n * width].reshape(width, n).T
        arrays.append(planes.view("<u8").ravel())
        at += 16 + n * width
    return arrays


def changes(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(new)


def blocks(hashes: np.ndarray, columns: list[np.ndarray], stretches: int) -> pa.RecordBatch:
    """Blocks of rows (hash, columns...), sorted by hash; hashes travel as differences.

    The first column holds document ids, which each block lists once.
    """
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    stretch = (hashes >> np.uint64(40)) * np.uint64(stretches) >> np.uint64(24)
    cuts = np.append(changes(stretch), len(hashes))
    found = []
    for a, b in zip(cuts, cuts[1:]):
        rows = order[a:b]
        ids, owner = np.unique(columns[0][rows], return_inverse=True)
        found.append(pack(np.diff(hashes[a:b], prepend=np.uint64(0)), ids.astype(np.int64).view(np.uint64), owner,
                          *(c[rows] for c in columns[1:])))
    return pa.RecordBatch.from_arrays([pa.array(stretch[cuts[:-1]].astype(np.int32)), pa.array(found, pa.binary())],
                                      names=["stretch", "block"])


def met(packed: DataFrame, stretches: int) -> DataFrame:
    """The blocks with each stretch in a partition of its own."""
    return packed.repartitionById(stretches, "stretch")


def narrow(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint32 if values.max(initial=0) < 2**32 else np.int64)


def unpacked(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """All rows of a partition's blocks, sorted by hash: hashes, document ids and the other columns."""
    rows = []
    for batch in batches:
        for block in batch["block"].to_pylist():
            steps, ids, owner, *others = unpack(block)
            rows.append([np.cumsum(steps, dtype=np.uint64), ids.view(np.int64)[owner.astype(np.int64)],
                         *map(narrow, others)])
    if not rows:
        return []
    columns = [np.concatenate([r.pop(0) for r in rows]) for _ in range(len(rows[0]))]
    order = np.argsort(columns[0])
    return [c[order] for c in columns]


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of a stretch as one, so that a written stretch is always read whole."""
    rows = unpacked(batches)
    if rows:
        yield blocks(rows[0], rows[1:], 1)


def each_stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The rows of every merged block."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield unpacked(iter([batch.slice(i, 1)]))


#: The part of a hash that decides its stretch.
STRETCH_BITS = np.uint64(2**64 - 2**40)


def sent_back(docs: np.ndarray, columns: list[np.ndarray], stretches: int) -> pa.RecordBatch:
    """Blocks that bring the rows of each document together."""
    return blocks(mixed(docs.view(np.uint64)) & STRETCH_BITS, [docs, *columns], stretches)


def by_document(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """All rows of a partition's blocks, sorted by document: ids and the other columns."""
    columns = unpacked(batches)[1:]
    order = np.argsort(columns[0]) if columns else []
    return [c[order] for c in columns]
