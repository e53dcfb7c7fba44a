"""Remove passages that an earlier document already holds.

Every document is cut into blocks of fixed length, which don't overlap; they are
the anchors. Each run of as many words, starting at any word of any document,
probes for an equal anchor. A passage of two blocks' length always covers a whole
anchor, so none is missed. Hits are then extended: all windows around a hit are
compared in full, and a window that also starts in a document with a smaller
doc_id is a repeat. Overlapping repeats join into maximal ones and are removed.

No list of copies is ever built: for equal windows only the smallest doc_id
counts, so thousands of copies cost as much as their words.

Nulls: a null text has no words. Documents without doc_id are left whole and not
compared. Rows that share a doc_id don't count as earlier than each other. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaderwatch.llm.packing import BLOCKS, blocks, by_document, changes, met, sent_back, unpacked
from leaderwatch.llm.storage import shuffle_partitions
from leaderwatch.llm.words import RollingSums, byte_table, groups_by_size, hashed_texts

WORDS = byte_table(lower=False)
RUNS = RollingSums()
#: Probes travel with the high 48 bits of their hash. A chance hit only costs a comparison in full.
PROBE = np.uint64(2**64 - 2**16)


def covering(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n places lie in any stretch from starts to ends."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, np.clip(starts, 0, n), 1)
    np.add.at(steps, np.clip(ends, 0, n), -1)
    return np.cumsum(steps)[:n] > 0


def run_blocks(docs: pa.RecordBatch, size: int, stretches: int, hits: list | None = None,
               anchor: int = 0) -> pa.RecordBatch:
    """Blocks (hash, doc_id, first word) of all runs of ``size`` words as probes, or of those around ``hits`` in full."""
    words, begins = hashed_texts(docs["text"], WORDS)
    lengths = np.diff(begins)
    places = np.arange(len(words)) - np.repeat(begins[:-1], lengths)
    chosen = places + size <= np.repeat(lengths, lengths)
    if hits is not None:
        at = np.concatenate([np.asarray(h, np.int64) + b for h, b in zip(hits, begins)] or [np.zeros(0, np.int64)])
        chosen &= covering(len(words), at - anchor + 1, at + 1)
    starts = np.flatnonzero(chosen)
    owner = np.repeat(docs["doc_id"].to_numpy(zero_copy_only=False), lengths)
    hashes = RUNS.of(words, starts, starts + size)
    return blocks(hashes & PROBE if hits is None else hashes, [owner[starts], places[starts]], stretches)


def probe_batches(batches: Iterator[pa.RecordBatch], size: int, stretches: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs in groups_by_size(batch, "text"):
            yield run_blocks(docs, size, stretches)


def place_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document with the list of its places."""
    rows = by_document(batches)
    if rows:
        docs, places = rows
        cuts = np.append(changes(docs), len(docs)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(places.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([pa.array(docs[cuts[:-1]]), lists], names=["doc_id", "places"])


def hit_batches(batches: Iterator[pa.RecordBatch], size: int, stretches: int) -> Iterator[pa.RecordBatch]:
    """The runs that equal an anchor, if more than one document holds them."""
    rows = unpacked(batches)
    if rows:
        hashes, docs, places = rows
        cuts = changes(hashes)
        hit = (np.minimum.reduceat(docs, cuts) < np.maximum.reduceat(docs, cuts)) \
            & np.logical_or.reduceat(places % size == 0, cuts)
        hit = np.repeat(hit, np.diff(np.append(cuts, len(hashes))))
        yield sent_back(docs[hit], [places[hit]], stretches)


def window_batches(batches: Iterator[pa.RecordBatch], size: int, anchor: int, stretches: int) -> Iterator[pa.RecordBatch]:
    """All windows that begin with an anchor hit or hold one near their start."""
    for batch in batches:
        for docs in groups_by_size(batch.filter(batch["places"].is_valid()), "text"):
            yield run_blocks(docs, size, stretches, docs["places"].to_pylist(), anchor)


def repeat_batches(batches: Iterator[pa.RecordBatch], stretches: int) -> Iterator[pa.RecordBatch]:
    """The windows that also start in a document with a smaller id."""
    rows = unpacked(batches)
    if rows:
        hashes, docs, places = rows
        cuts = changes(hashes)
        first = np.repeat(np.minimum.reduceat(docs, cuts), np.diff(np.append(cuts, len(hashes))))
        yield sent_back(docs[docs > first], [places[docs > first]], stretches)


def kept_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist()):
            words = (text or "").encode().split()
            counts.append(len(words))
            if places:
                at = np.array(places, np.int64)
                covered = covering(len(words), at, at + window)
                words = [w for w, gone in zip(words, covered.tolist()) if not gone]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and text, the kept words joined by spaces.

    A passage is removed if each of its words lies in ``window`` consecutive words
    that also occur in a document with a smaller doc_id. doc_id must be an integer.
    """
    if window < 2:
        raise ValueError("window must be 2 words or more")
    anchor, n = (window + 1) // 2, shuffle_partitions(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def with_places(found: DataFrame) -> DataFrame:
        """The documents with the lists of places found in them."""
        lists = met(found, n).mapInArrow(place_batches, "doc_id long, places array<int>")
        return docs.join(lists.hint("shuffle_hash"), "doc_id", "left")

    probes = docs.filter("doc_id is not null").mapInArrow(partial(probe_batches, size=anchor, stretches=n), BLOCKS)
    # Documents without hits are left out inside the tasks, so that both joins read the same shuffled texts.
    hits = with_places(met(probes, n).mapInArrow(partial(hit_batches, size=anchor, stretches=n), BLOCKS))
    windows = hits.mapInArrow(partial(window_batches, size=window, anchor=anchor, stretches=n), BLOCKS)
    repeats = met(windows, n).mapInArrow(partial(repeat_batches, stretches=n), BLOCKS)
    return with_places(repeats).mapInArrow(partial(kept_batches, window=window), T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())]))
