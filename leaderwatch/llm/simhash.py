"""Near-duplicates by SimHash fingerprints.

A document's fingerprint takes, for each of 64 bits, the majority over the
hashes of its word shingles. Documents whose fingerprints differ in few bits
are linked, and links chain into components.

Fingerprints are compared in their different values only, so exact copies cost
nothing. Two values within the radius agree on at least two of radius + 2 bit
blocks; values that share two blocks meet in one bucket. There they are stored
as bit planes: one machine word holds one bit of 64 fingerprints, and a few
bitwise counters add up 64 distances at once. A comparison stops as soon as all
its distances are over the radius. Buckets with very many values are cut into
parts, and every two parts meet in a task of their own.

Nulls: a null or empty text has fingerprint zero, linked like any other. Rows
with a null doc_id get the component of their fingerprint. Repeated rows share
a component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaderwatch.llm.components import components, smallest_linked
from leaderwatch.llm.storage import ROW, numbered, stored
from leaderwatch.llm.words import byte_table

SEED = 42
#: Fingerprints of one bucket that are compared in one task.
PART = 1 << 14
ONES = np.uint64(2**64 - 1)
LOWER = byte_table(lower=True)


def bit_votes(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as an unsigned integer."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[-n:].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        cut = slice(at, at + (1 << 16))
        votes += bit_votes(np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                                     for a, b in zip(starts[cut], stops[cut])], np.uint64))
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))],
                                         names=["doc_id", "bits"])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, bits): the fingerprint of every document as a signed 64-bit integer."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("bits", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(partial(fingerprint_batches, shingle=shingle), schema)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows: bit k of all fingerprints, 64 fingerprints to a word."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((-(-len(prints) // 64) * 64, 64), np.uint8)
    padded[: len(prints)] = bits
    return np.ascontiguousarray(np.packbits(padded.T, axis=1, bitorder="little")).view("<u8")


def within_radius(queries: np.ndarray, planes: np.ndarray, over: np.ndarray, radius: int) -> np.ndarray:
    """Bit masks (query, word) of the fingerprints within ``radius`` bits of each query.

    ``over`` marks the fingerprints that a query need not meet; it is updated in place.
    """
    counters = [np.zeros_like(over) for _ in range(radius.bit_length())]
    for k in range(64):
        asked = np.where(queries >> np.uint64(k) & np.uint64(1), ONES, np.uint64(0))
        carry = planes[k][None, :] ^ asked[:, None]
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over |= carry
        if k % 8 == 7:
            # Over the radius: the counters hold a number greater than it.
            greater, equal = np.zeros_like(over), np.full_like(over, ONES)
            for i in reversed(range(len(counters))):
                if radius >> i & 1:
                    equal &= counters[i]
                else:
                    greater |= equal & counters[i]
                    equal &= ~counters[i]
            over |= greater
            if (over == ONES).all():
                break
    return ~over


def linked_roots(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first one that it is linked to, directly or over others."""
    n, planes = len(prints), bit_planes(prints)
    root, place = np.arange(n), np.arange(planes.shape[1] * 64)
    step = max(1, (1 << 17) // planes.shape[1])
    for at in range(0, n, step):
        queries = prints[at : at + step]
        skipped = (place[None, :] <= np.arange(at, at + len(queries))[:, None]) | (place >= n)[None, :]
        over = np.ascontiguousarray(np.packbits(skipped, axis=1, bitorder="little")).view("<u8")
        near = within_radius(queries, planes, over, radius)
        rows, words = np.nonzero(near)
        if len(rows):
            bits = np.unpackbits(near[rows, words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            pair, bit = np.nonzero(bits)
            root = smallest_linked(n, rows[pair] + at, words[pair] * 64 + bit, root)
    return root


def link_batches(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal buckets; the rows come sorted by bucket."""

    def links(bucket: np.ndarray, prints: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        found: list[tuple[np.ndarray, np.ndarray]] = []
        cuts = np.flatnonzero((bucket[1:] != bucket[:-1]).any(axis=1)) + 1 if len(bucket) else []
        edges = np.concatenate([[0], cuts, [len(bucket)]]).astype(int)
        for i in np.flatnonzero(np.diff(edges) > 1):
            a, b = edges[i], edges[i + 1]
            root = linked_roots(prints[a:b], radius)
            linked = np.flatnonzero(root != np.arange(b - a))
            found.append((docs[a:b][linked], docs[a:b][root[linked]]))
        a, b = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    rest = None
    for batch in batches:
        rows = np.stack([batch[n].to_numpy() for n in ("bucket", "shared", "parts", "bits", "doc")], axis=1)
        rows = rows if rest is None else np.concatenate([rest, rows])
        same = (rows[:, :3] == rows[-1, :3]).all(axis=1) if len(rows) else np.zeros(0, bool)
        last = len(rows) - int(np.argmin(same[::-1])) if not same.all() else 0
        done, rest = rows[:last], rows[last:]
        if len(done):
            yield links(done[:, :3], done[:, 3].astype(np.int64).view(np.uint64), done[:, 4])
    if rest is not None and len(rest):
        yield links(rest[:, :3], rest[:, 3].astype(np.int64).view(np.uint64), rest[:, 4])


def links_within(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints (doc, bits) within ``radius`` bits of each other."""
    if not 0 < radius < 15:
        raise ValueError("radius must be 1 to 14 bits")
    edges = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [sum(1 << k for k in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keyed = prints.select("doc", "bits", F.explode(F.array(*[
        F.struct(F.lit(i).cast("long").alias("bucket"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared"))
        for i, m in enumerate(signed)])).alias("key")).select("doc", "bits", "key.*")
    large = keyed.groupBy("bucket", "shared").count().filter(F.col("count") > PART) \
        .select("bucket", "shared", F.ceil(F.col("count") / PART).alias("n"))
    n = F.coalesce("n", F.lit(1))
    own, other = F.pmod(F.xxhash64("bits"), n), F.col("other")
    dealt = keyed.join(large, ["bucket", "shared"], "left") \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), n - 1))) \
        .withColumn("parts", F.least(own, other) * (1 << 31) + F.greatest(own, other))
    return dealt.select("bucket", "shared", "parts", "bits", "doc") \
        .repartition("bucket", "shared", "parts").sortWithinPartitions("bucket", "shared", "parts") \
        .mapInArrow(partial(link_batches, radius=radius), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """One row per document: doc_id, bits and component_id, the smallest doc_id reachable.

    ``shingle`` is the number of words in a shingle, ``radius`` the number of
    bits in which linked fingerprints differ at most. doc_id must be an integer.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    values = stored(prints.groupBy("bits").agg(F.min("doc_id").cast("long").alias("doc")), "fingerprint-values")
    roots = components(links_within(values.filter("doc is not null"), radius))
    named = values.join(roots, F.col("doc") == F.col("node"), "left") \
        .select("bits", F.coalesce("root", "doc").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def one_of_each(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """One row of each component of near-duplicates, with all its columns.

    It is the row with the smallest doc_id; rows without doc_id come last. Of rows
    that repeat a doc_id or have none, one counts as the first.
    """
    rows = numbered(docs, "numbered-documents")
    found = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), shingle, radius) \
        .select(F.col("doc_id").alias(ROW), "component_id").join(rows.select(ROW, "doc_id"), ROW)
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)
    first = found.groupBy("component_id").agg(F.min(order).getField(ROW).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = found.join(first, "component_id").filter(F.col(ROW) != F.col("first")).select(ROW)
    return rows.join(later, ROW, "left_anti").select(*docs.columns)
