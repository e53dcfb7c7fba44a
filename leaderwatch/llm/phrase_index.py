"""Find benchmark phrases in training documents with a positional inverted index.

The index is cut by documents: each block holds, for the documents of some
megabytes of text, every word's sorted places. A phrase is looked up from its
rarest word in the block: that word's places, moved back by its offset, are
candidate starts, which the other words' places narrow down in order of rarity.
Most phrases end at once, at a word that the block doesn't hold. With some slop
allowed, the same search finds words that stand close to where they should.
A task searches each block as soon as it is built, so it never holds two.

Nulls: a null text has no words; items with a null id or text are left out.
Repeated documents give a row each; repeated items count once. An item shorter
than the window is looked for as a whole. Empty tables give an empty result, or
documents without hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaderwatch.llm.storage import ROW, numbered, stored
from leaderwatch.llm.words import byte_table, groups_by_size, hashed_texts

#: Letters, digits and all bytes of other characters make words; case is folded for A-Z.
WORDS = byte_table(lower=True, separators=bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
#: Free places between two documents of a block, so that no match spans both.
GAP = 64
#: Words of benchmark items sent to the tasks at a time.
ITEM_WORDS = 1 << 22

def index_block(docs: pa.RecordBatch) -> dict[str, np.ndarray]:
    """The positional index of a group of documents.

    Document i has ``lengths[i]`` words from place ``starts[i]`` on. The sorted
    places of ``terms[k]`` are ``places[firsts[k] : firsts[k + 1]]``.
    """
    hashes, begins = hashed_texts(docs["text"], WORDS)
    lengths = np.diff(begins)
    starts = begins[:-1] + GAP * np.arange(docs.num_rows)
    order = np.argsort(hashes)
    terms = hashes[order]
    new = np.ones(len(terms), bool)
    new[1:] = terms[1:] != terms[:-1]
    place = np.arange(len(hashes)) + np.repeat(GAP * np.arange(docs.num_rows), lengths)
    # Sorts the places within each term.
    places = np.sort(np.cumsum(new) << 32 | place[order]) & 0xFFFFFFFF
    return {"starts": starts, "lengths": lengths, "terms": terms[new],
            "firsts": np.append(np.flatnonzero(new), len(terms)), "places": places}


class Phrases:
    """The windows of some items: word hashes, and each window's first word, length and item."""

    def __init__(self, ids: list[str], texts: list[str], window: int) -> None:
        self.ids = np.array(ids, object)
        words, begins = hashed_texts(pa.array(texts, pa.string()), WORDS)
        self.terms, self.term = np.unique(words, return_inverse=True)
        sizes = np.diff(begins)
        counts = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        self.item = np.repeat(np.arange(len(ids)), counts)
        self.first = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) \
            + begins[:-1][self.item]
        self.size = np.minimum(sizes, window)[self.item]


def phrases(items: DataFrame, window: int) -> Iterator[Phrases]:
    """The items in portions of bounded size; each portion meets all documents."""
    ids, texts, held = [], [], 0
    rows = items.select(F.col("item_id").cast("string"), "text").filter("item_id is not null and text is not null")
    for item, text in rows.distinct().toLocalIterator():
        ids.append(item)
        texts.append(text)
        held += len(text) // 2 + 1
        if held > ITEM_WORDS:
            yield Phrases(ids, texts, window)
            ids, texts, held = [], [], 0
    yield Phrases(ids, texts, window)


def near(places: np.ndarray, wanted: np.ndarray, slop: int) -> np.ndarray:
    """Whether each wanted place has one of the sorted places within ``slop``."""
    at = np.searchsorted(places, wanted - slop)
    return places[np.minimum(at, len(places) - 1)] - wanted <= slop if len(places) else np.zeros(len(wanted), bool)


def found_windows(block: dict, asked: Phrases, slop: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each window with its starting places in the block."""
    terms = block["terms"]
    at = np.minimum(np.searchsorted(terms, asked.terms), max(len(terms) - 1, 0))
    known = terms[at] == asked.terms if len(terms) else np.zeros(len(asked.terms), bool)
    counts = np.where(known, np.diff(block["firsts"])[at], 0) if len(terms) else at
    counts = counts[asked.term]
    absent = np.cumsum(np.append(0, counts == 0))
    for k in np.flatnonzero(absent[asked.first + asked.size] == absent[asked.first]):
        words = slice(asked.first[k], asked.first[k] + asked.size[k])
        slots, starts = at[asked.term[words]], None
        for offset in np.argsort(counts[words], kind="stable"):
            places = block["places"][block["firsts"][slots[offset]] : block["firsts"][slots[offset] + 1]]
            starts = places - offset if starts is None else starts[near(places, starts + offset, slop)]
            if not len(starts):
                break
        if len(starts):
            yield int(k), starts


def match_block(block: dict, portions: list[Broadcast], slop: int) -> dict[str, list]:
    """For each document of a block: words, hit spans, and items found exactly or nearly."""
    starts, n = block["starts"], len(block["starts"])
    size = int(starts[-1] + block["lengths"][-1] + GAP) if n else 0
    steps = np.zeros(size + 1, np.int64)
    items: dict[str, dict[int, set]] = {"exact": {}, "near": {}}
    for portion in portions:
        asked = portion.value
        for kind, slack in (("exact", 0), ("near", slop)) if slop else (("exact", 0),):
            for k, found in found_windows(block, asked, slack):
                if kind == "exact":
                    np.add.at(steps, found, 1)
                    np.add.at(steps, found + asked.size[k], -1)
                for doc in np.unique(np.searchsorted(starts, found, "right") - 1).tolist():
                    items[kind].setdefault(max(doc, 0), set()).add(asked.ids[asked.item[k]])
    edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False))
    spans: list[list] = [[] for _ in range(n)]
    for first, end in edges.reshape(-1, 2).tolist():
        doc = int(np.searchsorted(starts, first, "right")) - 1
        spans[doc].append({"first": first - int(starts[doc]), "end": end - int(starts[doc])})
    return {"n_words": block["lengths"].tolist(), "spans": spans,
            "item_ids": [sorted(items["exact"].get(i, ())) for i in range(n)],
            "near_ids": [sorted(items["near"].get(i, set()) - items["exact"].get(i, set())) for i in range(n)]}


MATCHES = "n_words long, spans array<struct<first:int,end:int>>, item_ids array<string>, near_ids array<string>"


def match_batches(batches: Iterator[pa.RecordBatch], portions: list[Broadcast],
                  slop: int) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
    kinds = {"n_words": pa.int64(), "spans": spans, "item_ids": pa.list_(pa.string()), "near_ids": pa.list_(pa.string())}
    for batch in batches:
        for docs in groups_by_size(batch, "text"):
            found = match_block(index_block(docs), portions, slop)
            yield pa.RecordBatch.from_arrays([docs["doc_id"], *(pa.array(found[n], t) for n, t in kinds.items())],
                                             names=["doc_id", *kinds])


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = 13, slop: int = 2) -> DataFrame:
    """One row per document: doc_id, n_words, spans, item_ids and near_ids.

    ``spans`` are the runs of words inside any occurrence of ``window``
    consecutive words of an item, ``item_ids`` the items with such occurrences,
    ``near_ids`` further items with a window whose words all stand within
    ``slop`` places of where the rarest of them puts them.
    """
    if not 0 <= slop < GAP:
        raise ValueError(f"slop must be 0 to {GAP - 1}")
    portions = [docs.sparkSession.sparkContext.broadcast(p) for p in phrases(items, window)]
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(MATCHES).fields])
    return docs.select("doc_id", "text").mapInArrow(partial(match_batches, portions=portions, slop=slop), schema)


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, slop: int = 2) -> DataFrame:
    """``phrase_matches`` with n_hit and ``contaminated``: a twentieth of the words or more is hit."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return phrase_matches(docs, items, window, slop).withColumn("n_hit", n_hit) \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def clean_documents(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """The rows that aren't contaminated, with all their columns.

    Rows that share a doc_id are one document, which goes as a whole. A row
    without doc_id goes if its own text is contaminated.
    """
    rows = numbered(docs, "numbered-documents")
    found = stored(contamination(rows.select(F.col(ROW).alias("doc_id"), "text"), items, window, slop=0)
                   .filter("contaminated").select(F.col("doc_id").alias(ROW)), "contaminated-rows")
    keys = rows.select(ROW, "doc_id")
    ids = keys.join(found, ROW).select("doc_id").distinct()
    # Stored, so that its size is known: as a rule it is small, and texts needn't move between tasks to meet it.
    removed = stored(found.union(keys.join(ids, "doc_id").select(ROW)), "removed-rows")
    return rows.join(removed, ROW, "left_anti").select(*docs.columns)
