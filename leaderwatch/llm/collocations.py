"""Phrases whose words stand together more often than chance would have it.

The text is parsed into overlapping chunks that start at words chosen by content,
so repeated passages give the same chunks wherever they stand. Equal chunks are
kept once, with how often the parse holds them, and everything is counted in that
dictionary. A chunk also holds the first words of the next one, which a phrase may
reach into; a phrase is counted by the chunk in which it starts, and so once.

A first pass counts words and pairs by hash. It leaves a bitmap of fixed size that
marks every frequent one, and by chance some others. The second pass counts, by
their text, the phrases whose pairs are all marked. The marks only save work: a
phrase can't be more frequent than its pairs.

Nulls: a null text has no words, a null lang is ``und``. Repeated rows count each
time. An empty table gives no phrases. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaderwatch.llm.packing import BLOCKS, changes, met, pack, unpack
from leaderwatch.llm.storage import stored
from leaderwatch.llm.words import byte_table, groups_by_size, mixed, word_hashes

#: Words of a phrase at most.
LONGEST = 5
#: A chunk starts at one word pair in so many.
CHUNK = 64
#: Words counted in one task of the first pass.
PART_WORDS = 4_000_000
#: The bitmap of frequent words and pairs has 2**MARK_BITS bits, 8 MB.
MARK_BITS = 26

#: Lower-cases, makes tabs spaces, and makes everything that ends a piece a line feed.
PIECES = bytes(10 if b in b".,;:!?\n\v\f\r" else b for b in byte_table(True, b"\t"))
#: Line feeds stand between words like a word of their own.
END = word_hashes(b"\n")[0][0]
STEP = np.uint64(0x9E3779B97F4A7C15)


def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, own, words, chunk): the chunk's own tokens, how many of them are words, and its text."""
    for batch in batches:
        for docs in groups_by_size(batch, "text"):
            parts = [(t or "").encode().translate(PIECES).replace(b"\n", b" \n ") for t in docs["text"].to_pylist()]
            blob = b" ".join(parts)
            hashes, firsts = word_hashes(blob)
            if not len(hashes):
                continue
            begins = np.searchsorted(firsts, np.cumsum([0] + [len(p) + 1 for p in parts]))
            starts = mixed(hashes * STEP + np.append(hashes[1:], END)) % np.uint64(CHUNK) == 0
            starts[begins[:-1][begins[:-1] < begins[1:]]] = True
            starts = np.flatnonzero(starts)
            ends = np.append(starts[1:], len(hashes))
            doc = np.searchsorted(begins, starts, side="right") - 1
            reach = np.minimum(ends + LONGEST - 1, begins[doc + 1])
            lasts = np.append(firsts, len(blob) + 1)[reach]
            before = np.append(0, np.cumsum(hashes != END))
            texts = [blob[a:b].rstrip(b" ") for a, b in zip(firsts[starts].tolist(), lasts.tolist())]
            yield pa.RecordBatch.from_arrays(
                [docs["lang"].take(pa.array(doc)), pa.array((ends - starts).astype(np.int32)),
                 pa.array(before[ends] - before[starts]), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["lang", "own", "words", "chunk"])


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """(lang, own, words, chunk, n): every different chunk and how often the parse holds it."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = texts.mapInArrow(parse, "lang string, own int, words long, chunk string")
    return stored(chunks.groupBy("lang", "own", "words", "chunk").agg(F.count(F.lit(1)).alias("n")), "chunks", "zstd")


def language_hash(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


class Tokens:
    """The tokens of some chunks: hash, first byte, language, weight, and whether a phrase may start there."""

    def __init__(self, chunks: pa.RecordBatch) -> None:
        parts = [c.encode() for c in chunks["chunk"].to_pylist()]
        self.blob = b" \n ".join(parts) + b" \n"
        self.hashes, self.firsts = word_hashes(self.blob)
        begins = np.searchsorted(self.firsts, np.cumsum([0] + [len(p) + 3 for p in parts[:-1]]))
        self.chunk = np.repeat(np.arange(len(parts)), np.diff(np.append(begins, len(self.hashes))))
        self.word = self.hashes != END
        self.starts = self.word & (np.arange(len(self.hashes)) - begins[self.chunk] < chunks["own"].to_numpy()[self.chunk])
        names = chunks["lang"].dictionary_encode()
        known = np.array([language_hash(x) for x in names.dictionary.to_pylist()], np.uint64)
        self.langs = known[names.indices.to_numpy()][self.chunk]
        self.n = chunks["n"].to_numpy()[self.chunk]

    def keys(self, words: int) -> np.ndarray:
        """A hash for the phrase of so many words at each token; the last ones reach past the end."""
        found = self.hashes
        for k in range(1, words):
            found = mixed(found * STEP + np.append(self.hashes[k:], np.full(k, END)))
        return mixed(found ^ self.langs)

    def within(self, words: int) -> np.ndarray:
        """Where a phrase of so many words starts."""
        found = self.starts.copy()
        for k in range(1, words):
            found[:-k] &= self.word[k:]
            found[-k:] = False
        return found


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in order, the sum of each, and where it stands first."""
    order = np.argsort(keys, kind="stable")
    at = changes(keys[order])
    return keys[order[at]], np.add.reduceat(n[order], at) if len(at) else n[:0], order[at]


def pair_blocks(batches: Iterator[pa.RecordBatch], stretches: int) -> Iterator[pa.RecordBatch]:
    """Counts of words and of word pairs by hash, a block for each stretch of the hash range."""
    for batch in batches:
        for chunks in groups_by_size(batch, "chunk"):
            tokens = Tokens(chunks)
            at = [np.flatnonzero(tokens.within(k)) for k in (1, 2)]
            keys, n, _ = summed(np.concatenate([tokens.keys(1)[at[0]], tokens.keys(2)[at[1]]]), tokens.n[np.concatenate(at)])
            stretch = (keys >> np.uint64(40)) * np.uint64(stretches) >> np.uint64(24)
            cuts = np.append(changes(stretch), len(keys))
            found = [pack(np.diff(keys[a:b], prepend=np.uint64(0)), n[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(stretch[cuts[:-1]].astype(np.int32)), pa.array(found, pa.binary())], names=["stretch", "block"])


def frequent_marks(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The part of the bitmap, from byte ``at``, that marks a stretch's frequent keys."""
    rows = [unpack(block) for batch in batches for block in batch["block"].to_pylist()]
    if rows:
        keys, n, _ = summed(np.concatenate([np.cumsum(k, dtype=np.uint64) for k, _ in rows]),
                            np.concatenate([n for _, n in rows]))
        bits = (keys[n >= least] >> np.uint64(64 - MARK_BITS)).astype(np.int64)
        if len(bits):
            at = bits[0] >> 3
            marks = np.zeros((bits[-1] >> 3) - at + 1, np.uint8)
            np.bitwise_or.at(marks, (bits >> 3) - at, (1 << (bits & 7)).astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [pa.array([at]), pa.array([zstandard.ZstdCompressor().compress(marks.tobytes())], pa.binary())],
                names=["at", "marks"])


def marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = keys >> np.uint64(64 - MARK_BITS)
    return (marks[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def phrase_counts(batches: Iterator[pa.RecordBatch], marks: Broadcast) -> Iterator[pa.RecordBatch]:
    """Rows (lang, phrase, n) of the phrases that the marks leave, summed over some chunks."""
    for batch in batches:
        for chunks in groups_by_size(batch, "chunk"):
            tokens = Tokens(chunks)
            pairs = marked(marks.value, tokens.keys(2)) & tokens.word
            firsts, lasts = tokens.firsts, np.append(tokens.firsts[1:], len(tokens.blob))
            for words in range(1, LONGEST + 1):
                keys, left = tokens.keys(words), tokens.within(words)
                if words == 1:
                    left &= marked(marks.value, keys)
                for k in range(words - 1):
                    left[:len(left) - k] &= pairs[k:]
                at = np.flatnonzero(left)
                _, n, where = summed(keys[at], tokens.n[at])
                where = at[where]
                texts = [b" ".join(tokens.blob[a:b].split()) for a, b in
                         zip(firsts[where].tolist(), lasts[where + words - 1].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [chunks["lang"].take(pa.array(tokens.chunk[where])), pa.array(texts, pa.binary()).cast(pa.string()),
                     pa.array(n.astype(np.int64))], names=["lang", "phrase", "n"])


def frequent_phrases(chunks: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, a): every phrase of up to LONGEST words that occurs ``least`` times or more."""
    spark = chunks.sparkSession
    total = chunks.agg(F.sum(F.col("words") * F.col("n"))).first()[0] or 0
    stretches = 1 + total // PART_WORDS
    blocks = chunks.mapInArrow(partial(pair_blocks, stretches=stretches), BLOCKS)
    found = met(blocks, stretches).mapInArrow(partial(frequent_marks, least=least), "at long, marks binary")
    marks = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    for at, part in found.toLocalIterator():
        part = np.frombuffer(zstandard.ZstdDecompressor().decompress(part), np.uint8)
        marks[at : at + len(part)] |= part
    counts = chunks.mapInArrow(partial(phrase_counts, marks=spark.sparkContext.broadcast(marks)),
                               "lang string, phrase string, n long")
    return stored(counts.groupBy("lang", "phrase").agg(F.sum("n").alias("a")).filter(F.col("a") >= least), "phrases")


def phrase_part(words: Column, first: Column, count: Column) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def collocations(docs: DataFrame, least: int = 100, kept: int = 2000) -> DataFrame:
    """Each language's ``kept`` best phrases of two to five words that occur ``least`` times or more.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of the two parts
    of its weakest cut), n (words of the language) and score, floor(1000 a n / (l r))
    for that cut. A phrase that never occurs outside a longer one is left out.
    """
    chunks = chunk_dictionary(docs)
    sizes = chunks.groupBy("lang").agg(F.sum(F.col("words") * F.col("n")).alias("n"))
    phrases = frequent_phrases(chunks, least)
    words, size = F.split("phrase", " "), F.size("words")
    found = phrases.withColumn("words", words).filter(size > 1)
    cuts = found.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", phrase_part(F.col("words"), F.lit(1), F.col("k")).alias("first"),
                phrase_part(F.col("words"), F.col("k") + 1, size).alias("rest"))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    exact = {c: F.col(c).cast("decimal(15,0)") for c in ("a", "n", "l", "r")}
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(sizes, "lang") \
        .select("lang", "phrase", "a", "n", "k", "l", "r", *[c.alias(f"_{name}") for name, c in exact.items()]) \
        .withColumn("score", F.expr("(1000 * _a * _n) div (_l * _r)"))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # All shorter phrases within each phrase; those that occur as often as it does have no life of their own.
    inner = found.filter(size > 2).select("lang", "words", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("count")) \
        .select("lang", "words", "a", "count", F.explode(F.sequence(F.lit(1), size - F.col("count") + 1)).alias("at")) \
        .select("lang", phrase_part(F.col("words"), F.col("at"), F.col("count")).alias("phrase"), "a").distinct()
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return weakest.join(inner, ["lang", "phrase", "a"], "left_anti") \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score") \
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= kept) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
