"""Token ids of a corpus as Parquet files that can be read in part.

Documents are encoded in ascending doc_id order. ``tokens`` under the given path
holds a row per document: its part, its start within the part, its length and its
ids. Ids are dictionary-encoded, the other columns delta-encoded; row groups are
small and every page is indexed, so a reader of lengths touches no ids, and a
reader of some documents touches their pages only. ``parts`` holds the number of
ids before each part, which makes all starts global.

Nulls: a null text is an empty document, with the end id only. Rows with a null
doc_id come first. Repeated rows are written each. An empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from leaderwatch.llm.words import BYTES, SLICE, VALUES, byte_table, groups_by_size

#: Words whose ids a worker remembers before it starts anew, and the slots for them.
REMEMBERED, INDEX_BITS = 1_500_000, 22
#: New words encoded at a time.
LEARNED_AT_ONCE = 1 << 15
#: Text bytes encoded at a time.
GROUP = 3 << 20
#: Bytes of a row group and of a page.
ROW_GROUP, PAGE = 16 << 20, 256 << 10
#: Hash that stands for the end of a document among the words.
END = np.uint64(1)
LOWER = byte_table(lower=True)
#: ASCII letters and digits.
PLAIN = np.array([bytes([b]).isalnum() for b in range(256)])


def token_words(blob: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word; a stop or comma that ends a word is one of its own.

    The vocabulary always encodes those apart, and words are met far more often without them.
    """
    data = np.frombuffer(blob, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(data, 32, out=inside[1:-1])
    stops = np.flatnonzero((data == 46) | (data == 44)) if len(data) else np.zeros(0, np.int64)
    stops = stops[~inside[stops + 2] & PLAIN[data[stops - 1]] & (stops > 0)]
    change = inside[1:] != inside[:-1]
    firsts, ends = change & inside[1:], change & inside[:-1]
    firsts[stops] = ends[stops] = True
    firsts, ends = np.flatnonzero(firsts), np.flatnonzero(ends)
    hashes, at = np.zeros(len(firsts), np.uint64), 0
    while at < len(firsts):
        # Slices of about SLICE bytes, at least one word.
        last = max(int(np.searchsorted(ends, firsts[at] + SLICE)), at + 1)
        begin = firsts[at]
        hashes[at:last] = BYTES.of(VALUES[data[begin : ends[last - 1]]], firsts[at:last] - begin, ends[at:last] - begin)
        at = last
    return hashes, firsts, ends


def ragged(values: np.ndarray, firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` from ``firsts``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts - (ends - sizes), sizes)]


class HashIndex:
    """Numbers of 64-bit keys, which are never zero; a key lies in its slot or the next free one after it."""

    def __init__(self, bits: int) -> None:
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.numbers = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each key, and which keys aren't there."""
        slots = (keys >> self.shift).astype(np.int64)
        left, unknown = np.flatnonzero(self.keys[slots] != keys), []
        while len(left):
            free = self.keys[slots[left]] == 0
            unknown.append(left[free])
            left = left[~free]
            slots[left] = (slots[left] + 1) & self.mask
            left = left[self.keys[slots[left]] != keys[left]]
        return self.numbers[slots], np.sort(np.concatenate(unknown)) if unknown else left

    def add(self, keys: np.ndarray, first: int) -> None:
        """Number new, different keys from ``first`` on."""
        slots, left = (keys >> self.shift).astype(np.int64), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slots[left]] == 0]
            at, chosen = np.unique(slots[free], return_index=True)
            self.keys[at], self.numbers[at] = keys[free[chosen]], first + free[chosen]
            left = left[self.keys[slots[left]] != keys[left]]
            slots[left] = (slots[left] + 1) & self.mask


class WordEncoder:
    """Token ids of white-space separated words; the vocabulary folds case and never joins words.

    Words are numbered in the order in which they were learned. The ids of word i are
    flat[firsts[i]:firsts[i + 1]].
    """

    def __init__(self, vocabulary: str, end_id: int) -> None:
        self.tokenizer = Tokenizer.from_file(vocabulary)
        tokens = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[i for t, i in tokens.items() if t.endswith("</w>")]] = True
        self.end_id = end_id
        self.forget()

    def forget(self) -> None:
        self.index = HashIndex(INDEX_BITS)
        self.firsts, self.flat = np.zeros(1, np.int64), np.zeros(0, np.int32)
        self.add(np.array([END]), np.array([self.end_id], np.int32), np.array([1]))

    def ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes

    def add(self, keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.index.add(keys, len(self.firsts) - 1)
        self.firsts = np.concatenate([self.firsts, len(self.flat) + np.cumsum(sizes)])
        self.flat = np.concatenate([self.flat, ids])

    def learn(self, words: list[bytes], hashes: np.ndarray) -> None:
        texts = [w.decode() for w in words]
        # Words of letters alone end with the one id that ends a word, so many are encoded as one text.
        plain = np.fromiter(map(str.isalpha, texts), bool, len(texts))
        letters = list(compress(texts, plain))
        ids, _ = self.ids_of([" ".join(letters[i : i + 250]) for i in range(0, len(letters), 250)])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(letters):
            self.add(hashes[plain], ids, np.diff(ends, prepend=0))
        else:
            plain[:] = False
        self.add(hashes[~plain], *self.ids_of(list(compress(texts, ~plain))))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids start (n + 1 offsets)."""
        if any("<|" in (t or "") for t in texts):
            # A special token may be meant, which is only known by its case.
            ids, sizes = self.ids_of([t or "" for t in texts])
            ends = np.cumsum(sizes)
            return np.insert(ids, ends, self.end_id), np.append(0, ends + np.arange(1, len(texts) + 1))
        if len(self.firsts) > REMEMBERED:
            self.forget()
        parts = [(t or "").encode().translate(LOWER) for t in texts]
        blob = b" ".join(parts)
        hashes, firsts, ends = token_words(blob)
        numbers, unknown = self.index.find(hashes)
        if len(unknown):
            new, at = np.unique(hashes[unknown], return_index=True)
            at = unknown[at]
            for i in range(0, len(new), LEARNED_AT_ONCE):
                some = at[i : i + LEARNED_AT_ONCE]
                self.learn([blob[a:b] for a, b in zip(firsts[some].tolist(), ends[some].tolist())], hashes[some])
            numbers[unknown] = self.index.find(hashes[unknown])[0]
        begins = np.searchsorted(firsts, np.cumsum([0] + [len(p) + 1 for p in parts]))
        numbers = np.insert(numbers, begins[1:], 0)
        starts = self.firsts[numbers]
        sizes = self.firsts[numbers + 1] - starts
        offsets = np.append(0, np.cumsum(sizes))
        return ragged(self.flat, starts, sizes), offsets[begins + np.arange(len(begins))]


@cache
def encoder(vocabulary: str, end_id: int) -> WordEncoder:
    """One encoder for each worker process."""
    return WordEncoder(vocabulary, end_id)


def encode_batches(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int) -> Iterator[pa.RecordBatch]:
    part, start = TaskContext.get().partitionId(), 0
    for batch in batches:
        for docs in groups_by_size(batch, "text", GROUP):
            ids, offsets = encoder(vocabulary, end_id).encode(docs["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(docs.num_rows, part, np.int32)), docs["doc_id"], pa.array(offsets[:-1] + start),
                 pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))],
                names=["part", "doc_id", "part_start", "n_tokens", "ids"])
            start += len(ids)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode all documents and write them under ``path``, which must not exist yet.

    ``vocabulary`` is a tokenizers file that drops white space between words.
    """
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), docs.schema["doc_id"], T.StructField("part_start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    encoded = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(partial(encode_batches, vocabulary=vocabulary, end_id=end_id), schema)
    encoded.write.options(**{
        "compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.block.size": ROW_GROUP,
        "parquet.page.size": PAGE, "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#ids.list.element": "true"}).parquet(f"{path}/tokens")
    spark = docs.sparkSession
    sizes = spark.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sizes.select("part", (before - F.col("n")).alias("tokens_before")).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the documents under ``path``; unread columns cost nothing."""
    parts = spark.read.parquet(f"{path}/parts")
    return spark.read.parquet(f"{path}/tokens").join(parts, "part") \
        .select("doc_id", (F.col("part_start") + F.col("tokens_before")).alias("start"), "n_tokens", "ids")


def checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["ids"]
        data = memoryview(lists.values.to_numpy().astype("<u4"))
        offsets = lists.offsets.to_pylist()
        sums = [zlib.crc32(data[a:b]) for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in ("doc_id", "start", "n_tokens")),
                                          pa.array(sums, pa.int64())],
                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """The rows of ``read_tokens`` with the CRC-32 of each document's ids in place of the ids."""
    kept = [f for f in tokens.schema if f.name != "ids"]
    return tokens.mapInArrow(checksum_batches, T.StructType([*kept, T.StructField("ids_crc32", T.LongType())]))
