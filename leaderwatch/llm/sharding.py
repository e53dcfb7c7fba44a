"""Deal documents to shards so that bytes, words and rows are balanced together.

Documents with equal texts form a group, which stays in one shard unless it is
larger than one. Groups are packed as vectors of bytes, words and rows,
largest first: each goes to the shard whose free capacity has the highest dot
product with it, that is, which has room for what this group is heavy in.

Packing runs in three rounds. The few groups that are large against a shard come
first, together. The others are packed in parallel tasks, the larger half before
the smaller; each round fills what the rounds before it left uneven.

Nulls: a null text has no bytes and no words and forms a group with its likes.
Rows with a null doc_id count like any other. Repeated rows each get a place. An
empty table gives an empty result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaderwatch.llm.storage import stored

#: Bytes that a document takes besides its text.
OVERHEAD = 8
MEASURES = ["size", "words", "rows"]
#: Bytes must come out even; words and rows decide between shards that are about as full.
WEIGHTS = np.array([1.0, 0.01, 0.01])
#: A group larger than a whole shard is dealt out in PIECES; one over 1/LARGE of a shard is packed first.
PIECES, LARGE = 64, 256
#: Groups that one task packs.
TASK_GROUPS = 100_000
#: Parts of a shard in which places are numbered apart.
RUNS = 64


def pack(items: pd.DataFrame, room: np.ndarray) -> pd.DataFrame:
    """The shard of each group; ``room`` has each shard's part of what the round holds, as shares."""
    items = items.sort_values([*MEASURES, "text_hash", "piece"], ascending=False)
    vectors = items[MEASURES].to_numpy(float)
    vectors = vectors / np.maximum(vectors.sum(axis=0), 1) * WEIGHTS
    free, shards = room * WEIGHTS, np.zeros(len(items), np.int32)
    for i in np.argsort(-vectors.max(axis=1), kind="stable"):
        shards[i] = np.argmax(free @ vectors[i])
        free[shards[i]] -= vectors[i]
    return items[["text_hash", "piece"]].assign(shard=shards)


def loads(items: DataFrame, placed: DataFrame | None, n_shards: int) -> np.ndarray:
    """Sums of the measures per shard."""
    held = np.zeros((n_shards, len(MEASURES)))
    if placed is not None:
        for shard, *sums in items.join(placed, ["text_hash", "piece"]).groupBy("shard") \
                .agg(*[F.sum(m) for m in MEASURES]).collect():
            held[shard] = sums
    return held


def packed(items: DataFrame, n_shards: int) -> DataFrame:
    """(text_hash, piece, shard) for every group or piece of one."""
    sums = items.agg(*[F.sum(m) for m in MEASURES], F.count("*"), F.percentile_approx("size", 0.5)).first()
    total, tasks = np.array([float(x or 0) for x in sums[:3]]), -(-sums[3] // TASK_GROUPS)
    large = " or ".join(f"{m} * {LARGE * n_shards} > {int(t)}" for m, t in zip(MEASURES, total))
    rounds = [(large, 1), (f"not ({large}) and size > {sums[4] or 0}", tasks),
              (f"not ({large}) and size <= {sums[4] or 0}", tasks)]
    placed = None
    for chosen, n in rounds:
        items_now = items.filter(chosen)
        now = np.array([float(x or 0) for x in items_now.agg(*[F.sum(m) for m in MEASURES]).first()])
        if not now.any():
            continue
        held = loads(items, placed, n_shards)
        room = ((held.sum(axis=0) + now) / n_shards - held) / np.maximum(now, 1)
        found = stored(items_now.groupBy(F.pmod("text_hash", F.lit(max(n, 1))).alias("task"))
                       .applyInPandas(partial(lambda group, room: pack(group, room), room=room),
                                      "text_hash long, piece int, shard int"), "packed")
        placed = found if placed is None else placed.union(found)
    return placed if placed is not None else items.select("text_hash", "piece", F.lit(0).alias("shard"))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``, gapless from 0 within each shard; no task sees a whole shard."""
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(RUNS)))
    counts = rows.groupBy("shard", "run").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("run"))
    offsets = counts.select("shard", "run", (before - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_hash"))
    return rows.withColumn("place", place).join(offsets, ["shard", "run"]) \
        .withColumn("slot", F.col("before") + F.col("place") - 1).drop("run", "place", "before")


def sharded(docs: DataFrame, n_shards: int) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot."""
    text = F.coalesce("text", F.lit(""))
    sized = stored(docs.select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("words"), F.xxhash64("text").alias("text_hash")), "sizes")
    totals = sized.agg(F.sum("size"), F.count("*")).first()
    split = sized.groupBy("text_hash").agg(F.sum("size").alias("held"), F.count("*").alias("n")) \
        .filter((F.col("n") > 1) & ((F.col("held") * n_shards > (totals[0] or 0))
                                    | (F.col("n") * n_shards > totals[1]))) \
        .select("text_hash", F.lit(True).alias("split"))
    dealt = sized.join(stored(split, "split-groups"), "text_hash", "left").withColumn(
        "piece", F.when(F.col("split"), F.pmod(F.xxhash64("doc_id"), F.lit(PIECES)).cast("int")).otherwise(0)).drop("split")
    items = stored(dealt.groupBy("text_hash", "piece").agg(
        F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("rows")), "groups")
    placed = dealt.join(packed(items, n_shards), ["text_hash", "piece"])
    return numbered(placed.select("doc_id", "size", "text_crc32", "text_hash", "shard")).drop("text_hash")
