"""Neighbour-aware operations on ordered sheets without one task per sheet.

A downloaded sheet can be very large, so "the row above" cannot be found
with a window over the whole sheet. Rows are cut into buckets of consecutive
positions; windows run inside a bucket, and a small per-bucket summary
(row count, first and last value, last run start) carries what crosses a
bucket boundary. The results equal a window over the whole sheet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 100_000


def with_neighbours(df: DataFrame, part: Sequence[str], pos: str, value: Column,
                    bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add _seq (1-based position), _prev and _next (``value`` of the adjacent rows).

    Positions are ordered by ``pos`` within ``part``; ``pos`` must be unique
    there. _prev / _next are null at the ends of a partition.
    """
    part = list(part)
    bucket = F.floor(F.col(pos) / F.lit(bucket_rows))
    w = Window.partitionBy(*part, "_b").orderBy(pos)
    local = (df.withColumn("_v", value).withColumn("_b", bucket)
             .withColumn("_lrn", F.row_number().over(w))
             .withColumn("_lprev", F.lag("_v").over(w))
             .withColumn("_lnext", F.lead("_v").over(w)))
    stats = (local.groupBy(*part, "_b")
             .agg(F.count(F.lit(1)).alias("_bn"), F.min_by("_v", F.col(pos)).alias("_bfirst"),
                  F.max_by("_v", F.col(pos)).alias("_blast")))
    wb = Window.partitionBy(*part).orderBy("_b")
    stats = (stats
             .withColumn("_off", F.coalesce(
                 F.sum("_bn").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("_bprev", F.lag("_blast").over(wb))
             .withColumn("_bnext", F.lead("_bfirst").over(wb)))
    joined = local.join(stats, [*part, "_b"])
    return (joined
            .withColumn("_seq", F.col("_off") + F.col("_lrn"))
            .withColumn("_prev", F.when(F.col("_lrn") == 1, F.col("_bprev"))
                        .otherwise(F.col("_lprev")))
            .withColumn("_next", F.when(F.col("_lrn") == F.col("_bn"), F.col("_bnext"))
                        .otherwise(F.col("_lnext")))
            .drop("_lrn", "_lprev", "_lnext", "_bn", "_bfirst", "_blast", "_off", "_bprev",
                  "_bnext"))


def run_positions(df: DataFrame, part: Sequence[str], pos: str, key: Column,
                  bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Runs of adjacent rows with equal ``key`` (null equals nothing).

    Adds _qty (1-based position within the run) and _in_run (the run has two
    or more rows), keeping the input columns.
    """
    part = list(part)
    seq = with_neighbours(df, part, pos, key, bucket_rows)
    same_prev = F.coalesce(F.col("_v") == F.col("_prev"), F.lit(False))
    same_next = F.coalesce(F.col("_v") == F.col("_next"), F.lit(False))
    flagged = (seq.withColumn("_start", F.when(~same_prev, F.col("_seq")))
               .withColumn("_in_run", same_prev | same_next))
    w = Window.partitionBy(*part, "_b").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    flagged = flagged.withColumn("_lstart", F.max("_start").over(w))
    carry = flagged.groupBy(*part, "_b").agg(F.max("_start").alias("_bstart"))
    wb = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = carry.withColumn("_carry", F.max("_bstart").over(wb)).drop("_bstart")
    out = flagged.join(carry, [*part, "_b"])
    run_start = F.coalesce(F.col("_lstart"), F.col("_carry"))
    return (out.withColumn("_qty", (F.col("_seq") - run_start + 1).cast("int"))
            .drop("_v", "_b", "_seq", "_prev", "_next", "_start", "_lstart", "_carry"))
