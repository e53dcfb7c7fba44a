"""Sittings: stretches in which an observer submitted observations one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def late_entry_sittings(rows: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sittings whose observations were made on two or more days.

    A row belongs to the sitting of the observer's row before it if it was submitted at
    most ``gap_minutes`` later. Rows within one slot as long as the gap always share a
    sitting, so they are combined before the shuffle; only slots are put in order, and
    a busy observer's rows never meet in one task.
    """
    gap = gap_minutes * 60 * 1_000_000
    at = F.unix_micros("submitted_at")
    slots = (rows.filter(F.col("observer_employee_id").isNotNull() & F.col("submitted_at").isNotNull())
             .groupBy("observer_employee_id", (at - F.pmod(at, F.lit(gap))).alias("_slot"))
             .agg(F.min("submitted_at").alias("started_at"), F.max("submitted_at").alias("ended_at"),
                  F.count(F.lit(1)).alias("observations"), F.collect_set(F.to_date("observed_at")).alias("_days"),
                  F.collect_set("site_code").alias("_sites"), F.min("observed_at").alias("first_observed_at")))
    order = Window.partitionBy("observer_employee_id").orderBy("_slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    numbered = slots.withColumn("_new", (pause > gap).cast("int")).withColumn(
        "_sitting", F.coalesce(F.sum("_new").over(order), F.lit(0)))

    def different(sets: str):
        return F.size(F.array_distinct(F.flatten(F.collect_list(sets)))).cast("bigint")

    return (numbered.groupBy("observer_employee_id", "_sitting")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("observations").alias("observations"), different("_days").alias("observed_days"),
                 different("_sites").alias("sites"), F.min("first_observed_at").alias("first_observed_at"))
            .filter("observed_days >= 2").drop("_sitting"))
