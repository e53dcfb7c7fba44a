"""Streaming weekly counts per observer and feed as observation exports land.

Each obs_id counts once, in the feed and week of its latest pull. Spark's state
store keeps, for each obs_id, the copy that counts so far. A batch meets only the
state of its own observations, and passes on how they move the counts: one off
where an observation counted before, one on where it counts now. These changes
are kept under their batch id, and the weeks that they touch are summed up
anew, so the result does not depend on batch boundaries, arrival order or
restarts. A week's partition always holds one marker row (null observer) so a
week left with no observations is replaced too; ``read_counts`` drops the markers.
"""

from __future__ import annotations

import collections
import json
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..operators.observations import TIE_BREAK_COLUMNS
from .landing import read_stream, run_to_end

COUNT_COLUMNS = ["observer_employee_id", "feed", "week_start", "observations"]
CHANGE_SCHEMA = "observer_employee_id bigint, feed string, change bigint, week_start date"
# Observations with neighbouring ids share an entry of the state store, which saves a Python call for each.
BLOCK_IDS = 256


def sortable_number(value: Column, descending: bool = False) -> Column:
    """Text that sorts as the whole numbers do, nulls last."""
    number, middle = value.cast("decimal(20,0)"), F.lit(Decimal(2 ** 63))
    shifted = middle - number if descending else middle + number
    return F.coalesce(F.lpad(shifted.cast("string"), 20, "0"), F.lit("~"))


def sortable_text(value: Column) -> Column:
    """Text without the value's own separators that sorts as the values do, nulls last."""
    return F.coalesce(F.concat(F.hex(value), F.lit(" ")), F.lit("~"))


def counted_values(obs: DataFrame, pulls: DataFrame) -> DataFrame:
    """What each landed row would count as, and its place among the copies of its observation.

    The smallest place is the copy that ``operators.observations.curate_observations``
    keeps. Its last columns are left out, since copies that differ only there count alike.
    """
    nulls = sum(F.col(c).isNull().cast("int") for c in TIE_BREAK_COLUMNS)
    place = F.concat(
        sortable_number(F.col("run_id"), descending=True), sortable_number(F.col("pull_id"), descending=True),
        sortable_number(F.unix_micros("submitted_at"), descending=True), sortable_text(F.col("comments")),
        sortable_number(nulls), sortable_text(F.col("source_file")), sortable_number(F.col("questionnaire_id")),
        sortable_text(F.col("observation_type")), sortable_number(F.unix_micros(F.col("observed_at").cast("timestamp"))),
        sortable_number(F.col("observer_employee_id")))
    tagged = obs.join(pulls.select("pull_id", "run_id", "feed", "week_start"), "pull_id", "left")
    return tagged.select(F.expr(f"obs_id div {BLOCK_IDS}").alias("block"), "obs_id", place.alias("place"), F.col("observer_employee_id").cast("string").alias("observer"),
                         "feed", F.col("week_start").cast("string").alias("week"))


def count_changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the first copy of each observation of a block in ``state``; pass on where they stop and start counting."""
    before = json.loads(state.get[0]) if state.exists else {}
    now = dict(before)
    for frame in frames:
        for number, *copy in zip(frame["obs_id"].astype(str), frame["place"], frame["observer"], frame["feed"], frame["week"]):
            if number not in now or copy[0] < now[number][0]:
                now[number] = copy
    changes = collections.Counter()
    for number, copy in now.items():
        old = before.get(number)
        if copy != old:
            changes[tuple(copy[1:])] += 1
            if old:
                changes[tuple(old[1:])] -= 1
    if now != before:
        state.update((json.dumps(now),))
    moves = [(*counted, n) for counted, n in changes.items() if n and counted[0] and counted[2]]
    if moves:
        yield pd.DataFrame(moves, columns=["observer", "feed", "week", "change"])


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """The weekly counts written so far."""
    try:
        rows = spark.read.parquet(output)
    except AnalysisException:
        return spark.createDataFrame([], "observer_employee_id bigint, feed string, week_start date, observations bigint")
    return rows.filter(F.col("observer_employee_id").isNotNull()).select(*COUNT_COLUMNS)


def observer_counts_stream(spark: SparkSession, obs_stream: DataFrame, pulls: DataFrame,
                           output: str, changes: str, checkpoint: str) -> DataFrame:
    """Run the stream to the end of its input; returns the output table read back."""
    moved = counted_values(obs_stream, pulls).groupBy("block").applyInPandasWithState(
        count_changes, "observer string, feed string, week string, change long", "copies string", "update",
        GroupStateTimeout.NoTimeout)

    def process(batch: DataFrame, batch_id: int) -> None:
        session, own = batch.sparkSession, f"{changes}/batch={batch_id}"
        (batch.groupBy(F.col("observer").cast("bigint").alias("observer_employee_id"), "feed",
                       F.col("week").cast("date").alias("week_start"))
         .agg(F.sum("change").alias("change")).filter("change <> 0")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("week_start").parquet(own))
        weeks = [r.week_start for r in
                 session.read.schema(CHANGE_SCHEMA).parquet(own).select("week_start").distinct().collect()]
        if not weeks:
            return
        counts = (session.read.schema(CHANGE_SCHEMA).parquet(changes).filter(F.col("week_start").isin(weeks))
                  .groupBy("observer_employee_id", "feed", "week_start").agg(F.sum("change").alias("observations"))
                  .filter("observations > 0"))
        markers = session.createDataFrame([(None, None, w, 0) for w in weeks], counts.schema)
        (counts.unionByName(markers).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("week_start").parquet(output))

    run_to_end(moved, process, checkpoint, "update")
    return read_counts(spark, output)


def observer_weekly_counts_stream(spark: SparkSession, obs_source: str, pulls: DataFrame,
                                  work: str, base_path: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed observation files at ``obs_source`` into weekly counts under ``work``."""
    sep = "" if work.endswith("/") else "/"
    stream = read_stream(spark, obs_source, "observations", base_path, max_files_per_trigger)
    return observer_counts_stream(spark, stream, pulls, f"{work}{sep}counts",
                                  f"{work}{sep}changes", f"{work}{sep}checkpoint")
