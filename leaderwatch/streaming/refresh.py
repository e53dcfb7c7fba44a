"""Streaming refresh: keep weekly report rows current as export pulls land.

Roster and observation exports arrive as two file streams; the manifest,
org link and target sheet are static. Every micro-batch is landed under its
batch id, with a small table of the pulls in it. A landed pull restates its
week when it is the newest pull of its (scope, feed, week) landed so far: the
week is rebuilt from the newest landed pulls and its partition of the output
replaced. Once all input is consumed, weeks whose newest pull holds no rows
are settled too, so the output equals the all-weeks backfill, whatever the
batching, order of arrival or restarts.
Weeks before an optional date are frozen: rows that still arrive for them are kept
aside in ``late`` and change nothing.
Each output week carries one marker row (null sap_id) so that a week whose
rows all disappear is replaced too; ``read_report`` drops the markers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, report
from ..sources.manifest import latest_pulls
from ..sources.tables import REPORT_COLUMNS, SCHEMAS
from .landing import land_batch, read_landed, read_stream, run_to_end


class StreamPaths:
    def __init__(self, work: str):
        sep = "" if work.endswith("/") else "/"
        self.output = f"{work}{sep}report"
        self.roster = f"{work}{sep}landed_roster"
        self.obs = f"{work}{sep}landed_observations"
        self.pulls = f"{work}{sep}landed_pulls"
        self.late = f"{work}{sep}late"
        self.roster_checkpoint = f"{work}{sep}checkpoint_roster"
        self.obs_checkpoint = f"{work}{sep}checkpoint_observations"


def landed_pulls(spark: SparkSession, paths: StreamPaths, pulls: DataFrame) -> DataFrame:
    """The manifest rows of all pulls landed so far."""
    seen = spark.read.schema("pull_id bigint").parquet(f"{paths.pulls}/*/*").distinct()
    return pulls.join(seen, "pull_id", "left_semi")


def restated_weeks(batch_pulls: DataFrame, current: DataFrame) -> list:
    """Weeks of batch pulls that are among the newest landed pulls."""
    hits = current.join(batch_pulls, "pull_id", "left_semi").select("week_start").distinct()
    return sorted(r.week_start for r in hits.collect() if r.week_start is not None)


def rebuild_weeks(spark: SparkSession, weeks: list, paths: StreamPaths, current: DataFrame,
                  org: DataFrame, target: DataFrame) -> None:
    """Replace the report rows of ``weeks`` by those of their current pulls."""
    current = current.filter(F.col("week_start").isin(weeks))
    # A few pulls per week; their ids keep the scans to the files that hold them.
    wanted = F.col("pull_id").isin([r.pull_id for r in current.select("pull_id").collect()])
    roster = read_landed(spark, paths.roster, "roster_export")
    obs = read_landed(spark, paths.obs, "observations")
    if roster is None:
        roster = spark.createDataFrame([], SCHEMAS["roster_export"])
    if obs is None:
        obs = spark.createDataFrame([], SCHEMAS["observations"])
    comp = current.filter(F.col("feed") == "compliance").select("pull_id", "week_start")
    clean = cleaning.normalize_roster(roster.filter(wanted), comp)
    rows = report.build_report(clean, obs.filter(wanted), current, org, target)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in SCHEMAS["published_compliance"].fields)
    markers = spark.createDataFrame(
        [tuple([None] * 17 + [w]) for w in weeks], schema)
    (rows.unionByName(markers).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("week_start").parquet(paths.output))


def read_report(spark: SparkSession, output: str) -> DataFrame:
    return (spark.read.schema(SCHEMAS["published_compliance"]).parquet(output)
            .filter(F.col("sap_id").isNotNull()).select(*REPORT_COLUMNS))


def refresh_streams(spark: SparkSession, roster_stream: DataFrame, obs_stream: DataFrame,
                    pulls: DataFrame, org: DataFrame, target: DataFrame,
                    work: str, open_from: dt.date | None = None) -> DataFrame:
    """Run both streams to the end of their input; returns the report read back.

    Weeks that start before ``open_from`` are frozen.
    """
    paths = StreamPaths(work)
    if open_from:
        frozen = pulls.filter(F.col("week_start") < F.lit(open_from)).select("pull_id")
        pulls = pulls.filter(F.col("week_start") >= F.lit(open_from))

    def make(name: str, landed: str):
        def process(batch: DataFrame, batch_id: int) -> None:
            session = batch.sparkSession
            if open_from:
                land_batch(batch.join(frozen, "pull_id", "left_semi"), f"{paths.late}/{name}", batch_id)
                batch = batch.join(frozen, "pull_id", "left_anti")
            land_batch(batch, landed, batch_id)
            batch_pulls = batch.select("pull_id").distinct()
            land_batch(batch_pulls, f"{paths.pulls}/{name}", batch_id)
            current = latest_pulls(landed_pulls(session, paths, pulls), with_count=False)
            weeks = restated_weeks(batch_pulls, current)
            if weeks:
                rebuild_weeks(session, weeks, paths, current, org, target)
        return process

    run_to_end(roster_stream, make("roster", paths.roster), paths.roster_checkpoint)
    run_to_end(obs_stream, make("observations", paths.obs), paths.obs_checkpoint)
    final = latest_pulls(pulls, with_count=False)
    empty = final.join(landed_pulls(spark, paths, pulls), "pull_id", "left_anti").select("week_start").distinct()
    weeks = [r.week_start for r in empty.collect() if r.week_start is not None]
    if weeks:
        rebuild_weeks(spark, weeks, paths, final, org, target)
    return read_report(spark, paths.output)


def refresh_stream(spark: SparkSession, roster_source: str, obs_source: str, pulls: DataFrame,
                   org: DataFrame, target: DataFrame, work: str, base_path: str | None = None,
                   max_files_per_trigger: int | None = None, open_from: dt.date | None = None) -> DataFrame:
    """Stream landed roster and observation files into the weekly report under ``work``."""
    roster = read_stream(spark, roster_source, "roster_export", base_path, max_files_per_trigger)
    obs = read_stream(spark, obs_source, "observations", base_path, max_files_per_trigger)
    return refresh_streams(spark, roster, obs, pulls, org, target, work, open_from)
