"""Stateful jobs: reruns, failures and restarts leave the same tables."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from build import pull, roster_row, write_tables
from pyspark.sql import functions as F
from leaderwatch.plans import activity, streams
from leaderwatch.sources.tables import SCHEMAS, Tables, table_path
from leaderwatch.streaming import observer_counts


def rows_of(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_stream_resumes_when_more_files_land(spark, folders, tmp_path):
    folder = folders["odd"]
    tables = Tables(spark, folder)
    want = rows_of(activity.observer_weekly_counts(spark, folder).drop("avg_4wk"))
    obs = tables.observations.withColumn("_p", F.abs(F.xxhash64("obs_id", "pull_id")) % 4)
    src = tmp_path / "src"
    for i in range(2):
        obs.filter(F.col("_p") == i).drop("_p").write.parquet(str(src / f"p{i}"))
    work = str(tmp_path / "work")
    partial = observer_counts.observer_weekly_counts_stream(
        spark, str(src / "p*"), tables.export_pulls, work, max_files_per_trigger=1)
    assert rows_of(partial) != want
    for i in range(2, 4):
        obs.filter(F.col("_p") == i).drop("_p").write.parquet(str(src / f"p{i}"))
    resumed = observer_counts.observer_weekly_counts_stream(
        spark, str(src / "p*"), tables.export_pulls, work, max_files_per_trigger=1)
    assert rows_of(resumed) == want


def test_dimension_merges_week_by_week_equal_one_merge_and_repeat_safely(spark, folders,
                                                                         tmp_path):
    from leaderwatch.operators import dimension
    from leaderwatch.plans import checks
    rows = checks.leader_source_rows(Tables(spark, folders["sf0.001"]))
    weeks = sorted(r.week_start for r in rows.select("week_start").distinct().collect())
    once = dimension.DimensionStore(spark, str(tmp_path / "once"))
    once.merge(rows)
    want = rows_of(dimension.dimension_view(once.current()))
    stepwise = dimension.DimensionStore(spark, str(tmp_path / "steps"))
    for w in reversed(weeks):
        stepwise.merge(rows.filter(F.col("week_start") == w))
    stepwise.merge(rows.filter(F.col("week_start") == weeks[-1]))
    assert rows_of(dimension.dimension_view(stepwise.current())) == want


def test_appending_history_twice_adds_its_rows_twice(spark, folders, tmp_path):
    from leaderwatch.plans import checks
    folder, target = folders["odd"], str(tmp_path / "history")
    old = rows_of(Tables(spark, folder).compliance_history)
    once = rows_of(checks.roster_history_append(spark, folder, output=target))
    twice = rows_of(checks.roster_history_append(spark, folder, output=target))
    assert once - old and twice == once + (once - old)


def test_a_week_shows_its_newest_landed_pull_between_batches(spark, tmp_path):
    """The older pull lands first, the newer one later; a newer pull without rows empties its week."""
    from build import obs_row, pull, roster_row, write_tables
    from leaderwatch.streaming import refresh as stream
    folder = str(tmp_path / "tables")
    write_tables(spark, folder, export_pulls=[
        pull(1, 1, "compliance", "2024-01-22"), pull(2, 2, "compliance", "2024-01-22"),
        pull(3, 1, "compliance", "2024-01-15"), pull(4, 2, "compliance", "2024-01-15"),
        pull(5, 1, "paired", "2024-01-22")])
    tables, source = Tables(spark, folder), tmp_path / "landing"

    def land(name, *rows):
        schema = Tables(spark, folder).roster_export.schema
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(str(source / name))

    spark.createDataFrame([obs_row(1, 5, 10)], tables.observations.schema).write.parquet(str(tmp_path / "obs"))
    seen = []
    rebuild = stream.rebuild_weeks

    def watched(*args):
        rebuild(*args)
        seen.append({(r.name, str(r.week_start)) for r in stream.read_report(spark, args[2].output).collect()})

    stream.rebuild_weeks = watched
    try:
        land("a", roster_row(1, 10, name="old"), roster_row(3, 10, name="gone"))
        land("b", roster_row(2, 10, name="new"))
        # Files land in the order of their times.
        final = stream.refresh_stream(spark, str(source / "*"), str(tmp_path / "obs"), tables.export_pulls,
                                      tables.org_linked, tables.target_master, str(tmp_path / "work"),
                                      max_files_per_trigger=1)
    finally:
        stream.rebuild_weeks = rebuild
    assert {("old", "2024-01-22"), ("gone", "2024-01-15")} in seen
    assert {(r.name, str(r.week_start), r.paired) for r in final.collect()} == {("new", "2024-01-22", 1)}


def test_frozen_weeks_keep_their_report_and_late_rows_stand_aside(spark, tmp_path):
    """The week of 1 January is published, frozen, and then pulled once more."""
    old, new = "2024-01-01", "2024-01-22"
    first = write_tables(spark, str(tmp_path / "first"), export_pulls=[pull(1, 1, "compliance", old)], roster_export=[roster_row(1, 7)])
    work, as_of = str(tmp_path / "work"), dt.date(2024, 1, 24)
    published = streams.refresh_stream(spark, first, work)
    assert [(r.sap_id, str(r.week_start)) for r in published.collect()] == [(7, old)]
    more = {"export_pulls": [pull(2, 2, "compliance", old), pull(3, 2, "compliance", new)],
            "roster_export": [roster_row(2, 8), roster_row(3, 9)]}
    for name, rows in more.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(table_path(first, name))
    report = streams.refresh_stream(spark, first, work, as_of=as_of)
    assert {(r.sap_id, str(r.week_start)) for r in report.collect()} == {(7, old), (9, new)}
    assert [r.sap_id for r in spark.read.parquet(f"{work}/late/roster").collect()] == [8]


def test_an_observation_moves_between_weeks_and_copies_resolve_as_in_the_curated_table(spark, tmp_path):
    """Made-up copies: a later pull moves an observation, ties differ in comments, and an older pull comes last."""
    from build import obs_row
    weeks = {1: "2024-01-15", 2: "2024-01-22", 3: "2024-01-22"}
    landings = [[obs_row(1, 1, 10), obs_row(2, 1, 10), obs_row(3, 1, None)],
                [obs_row(1, 2, 10), obs_row(2, 3, 20, comments="ab"), obs_row(2, 3, 21, comments="a")],
                [obs_row(2, 3, 22), obs_row(3, 3, 30), obs_row(1, 1, 11)]]
    folder = write_tables(spark, str(tmp_path / "tables"), export_pulls=[pull(n, n, "paired", w) for n, w in weeks.items()],
                          observations=[row for rows in landings for row in rows])
    tables, work, seen = Tables(spark, folder), str(tmp_path / "work"), []
    for number, rows in enumerate(landings):
        spark.createDataFrame(rows, SCHEMAS["observations"]).coalesce(1).write.parquet(str(tmp_path / f"src/{number}"))
        counts = observer_counts.observer_weekly_counts_stream(spark, str(tmp_path / "src/*"), tables.export_pulls, work)
        seen.append({(r.observer_employee_id, str(r.week_start), r.observations) for r in counts.collect()})
    assert seen == [{(10, "2024-01-15", 2)}, {(10, "2024-01-22", 1), (21, "2024-01-22", 1)},
                    {(10, "2024-01-22", 1), (21, "2024-01-22", 1), (30, "2024-01-22", 1)}]
    assert rows_of(counts) == rows_of(activity.observer_weekly_counts(spark, folder).drop("avg_4wk"))
