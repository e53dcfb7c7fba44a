"""Small hand-built cases with known answers, one per rule the jobs must keep."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from build import obs_row, pull, roster_row, write_tables
from leaderwatch.functions.dates import (
    instant_as_utc_wallclock, to_local_time, utc_wallclock_as_instant, week_calendar)
from leaderwatch.functions.text import row_digest, title_case
from leaderwatch.operators import activity as counts
from leaderwatch.operators import branches, hierarchy, names, observations, pull_health, reconcile
from leaderwatch.plans import activity, checks, reporting

D = dt.date


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / f"t-{uuid.uuid4().hex[:8]}")


def test_week_calendar_labels(spark):
    for as_of in (D(2024, 1, 22), D(2024, 1, 24), D(2024, 1, 28)):
        rows = week_calendar(spark, as_of).orderBy("week_offset").collect()
        assert [r.period for r in rows] == [
            "1/22/2024 - 1/28/2024", "1/15/2024 - 1/21/2024", "1/8/2024 - 1/14/2024"]
    rows = week_calendar(spark, D(2025, 1, 1)).orderBy("week_offset").collect()
    assert [r.period for r in rows] == [
        "12/30/2024 - 1/5/2025", "12/23/2024 - 12/29/2024", "12/16/2024 - 12/22/2024"]


def test_title_case_rules(spark):
    df = spark.createDataFrame([("o'neil",), ("mary-jane SMITH",), ("a1b c",), (None,),
                                ("  zoë  müller ",)], "name string")
    got = [r.t for r in df.select(title_case("name").alias("t")).collect()]
    assert got == ["O'Neil", "Mary-Jane Smith", "A1B C", None, "  Zoë  Müller "]


def report_case(spark, folder):
    """The one-week report case: duplicates, case-insensitive ids, split targets."""
    wk = "2024-01-22"
    pulls = [pull(1, 7, "compliance", wk), pull(2, 7, "paired", wk), pull(3, 7, "pandemic", wk)]
    roster = [roster_row(1, 1, "100%"), roster_row(1, 2, "0%"), roster_row(1, 3, "Indeterminate"),
              roster_row(1, 4, "100%"), roster_row(1, 4, "100%"), roster_row(1, 5, "100%"),
              roster_row(1, 6, "0%"), roster_row(1, None, "100%")]
    paired = [obs_row(100 + i, 2, o) for i, o in enumerate([1, 1, 2, 4, 5, 99, None])]
    pandemic = [obs_row(200 + i, 3, o, questionnaire=11)
                for i, o in enumerate([1, 2, 2, 2, 4, 5])]
    org = [(1, "u1"), (2, "u2"), (3, "u3"), (4, "u4"), (5, "u5")]
    target = [("U1", "Y", "Y", "Y", "Y"), ("u2", "Y", "Y", "Y", "Y"), ("U2", "Y", "Y", "Y", "Y"),
              ("u4", "N", "N", "N", "N"), ("u5", "Y", "Y", "Y", "Y"), ("u5", "N", "N", "N", "N")]
    return write_tables(spark, folder, export_pulls=pulls, roster_export=roster,
                        observations=paired + pandemic, org_linked=org, target_master=target)


def test_report_counts_and_fanout(spark, folder):
    report_case(spark, folder)
    rows = reporting.compliance_report(spark, folder).collect()
    got = sorted((r.sap_id, r.leader_compliance, r.covid_requirement, r.paired, r.pandemic)
                 for r in rows)
    assert got == [(1, 1, "Y", 2, 1), (2, 0, "Y", 2, 3), (3, 0, None, 0, 0), (4, 1, "N", 2, 1),
                   (5, 1, "N", 1, 1), (5, 1, "Y", 1, 1), (6, 0, None, 0, 0)]
    assert {r.period for r in rows} == {"1/22/2024 - 1/28/2024"}
    once = sorted((r.sap_id, r.covid_requirement, r.paired)
                  for r in reporting.report_fanout_once(spark, folder).collect())
    assert once == [(1, "Y", 2), (2, "Y", 1), (3, None, 0), (4, "N", 1), (5, "N", 1),
                    (5, "Y", 1), (6, None, 0)]


def test_roster_cleaning_rejects_bad_rows(spark, folder):
    wk = "2024-01-22"
    # Made-up export rows, including values the cleaning must reject.
    roster = [roster_row(1, 1, "100%"), roster_row(1, 2, "50%"), roster_row(1, 3, " 100%"),
              roster_row(1, 4, None), roster_row(1, 5, "0%", completed=None),
              roster_row(1, None, "0%"), roster_row(1, 6, "100%", expected=None)]
    write_tables(spark, folder, export_pulls=[pull(1, 7, "compliance", wk)],
                 roster_export=roster)
    kept = [r.sap_id for r in reporting.normalize_roster(spark, folder).collect()]
    assert kept == [1]
    reasons = sorted((r.sap_id or 0, r.reason)
                     for r in reporting.roster_quarantine(spark, folder).collect())
    assert reasons == [(0, "null_sap_id"), (2, "bad_compliance"), (3, "bad_compliance"),
                       (4, "bad_compliance"), (5, "null_completed"), (6, "null_expected")]


def test_manifest_statuses(spark, folder):
    wk = "2024-01-22"
    # Made-up service replies: usable, error body, truncated and missing.
    pulls = [pull(1, 7, "compliance", wk),
             pull(2, 7, "paired", wk, envelope='{"error": "export not ready", "status": 202}'),
             pull(3, 7, "pandemic", wk, envelope='{"url": "https://exports.example.net/fi'),
             pull(4, 7, "paired", "2024-01-15", envelope="")]
    pulls[3] = pulls[3][:7] + (None,)
    write_tables(spark, folder, export_pulls=pulls)
    got = {r.pull_id: (r.status, r.landed_path)
           for r in reporting.export_manifest_scan(spark, folder).collect()}
    assert got == {1: ("ok", "landing/S1/compliance/1.csv"), 2: ("no_url", None),
                   3: ("malformed", None), 4: ("missing", None)}


def org_frame(spark, rows):
    return spark.createDataFrame(
        [("f.xlsx", pos, lvl, uid, name, sup, "t") for pos, lvl, uid, name, sup in rows],
        "source_file string, row_pos bigint, level int, user_id string, name string, "
        "supervisor_user_id string, title string")


def test_name_disambiguation_both_rules(spark):
    org = org_frame(spark, [(1, 1, "u3", "ann lee", None), (2, 1, "u1", "Ann Lee", None),
                            (3, 1, "u2", "Bo Ray", None), (4, 1, "u4", "ANN LEE", None),
                            (5, 1, "u5", None, None)])
    glob = {r.row_pos: r.name2 for r in names.disambiguate_names(org).collect()}
    assert glob == {1: "ann lee2", 2: "Ann Lee1", 3: "Bo Ray", 4: "ANN LEE3", 5: None}
    for bucket in (1, 2, 100_000):
        adj = {r.row_pos: (r.qty, r.dup, r.name2)
               for r in names.disambiguate_adjacent(org, bucket_rows=bucket).collect()}
        assert adj == {1: (1, "Y", "ann lee1"), 2: (2, "Y", "Ann Lee2"), 3: (1, "N", "Bo Ray"),
                       4: (1, "N", "ANN LEE"), 5: (1, "N", None)}


def test_hierarchy_flattening(spark):
    org = org_frame(spark, [(1, 0, "u0", "Root", None), (2, 1, "u1", "Ann", "u0"),
                            (3, 2, "u2", "Bo", "u1"), (4, 3, "u3", "Cy", "U2"),
                            (5, 2, "u4", "Di", "zz"), (6, 3, "u5", "Ed", "u1")])
    flat = {r.user_id: (r.level1_supv, r.level2_supv, r.level3_supv, r.level4_supv)
            for r in hierarchy.flatten_hierarchy(names.disambiguate_names(org)).collect()}
    assert flat == {"u0": ("", "", "", ""), "u1": ("Root", "", "", ""),
                    "u2": ("Root", "Ann", "", ""), "u3": ("Root", "Ann", "Bo", ""),
                    "u4": (None, None, "", ""), "u5": (None, "Root", "Ann", "")}


def test_depth_check_finds_cycles_and_broken_links(spark):
    org = org_frame(spark, [(1, 0, "a", "A", None), (2, 1, "b", "B", "a"),
                            (3, 1, "c", "C", "d"), (4, 1, "d", "D", "c"),
                            (5, 2, "e", "E", "c"), (6, 1, "f", "F", "nobody"),
                            (7, 0, "g", "G", "g")])
    got = {r.user_id: (r.true_depth, r.status, r.level_matches)
           for r in hierarchy.depth_check(spark, org).collect()}
    assert got == {"a": (0, "ok", True), "b": (1, "ok", True), "c": (None, "cycle", False),
                   "d": (None, "cycle", False), "e": (None, "cycle", False),
                   "f": (0, "broken", False), "g": (None, "cycle", False)}
    counts = spark.createDataFrame([(10, 5)], "observer_employee_id bigint, n bigint")
    links = spark.createDataFrame([(10, "E"), (10, "e"), (10, "b")], "sapid bigint, user_id string")
    sub = {r.user_id: (r.descendants, r.subtree_observations)
           for r in branches.subtree_activity(org, links, counts).collect()}
    assert sub["a"] == (1, 5) and sub["b"] == (0, 5)
    assert sub["c"] == (2, 5) and sub["d"] == (2, 5) and sub["e"] == (0, 5)
    assert sub["g"] == (0, 0)


def test_org_lookup_first_match_and_blanks(spark):
    org = org_frame(spark, [(1, 1, "u1", "A", None), (2, 1, "u2", "B", None),
                            (3, 1, "u9", "C", None)])
    lookup = spark.createDataFrame([(1, "u1", "Ops"), (2, "U1", "Sales"), (3, "u2", None),
                                    (4, "u2", "Late")], "row_pos bigint, user_id string, "
                                                        "org_name string")
    got = {r.user_id: r.organization_name
           for r in hierarchy.org_name_lookup(org, lookup).collect()}
    assert got == {"u1": "Ops", "u2": "", "u9": ""}


def test_reconciliation_counts(spark):
    schema = "k bigint, v string"
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (3, "c"), (4, "d"), (4, "d"),
                                  (5, "e")], schema)
    right = spark.createDataFrame([(1, "a"), (2, None), (4, "d"), (5, "x")], schema)
    assert reconcile.outer_diff(left, right, ["k", "v"]).count() == 4
    assert reconcile.singletons(left, right, ["k", "v"]).count() == 2
    cells = [tuple(r) for r in reconcile.cell_diff(left, right, ["k"], ["k", "v"]).collect()]
    assert cells == [(5, "v", "e", "x")]
    eq = reconcile.tables_equal(left, right).first()
    assert (eq.same_columns, eq.same_rows, eq.equal) == (True, False, False)
    assert reconcile.tables_equal(left, left).first().equal


class _no_error:
    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


@pytest.mark.parametrize("edit", ["drop", "duplicate", "change"])
def test_one_row_edits_break_table_equality(spark, folders, edit):
    from leaderwatch.plans import checks
    row = checks.tables_equal_check(spark, folders["odd"], edit=edit).first()
    assert (row.same_columns, row.same_rows, row.equal) == (True, False, False)
    same = checks.tables_equal_check(spark, folders["odd"]).first()
    assert same.equal


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
def test_local_time_across_daylight_saving_in_any_session_zone(spark, session_zone):
    from pyspark.sql import functions as F

    from leaderwatch.functions.dates import hours_between, to_local_time, utc_wallclock_as_instant
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 6, 30, tzinfo=dt.timezone.utc),
              dt.datetime(2024, 3, 10, 1, 0)),
             (dt.datetime(2024, 3, 10, 7, 30, tzinfo=dt.timezone.utc),
              dt.datetime(2024, 3, 10, 6, 0))],
            "submitted timestamp, observed timestamp_ntz")
        got = [(r.local, r.lag) for r in df.select(
            to_local_time("submitted").alias("local"),
            hours_between(F.col("submitted"), utc_wallclock_as_instant("observed")).alias("lag"))
            .collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(dt.datetime(2024, 3, 10, 1, 30), 5.5), (dt.datetime(2024, 3, 10, 3, 30), 1.5)]


def test_equal_tables_may_differ_in_order(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "pos int, v string")
    moved = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "pos int, v string")
    later = spark.createDataFrame([(5, "a"), (6, "b"), (9, "a")], "pos int, v string")
    assert reconcile.tables_equal(left, later, order=["pos"]).first().equal
    assert not reconcile.tables_equal(left, moved, order=["pos"]).first().equal
    assert reconcile.tables_equal(left.drop("pos"), moved.drop("pos")).first().equal


def test_local_time_does_not_depend_on_the_session_zone(spark):
    """05:30 and 06:30 UTC are both 1:30 in Detroit when its clocks go back."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session in ("UTC", "America/Detroit", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", session)
            df = spark.sql("SELECT explode(array(timestamp_micros(1699162200000000), timestamp_micros(1699165800000000))) t")
            found = df.select(to_local_time("t").cast("string").alias("local"),
                              F.unix_micros(utc_wallclock_as_instant(instant_as_utc_wallclock("t"))).alias("same")).collect()
            assert [tuple(r) for r in found] == [("2023-11-05 01:30:00", 1699162200000000),
                                                 ("2023-11-05 01:30:00", 1699165800000000)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_paths_with_missing_parts_are_reported(spark, folder):
    rows = [roster_row(1, 10)]
    rows[0] = (1, "landing/S1/compliance", *rows[0][2:])
    write_tables(spark, folder, export_pulls=[pull(1, 1, "compliance", "2024-01-22")], roster_export=rows)
    found = activity.source_file_consistency(spark, folder).collect()
    assert [(r.pull_id, r.problem) for r in found] == [(1, "week")]


def test_unmatched_observers(spark, folder):
    """Observer 10 is on the roster, 11 isn't, one row has no observer, pull 3 was replaced by 4."""
    write_tables(spark, folder, export_pulls=[
        pull(1, 2, "compliance", "2024-01-22"), pull(3, 1, "paired", "2024-01-22"), pull(4, 2, "paired", "2024-01-22")],
        roster_export=[roster_row(1, 10)],
        observations=[obs_row(1, 4, 10), obs_row(2, 4, 11), obs_row(3, 4, 11), obs_row(4, 4, None), obs_row(5, 3, 12)])
    found = {(r.observer_employee_id, r.obs_rows) for r in activity.unmatched_observers(spark, folder).collect()}
    assert found == {(11, 2), (None, 1)}


def test_missing_unusable_and_empty_exports(spark, folder):
    pulls = [pull(k, 1, feed, week, envelope="{}" if k == 2 else None) for k, (feed, week) in enumerate(
        (f, w) for f in ("compliance", "paired", "pandemic") for w in ("2024-01-22", "2024-01-15", "2024-01-08"))]
    write_tables(spark, folder, export_pulls=pulls[:-1], roster_export=[roster_row(k, 5) for k in (0, 1, 2)],
                 observations=[obs_row(1, k, 5) for k in (3, 4, 5, 6)])
    found = {(r.feed, str(r.week_start), r.problem) for r in activity.pull_completeness(spark, folder).collect()}
    assert found == {("compliance", "2024-01-08", "bad_envelope"), ("pandemic", "2024-01-15", "empty"),
                     ("pandemic", "2024-01-08", "missing")}


def test_an_empty_pull_does_not_hide_a_week_from_the_reconciliation(spark, folder):
    weeks = ["2024-01-15", "2024-01-22"]
    pulls = [pull(10 * run + i, run, "compliance", week) for run in (1, 2) for i, week in enumerate(weeks)]
    write_tables(spark, folder, export_pulls=pulls, roster_export=[roster_row(10, 1), roster_row(10, 2)])
    got = {str(r.week_start): tuple(r)[2:] for r in checks.roster_pull_reconcile(spark, folder).collect()}
    assert got == {weeks[0]: (20, 10, 0, 2, 2, 2, 0, False), weeks[1]: (21, 11, 0, 0, 0, 0, 0, True)}


def test_history_of_tied_leader_rows_does_not_depend_on_their_order(spark, folder):
    row = list(roster_row(1, 7))
    rows = [tuple(row[:5] + [title, boss] + row[7:]) for title, boss in ((None, "A"), ("B", "Z"), ("B", "C"), ("B", None))]
    for i, given in enumerate((rows, rows[::-1])):
        where = write_tables(spark, f"{folder}-{i}", export_pulls=[pull(1, 1, "compliance", "2024-01-22")], roster_export=given)
        got = checks.leader_attribute_history(spark, where).collect()
        assert [(r.title, r.direct_supervisor) for r in got] == [("B", "C")]


def shuffle_keys(df, capsys) -> str:
    """The columns that rows are dealt by, as the plan names them."""
    df.explain()
    return " ".join(line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line)


def test_digests_are_equal_for_equal_rows_only(spark):
    rows = [("ab", "c", ["x", "y"]), ("a", "bc", ["x", "y"]), ("ab", "c", ["xy"]), ("ab", "c", None), ("ab", "c", []),
            ("ab", "c", [None]), ("ab", "c", [""]), (None, "ab", ["x"]), ("ab", None, ["x"]), ("", "ab", ["x"])]
    df = spark.createDataFrame(rows * 2, "a string, b string, c array<string>")
    groups = df.groupBy(row_digest(df)).agg(F.count("*").alias("n"), F.count_distinct(F.struct("a", "b", "c")).alias("rows"))
    assert sorted(map(tuple, groups.select("n", "rows").collect())) == [(2, 1)] * len(rows)


def test_pulls_are_counted_without_moving_whole_rows(spark, folder, capsys):
    write_tables(spark, folder, export_pulls=[pull(1, 1, "paired", "2024-01-22"), pull(2, 1, "compliance", "2024-01-22")],
                 observations=[obs_row(1, 1, 10), obs_row(1, 1, 10), obs_row(1, 1, None), obs_row(2, 1, None, comments="x")],
                 roster_export=[roster_row(2, 10), roster_row(2, 10), roster_row(2, None, name="No id")])
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("export_pulls", "roster_export", "observations")]
    found = pull_health.pull_row_counts(*tables)
    assert sorted((r.pull_id, r.raw_rows, r.distinct_rows, r.null_key_rows) for r in found.collect()) == [(1, 4, 3, 2), (2, 3, 2, 1)]
    keys = shuffle_keys(found, capsys)
    assert "pull_id" in keys and "comments" not in keys and "email" not in keys


def test_repeated_lines_are_found_without_moving_whole_rows(spark, folder, capsys):
    write_tables(spark, folder, observations=[
        obs_row(1, 1, 10), obs_row(1, 1, 10), obs_row(1, 2, 10), obs_row(2, 1, 10, answers=["a", None]),
        obs_row(2, 1, 10, answers=[None, "a"]), *[obs_row(3, 1, None)] * 3])
    found = observations.duplicate_observation_rows(spark.read.parquet(f"{folder}/observations.parquet"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2), (1, 3, 3)]
    keys = shuffle_keys(found, capsys)
    assert "pull_id" in keys and "comments" not in keys


def test_answers_are_counted_without_grouping_observations(spark, capsys):
    rows = [(1, "paired", ["Q1:Safe", "Q1:Safe", "Q1", None, ":x", "Q1:"]), (2, "paired", ["Q1:Safe", "Q1:a:b"]),
            (3, "pandemic", None), (4, "pandemic", [])]
    found = counts.answer_breakdown(spark.createDataFrame(rows, "obs_id long, feed string, answers array<string>"))
    assert {(r.question, r.value): (r.feed, r.answers, r.observations) for r in found.collect()} == {
        ("Q1", "Safe"): ("paired", 3, 2), ("Q1", None): ("paired", 1, 1), ("", "x"): ("paired", 1, 1),
        ("Q1", ""): ("paired", 1, 1), ("Q1", "a:b"): ("paired", 1, 1)}
    keys = shuffle_keys(found, capsys)
    assert "feed" in keys and "obs_id" not in keys
