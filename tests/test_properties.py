"""Properties: batching, restarts and plan shapes must not change results."""

from __future__ import annotations

import collections
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leaderwatch.operators import joins, names, observations, report, sequence
from leaderwatch.plans import activity, reporting
from leaderwatch.sources.tables import SCHEMAS, Tables
from leaderwatch.streaming import observer_counts, refresh


def rows_of(df):
    return collections.Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def split_into_files(spark, df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in a random order of arrival."""
    keyed = df.withColumn("_part", (F.xxhash64(*df.columns, F.lit(seed)) % parts + parts) % parts)
    for i in random.Random(seed).sample(range(parts), parts):
        (keyed.filter(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part{i}"))
    return f"{folder}/part*"


def test_observer_stream_equals_batch_for_any_batching_and_restart(spark, folders, tmp_path):
    folder = folders["odd"]
    tables = Tables(spark, folder)
    want = rows_of(activity.observer_weekly_counts(spark, folder).drop("avg_4wk"))
    src = split_into_files(spark, tables.observations, str(tmp_path / "src"), 5, seed=3)
    work = str(tmp_path / "work")
    first = observer_counts.observer_weekly_counts_stream(
        spark, src, tables.export_pulls, work, max_files_per_trigger=2)
    assert rows_of(first) == want
    again = observer_counts.observer_weekly_counts_stream(
        spark, src, tables.export_pulls, work, max_files_per_trigger=1)
    assert rows_of(again) == want


def test_refresh_stream_equals_backfill(spark, folders, tmp_path):
    folder = folders["sf0.001"]
    tables = Tables(spark, folder)
    want = rows_of(reporting.report_for_pulls(tables, reporting.latest_selection(tables)))
    roster_src = split_into_files(spark, tables.roster_export, str(tmp_path / "r"), 3, seed=5)
    obs_src = split_into_files(spark, tables.observations, str(tmp_path / "o"), 3, seed=7)
    got = refresh.refresh_stream(spark, roster_src, obs_src, tables.export_pulls,
                                 tables.org_linked, tables.target_master,
                                 str(tmp_path / "w"), max_files_per_trigger=1)
    assert rows_of(got) == want


def test_preaggregated_report_equals_join_then_group(spark, folders):
    folder = folders["odd"]
    tables = Tables(spark, folder)
    _, pulls = reporting.run_selection(tables)
    roster = reporting.cleaned_roster(tables, pulls)
    enriched = report.attach_targets(roster, tables.org_linked, tables.target_master)
    obs = (tables.observations.join(pulls.select("pull_id", "feed", "week_start"), "pull_id")
           .filter(F.col("observer_employee_id").isNotNull()))
    paired = (enriched.join(obs.filter(F.col("feed") == "paired")
                            .select("week_start", F.col("observer_employee_id").alias("sap_id"),
                                    F.lit(1).alias("_hit")), ["week_start", "sap_id"], "left")
              .groupBy(*report.GROUP_COLUMNS).agg(F.count("_hit").alias("paired")))
    got = {(r.week_start, r.sap_id, r.name, r.covid_requirement, r.email, r.completed): r.paired
           for r in reporting.compliance_report(spark, folder).collect()}
    want = {(r.week_start, r.sap_id, r.name, r.covid_requirement, r.email, r.completed): r.paired
            for r in paired.collect()}
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from(["a", "A", "b", None])),
                min_size=1, max_size=30),
       st.integers(1, 7))
def test_bucketed_runs_equal_whole_sheet_window(spark, cells, bucket):
    rows = [(f"f{file}", pos * 3 + file, name) for pos, (file, name) in enumerate(cells)]
    df = spark.createDataFrame(rows, "source_file string, row_pos bigint, name string")
    got = {(r.source_file, r.row_pos): (r._qty, r._in_run) for r in
           sequence.run_positions(df, ["source_file"], "row_pos", F.lower("name"), bucket)
           .collect()}
    want = {}
    by_file = collections.defaultdict(list)
    for f, p, n in sorted(rows, key=lambda r: (r[0], r[1])):
        by_file[f].append((p, n))
    for f, items in by_file.items():
        keys = [n.lower() if n is not None else None for _, n in items]
        qty = []
        for i, k in enumerate(keys):
            same = i > 0 and k is not None and keys[i - 1] == k
            qty.append(qty[-1] + 1 if same else 1)
        for i, (p, _) in enumerate(items):
            prev = i > 0 and keys[i] is not None and keys[i - 1] == keys[i]
            nxt = i + 1 < len(keys) and keys[i] is not None and keys[i + 1] == keys[i]
            want[(f, p)] = (qty[i], prev or nxt)
    assert got == want


def test_global_and_adjacent_names_agree_on_sorted_input(spark):
    people = [("u3", "ann lee"), ("u1", "Ann Lee"), ("u2", "Bo Ray"), ("u4", "ANN LEE"),
              ("u7", "cy"), ("u6", "Cy")]
    ordered = sorted(people, key=lambda p: (p[1].title(), p[0]))
    df = spark.createDataFrame([("f", i + 1, 1, u, n, None, "t") for i, (u, n) in enumerate(ordered)],
                               SCHEMAS["org_people"])
    glob = {r.row_pos: r.name2 for r in names.disambiguate_names(df).collect()}
    adj = {r.row_pos: r.name2 for r in names.disambiguate_adjacent(df).collect()}
    assert glob == adj


def test_null_join_keys_are_salted_not_dropped(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, None), (4, "b")], "id bigint, k string")
    right = spark.createDataFrame([("a", 10), ("a", 11), (None, 99)], "rk string, v bigint")
    got = sorted(tuple(r) for r in joins.left_join_keyed(left, right, F.col("k"), F.col("rk"),
                                                          ["v"]).collect())
    assert got == [(1, "a", 10), (1, "a", 11), (2, None, None), (3, None, None), (4, "b", None)]


def test_curation_is_deterministic_across_partitionings(spark, folders):
    tables = Tables(spark, folders["odd"])
    base = rows_of(observations.curate_observations(tables.observations, tables.export_pulls))
    shuffled = tables.observations.repartition(7, "comments")
    assert rows_of(observations.curate_observations(shuffled, tables.export_pulls)) == base


def test_sample_is_reproducible_and_near_fraction(spark, folders):
    folder = folders["sf0.01"]
    a = rows_of(activity.observation_sample(spark, folder))
    b = rows_of(activity.observation_sample(spark, folder))
    assert a == b
    cur = observations.curate_observations(Tables(spark, folder).observations,
                                           Tables(spark, folder).export_pulls)
    per_feed = {r.feed: r.n for r in cur.groupBy("feed").agg(F.count("*").alias("n")).collect()}
    kept = collections.Counter(k[1] for k in a.elements())
    for feed, n in per_feed.items():
        mean, sd = 0.01 * n, (0.01 * 0.99 * n) ** 0.5
        assert abs(kept.get(feed, 0) - mean) <= 3 * sd + 1


def test_approximate_distincts_within_bounds(spark, folders):
    folder = folders["sf0.01"]
    cur = observations.curate_observations(Tables(spark, folder).observations,
                                           Tables(spark, folder).export_pulls)
    exact = {(r.observer_employee_id, r.week_start): r.n for r in
             cur.filter(F.col("observer_employee_id").isNotNull()
                        & F.col("observed_employee_id").isNotNull())
             .groupBy("observer_employee_id", "week_start")
             .agg(F.countDistinct("observed_employee_id").alias("n")).collect()}
    approx = {(r.observer_employee_id, r.week_start): r.distinct_workers for r in
              activity.distinct_workers_per_observer_approx(spark, folder).collect()}
    assert set(exact) == set(approx)
    good = sum(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    assert good >= 0.95 * len(exact)
    assert all(approx[k] == v for k, v in exact.items() if v <= 10)


def test_lag_quantiles_rank_error(spark, folders):
    folder = folders["sf0.01"]
    labels = activity.observation_week_labels(spark, folder)
    cur = observations.curate_observations(Tables(spark, folder).observations,
                                           Tables(spark, folder).export_pulls)
    lags = collections.defaultdict(list)
    for r in labels.join(cur.select("obs_id", "scope", "feed"), "obs_id").collect():
        lags[(r.scope, r.feed)].append(r.lag_hours)
    for r in activity.submission_lag_quantiles_approx(spark, folder).collect():
        values = sorted(lags[(r.scope, r.feed)])
        assert r.n == len(values)
        for q, got in ((0.5, r.p50_lag_hours), (0.9, r.p90_lag_hours), (0.99, r.p99_lag_hours)):
            rank = sum(v <= got for v in values)
            assert abs(rank - q * len(values)) <= 0.01 * len(values) + 1


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.sampled_from(["a", "b", None]),
                          st.integers(0, 5)), min_size=1, max_size=40),
       st.integers(1, 6))
def test_hot_group_numbering_equals_single_window(spark, rows, hot):
    from leaderwatch.operators.ranking import number_within_groups
    data = [(g, u, p, i) for i, (g, u, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, u string, p bigint, id bigint")
    got = {r.id: (r._pos, r._size) for r in
           number_within_groups(df, ["g"], ["u", "p", "id"], hot_rows=hot, partitions=3)
           .collect()}
    want = {}
    for g in {r[0] for r in data}:
        members = sorted((r for r in data if r[0] == g),
                         key=lambda r: (r[1] is None, r[1] or "", r[2], r[3]))
        for pos, r in enumerate(members, start=1):
            want[r[3]] = (pos, len(members))
    assert got == want


def test_names_with_a_hot_group_match_the_plain_numbering(spark, folders):
    from leaderwatch.operators import names as name_ops
    org = Tables(spark, folders["odd"]).org_people
    base = rows_of(name_ops.disambiguate_names(org))
    assert rows_of(name_ops.disambiguate_names(org, hot_rows=1)) == base


def test_sketch_counts_are_exact_for_small_groups_with_null_keys(spark):
    from leaderwatch.operators.activity import approx_distinct
    rows = [(None, 1), (None, 2), (None, 2), ("a", 1), ("a", None), ("b", 3), ("c", None)]
    df = spark.createDataFrame(rows, "scope string, v bigint")
    got = {r.scope: r.n for r in df.groupBy("scope").agg(approx_distinct("v").alias("n")).collect()}
    assert got == {None: 2, "a": 1, "b": 1, "c": 0}


def test_active_observers_are_close_to_the_exact_number(spark, folders):
    tables = Tables(spark, folders["sf0.01"])
    exact = {(r.scope, r.week_start): r.n for r in tables.observations.join(tables.export_pulls, "pull_id")
             .groupBy("scope", "week_start").agg(F.countDistinct("observer_employee_id").alias("n")).collect()}
    found = {(r.scope, r.week_start): r.active_observers
             for r in activity.weekly_active_observers_approx(spark, folders["sf0.01"]).collect()}
    assert set(found) == set(exact)
    assert sum(abs(found[k] - n) <= 0.05 * n for k, n in exact.items()) >= 0.95 * len(exact)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.one_of(st.none(), st.integers(0, 11)),
                          st.booleans()), min_size=1, max_size=12))
def test_ancestor_chains_equal_a_naive_walk(spark, links):
    from leaderwatch.operators import hierarchy
    rows = []
    for i, (level, sup, upper) in enumerate(links):
        sup_id = None if sup is None else (f"U{sup}" if upper else f"u{sup}")
        rows.append(("f", i + 1, level, f"u{i}", f"N{i}", f"N{i}", sup_id, "t"))
    org = spark.createDataFrame(rows, "source_file string, row_pos bigint, level int, "
                                      "user_id string, name string, name2 string, "
                                      "supervisor_user_id string, title string")
    chains = hierarchy.ancestor_names(org, 9).collect()
    got = {r.row_pos: [r[f"_a{j}"] for j in range(1, 10) if r[f"_e{j}"]] for r in chains}
    parent = {}
    for i, (_, sup, _) in enumerate(links):
        if sup is not None and sup < len(links):
            parent[i] = sup
    want = {}
    for i in range(len(links)):
        chain, cur = [], i
        while cur in parent and len(chain) < 9:
            cur = parent[cur]
            chain.append(f"N{cur}")
        want[i + 1] = chain
    assert got == want
