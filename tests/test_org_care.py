"""Branch totals, link suggestions, name lists and restatements against plain Python on small rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from build import obs_row, pull, roster_row, write_tables
from leaderwatch.operators import branches, names, ranking
from leaderwatch.plans import followup, org as org_jobs
from leaderwatch.sources.tables import SCHEMAS
from pyspark.sql import functions as F

WEEK = dt.date(2024, 1, 22)


def branch_of(parents: dict[int, int | None], top: int) -> set[int]:
    """All rows below ``top`` and itself, by walking up from each row."""
    found = set()
    for row in parents:
        at, seen = row, set()
        while at is not None and at not in seen:
            if at == top:
                found.add(row)
                break
            seen.add(at)
            at = parents[at]
    return found


def chart(spark, parents, repeated=()):
    rows = [("s", i, 1, f"U{i}", f"N{i}", None if p is None else f"u{p}", "T") for i, p in parents.items()]
    rows += [("s", 1000 + i, 1, f"u{i}", "Again", f"U{parents[i]}" if parents[i] is not None else None, "T") for i in repeated]
    return spark.createDataFrame(rows, SCHEMAS["org_people"])


SHAPES = {
    "chain": {i: i - 1 if i else None for i in range(21)},
    "cycle with tails": {0: 2, 1: 0, 2: 1, 3: 0, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: None, 10: 9, 11: 11, 12: 11},
    "no links": {i: None for i in range(4)},
    "random": (lambda r: {i: r.choice([None, *range(25)]) for i in range(25)})(random.Random(3)),
    "random tree": (lambda r: {i: r.randrange(i) if i else None for i in range(40)})(random.Random(4)),
}


@pytest.mark.parametrize("shape", SHAPES)
def test_branches_count_each_leader_once(spark, shape):
    parents, rng = SHAPES[shape], random.Random(shape)
    places = {leader: {rng.choice(list(parents)) for _ in range(1 + leader % 4)} for leader in range(12)}
    links = [(leader, f"u{at}") for leader, found in places.items() for at in found] + [(1, None), (99, "nobody")]
    leaders = [(WEEK + dt.timedelta(7 * week), leader, (leader + week) % 3 == 0)
               for leader in [*places, 50] for week in range(1 + leader % 2)]
    linked = spark.createDataFrame(links * 2, SCHEMAS["org_linked"])
    found, nowhere = branches.branch_compliance(
        chart(spark, parents), linked, spark.createDataFrame(leaders, "week_start date, sap_id long, compliant boolean"))
    want = {}
    for row in parents:
        below = branch_of(parents, row)
        for week in {w for w, _, _ in leaders}:
            held = [ok for w, who, ok in leaders if w == week and places.get(who, set()) & below]
            if held:
                want[row, week] = (len(held), sum(held))
    assert {(r.row_pos, r.week_start): (r.leaders, r.compliant) for r in found.collect()} == want
    assert {r.sap_id for r in nowhere.collect()} == {50}

    counts = spark.createDataFrame([(leader, leader + 1) for leader in places], "observer_employee_id long, n long")
    activity = branches.subtree_activity(chart(spark, parents), linked, counts).collect()
    assert {r.row_pos: (r.descendants, r.subtree_observations) for r in activity} == {
        row: (len(below := branch_of(parents, row)) - 1, sum(who + 1 for who, at in places.items() if at & below))
        for row in parents}


def test_rows_that_share_a_user_id_hold_the_leader_once_above(spark):
    org = chart(spark, {0: None, 1: 0, 2: 0}, repeated=[2])
    leaders = spark.createDataFrame([(WEEK, 7, True)], "week_start date, sap_id long, compliant boolean")
    found, _ = branches.branch_compliance(org, spark.createDataFrame([(7, "U2")], SCHEMAS["org_linked"]), leaders)
    assert {r.row_pos: r.leaders for r in found.collect()} == {0: 1, 2: 1, 1002: 1}


def test_running_totals_equal_one_pass(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 2, 3]), i, rng.randrange(5)) for i in range(200)]
    got = ranking.running_totals(spark.createDataFrame(rows, "a int, b int, n int").repartition(5), ["a", "b"], "n", "before")
    total, want = 0, {}
    for a, b, n in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        want[b] = total
        total += n
    assert {r.b: r.before for r in got.collect()} == want


def person(pos, user, name, boss, title="Lead"):
    return ("s", pos, 2, user, name, boss, title)


def test_link_suggestions(spark, tmp_path):
    def leader(sap, name, boss="Ann Top", title="Lead"):
        return (1, "f", name, sap, None, title, boss, "D", None, 1, 1, 1, "100%")
    roster = [leader(1, " jo DOE "), leader(2, "Max Twin"), leader(3, "Sam Same"), leader(4, "Sam Same"),
              leader(5, "Linked"), leader(6, "Nobody"), leader(7, None), leader(8, "Old Name"), leader(8, "New Name"),
              leader(9, "Null Link"), leader(10, "José")]
    people = [person(0, "top", "Ann Top", None), person(1, "jd", "Jo Doe", "TOP"), person(2, "m1", "Max Twin", "top"),
              person(3, "m2", "Max Twin", "top"), person(4, "ss", "Sam Same", "top"), person(5, "li", "Linked", "top"),
              person(6, "nn", "New Name", "top"), person(7, "NN", "Old Name", "top"), person(8, "no", "Nobody", None),
              person(9, "x", None, "top"), person(10, "nl", "Null Link", "top"), person(11, "jose", "Jose", "top")]
    folder = write_tables(spark, str(tmp_path), export_pulls=[pull(1, 7, "compliance", WEEK)], roster_export=roster,
                          org_people=people, org_linked=[(5, "other"), (9, None)])
    got = {r.sap_id: (r.candidates, r.user_id, r.contested) for r in org_jobs.suggest_org_links(spark, folder).collect()}
    assert got == {1: (1, "JD", False), 2: (2, None, False), 3: (1, "SS", True), 4: (1, "SS", True), 6: (0, None, False),
                   7: (0, None, False), 8: (1, "NN", False), 9: (1, "NL", False), 10: (0, None, False)}


def test_a_leader_who_leaves_and_returns_is_gone_once_and_new_twice(spark, tmp_path):
    pulls = [pull(10 * run, run, "compliance", WEEK) for run in (1, 2, 4)] + [pull(30, 3, "paired", WEEK)]
    pulls += [pull(10 * run + 1, run, "paired", WEEK) for run in (1, 2, 4)] + [pull(42, 4, "pandemic", WEEK)]
    pulls += [pull(50, 5, "compliance", WEEK)]
    roster = [roster_row(10, 1), roster_row(10, 2, "0%"), roster_row(20, 2, "100%"), roster_row(20, 2, "0%"),
              roster_row(40, 1, "0%"), roster_row(40, 2), roster_row(40, 3), roster_row(40, None)]
    obs = [obs_row(1, 11, 1), obs_row(1, 11, 1), obs_row(2, 21, 1), obs_row(3, 41, 3), obs_row(4, 42, 3), obs_row(5, 42, None)]
    folder = write_tables(spark, str(tmp_path), export_pulls=pulls, roster_export=roster, observations=obs)
    got = {r.run_id: tuple(r)[2:] for r in followup.week_restatements(spark, folder).collect()}
    assert got == {1: (None, 2, 1, 2, 0, None, None, None), 2: (1, 1, 1, 0, 0, 0, 1, 1), 4: (2, 3, 2, 1, 1, 2, 0, 0),
                   5: (4, 0, 0, 0, 0, 0, 3, 0)}


def test_sheet_check_tells_swapped_names_from_other_names(spark):
    rows = [("same", 1, "A", "A"), ("same", 2, None, None), ("swapped", 1, "A1", "A2"), ("swapped", 2, "A2", "A1"),
            ("other", 1, "B", "B"), ("other", 2, "B1", "B"), ("null", 1, None, ""), ("null", 2, "", "")]
    df = spark.createDataFrame(rows, "source_file string, row_pos long, name2 string, sheet_name2 string")
    got = {r.source_file: tuple(r)[1:] for r in names.sheet_check(df).collect()}
    assert got == {"same": (2, 0, None, True, True), "swapped": (2, 2, 1, True, False),
                   "other": (2, 1, 2, False, False), "null": (2, 1, 1, False, False)}


def test_branch_totals_move_no_pairs(spark):
    """A chain of 300 rows stays 300 rows in every step."""
    forest = branches.org_forest(chart(spark, {i: i - 1 if i else None for i in range(300)}))
    assert len(forest.steps) == 9 and all(s.count() < 300 for s in forest.steps)
    sizes = branches.branch_totals(forest, forest.nodes.select("node", F.lit(1).alias("n")), ["n"])
    assert sorted(r.n for r in sizes.collect()) == list(range(1, 301))
