"""Totals over whole branches of the org chart, without a row per person and ancestor.

A chain of n people has n*n/2 pairs of person and ancestor, so branches are
never listed. Each cycle is shrunk to one node first. ``steps`` then holds the
ancestors 1, 2, 4, ... steps up, and a total over all branches takes one join
and one sum for each of them.

To count people once who stand at several places of a branch, every place counts
one, and the place where two neighbouring ones meet takes one off. Neighbours are
taken in the order of a walk through the tree, which ``walked`` numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written
from .joins import first_by_order, left_join_keyed
from .ranking import running_totals
from .sequence import DEFAULT_BUCKET_ROWS, with_neighbours


@dataclass
class OrgForest:
    """The org chart as trees.

    rows: source_file, row_pos, user_id and the row's node; members of a cycle share one.
    nodes: node, up (the parent, null at a top) and members (rows at the node).
    steps: tables (node, up) of the ancestors 1, 2, 4, ... steps up.
    """

    rows: DataFrame
    nodes: DataFrame
    steps: list[DataFrame]


def _further(steps: DataFrame) -> DataFrame:
    """(node, up) with twice as many steps; nodes without such an ancestor are left out."""
    return steps.join(steps.select(F.col("node").alias("up"), F.col("up").alias("_next")), "up") \
        .select("node", F.col("_next").alias("up"))


def _doubled(edges: DataFrame) -> tuple[list[DataFrame], bool]:
    """Tables of the ancestors 1, 2, 4, ... steps up, and whether some chains never end.

    The depths of ending chains have no gap. So when doubling the steps ends no
    chain, all chains that are left run into a cycle.
    """
    steps, further, left = [], edges, edges.count()
    while left:
        steps.append(further)
        further = written(_further(further), "org_steps")
        before, left = left, further.count()
        if left == before:
            return [*steps, further], True
    return steps, False


def _cycles(edges: DataFrame, far: DataFrame) -> DataFrame:
    """(node, home) of every node on a cycle; home is the smallest node of its cycle.

    ``far`` are the steps of chains that never end. Where they lead to shrinks with
    each doubling, until only the nodes on cycles are left.
    """
    on_cycle = written(far.select(F.col("up").alias("node")).distinct(), "org_cycle")
    size, before = on_cycle.count(), -1
    while size != before:
        far = written(_further(far), "org_steps")
        on_cycle = written(far.select(F.col("up").alias("node")).distinct(), "org_cycle")
        size, before = on_cycle.count(), size
    homes = written(edges.join(on_cycle, "node").withColumn("home", F.col("node")), "org_cycle_homes")
    moved = True
    while moved:
        ahead = homes.select(F.col("node").alias("up"), F.col("up").alias("_next"), F.col("home").alias("_home"))
        homes = written(homes.join(ahead, "up").select(
            "node", F.col("_next").alias("up"), F.least("home", "_home").alias("home"),
            (F.col("_home") < F.col("home")).alias("_moved")), "org_cycle_homes")
        moved = not homes.filter("_moved").isEmpty()
        homes = homes.drop("_moved")
    return homes.select("node", "home")


def org_forest(org: DataFrame) -> OrgForest:
    """Read the org chart as trees.

    A row's parent is the row whose user_id equals its supervisor_user_id ignoring
    case, the one with the smallest row_pos if several do.
    """
    rows = written(org.select("source_file", "row_pos", "user_id", "supervisor_user_id")
                   .withColumn("node", F.monotonically_increasing_id()), "org_rows")
    people = rows.filter("user_id is not null").withColumn("_key", F.lower("user_id"))
    first = first_by_order(people, ["_key"], [F.col("row_pos"), F.col("source_file")], ["node"])
    placed = written(left_join_keyed(rows, first.withColumnRenamed("node", "up"), F.lower("supervisor_user_id"),
                                     F.col("_key"), ["up"], "_sup").drop("supervisor_user_id"), "org_rows")
    edges = placed.filter("up is not null").select("node", "up")
    steps, endless = _doubled(edges)
    if not endless:
        return OrgForest(placed.drop("up"), placed.select("node", "up", F.lit(1).alias("members")), steps)
    homes = _cycles(edges, steps[-1])
    parents = homes.select(F.col("node").alias("up"), F.col("home").alias("_home"))
    outside = edges.join(homes, "node", "left_anti").join(parents, "up", "left") \
        .select("node", F.coalesce("_home", "up").alias("up"))
    outside = written(outside, "org_edges")
    rows = written(placed.drop("up").join(homes, "node", "left")
                   .withColumn("node", F.coalesce("home", "node")).drop("home"), "org_rows")
    nodes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("members")).join(outside, "node", "left")
    return OrgForest(rows, nodes, _doubled(outside)[0])


def branch_totals(forest: OrgForest, values: DataFrame, sums: list[str], by: list[str] = []) -> DataFrame:
    """Sums of ``values`` (node, *by, *sums) over each node and all nodes below it.

    After i tables of steps each node has the sum of what lies less than 2**i steps
    below; the next table brings the sums of the nodes that lie 2**i steps below.
    """
    summed = [F.sum(c).alias(c) for c in sums]
    total = values.groupBy("node", *by).agg(*summed)
    for steps in forest.steps:
        places = F.explode(F.array_compact(F.array("node", "up")))
        total = total.join(steps, "node", "left").select(places.alias("node"), *by, *sums) \
            .groupBy("node", *by).agg(*summed)
    return total


def walked(forest: OrgForest) -> DataFrame:
    """(node, first, last): a walk's numbers, in which the branch of a node is the range first..last."""
    sizes = branch_totals(forest, forest.nodes.select("node", F.lit(1).alias("size")), ["size"])
    ordered = running_totals(forest.nodes.join(sizes, "node").select("node", "up", "size"),
                             ["up", "node"], "size", "_before")
    siblings = ordered.groupBy("up").agg(F.min("_before").alias("_first"))
    within = F.when(F.col("up").isNull(), F.col("_before")).otherwise(F.col("_before") - F.col("_first") + 1)
    numbers = written(ordered.join(siblings, "up", "left").select("node", within.alias("first"), "size"), "org_walk")
    for steps in forest.steps:
        above = numbers.select(F.col("node").alias("up"), F.col("first").alias("_above"))
        numbers = written(numbers.join(steps.join(above, "up"), "node", "left").select(
            "node", (F.col("first") + F.coalesce("_above", F.lit(0))).alias("first"), "size"), "org_walk")
    return numbers.select("node", "first", (F.col("first") + F.col("size") - 1).alias("last"))


def _meetings(forest: OrgForest, pairs: DataFrame, walk: DataFrame) -> DataFrame:
    """For each pair (node, first of a later node as ``_to``) the lowest node that has both in its branch.

    The node climbs by the longest steps first, as long as the other one stays outside.
    """
    above = walk.select(F.col("node").alias("up"), F.col("last").alias("_last"))
    held = walk.select("node", "last")
    climbed = pairs
    for steps in reversed(forest.steps):
        climbed = climbed.join(steps.join(above, "up"), "node", "left").select(
            F.when(F.col("_last") < F.col("_to"), F.col("up")).otherwise(F.col("node")).alias("node"),
            *[c for c in pairs.columns if c != "node"])
    inside = climbed.join(held, "node").join(forest.steps[0], "node", "left") if forest.steps else \
        climbed.join(held, "node").withColumn("up", F.lit(None).cast("long"))
    met = F.when(F.col("last") >= F.col("_to"), F.col("node")).otherwise(F.col("up"))
    return inside.withColumn("node", met).filter("node is not null")


def marked_places(forest: OrgForest, places: DataFrame, key: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """(key, node, mark) whose marks add up to one in every branch that holds any place of the key.

    ``places`` are the distinct (key, node) where someone stands.
    """
    single = places.withColumn("mark", F.lit(1))
    several = written(places.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(key), "org_several")
    if several.isEmpty():
        return single
    walk = walked(forest)
    stops = places.join(several, key, "left_semi").join(walk, "node")
    pairs = with_neighbours(stops, [key], "first", F.col("first"), bucket_rows).filter("_next is not null") \
        .select("node", key, F.col("_next").alias("_to"))
    shared = _meetings(forest, pairs, walk).select(key, "node", F.lit(-1).alias("mark"))
    return single.unionByName(shared)


def places_of(forest: OrgForest, org_linked: DataFrame) -> DataFrame:
    """The distinct (sap_id, node) at which people stand, by their linked user ids ignoring case."""
    links = org_linked.filter("user_id is not null").select(F.col("sapid").alias("sap_id"), F.lower("user_id").alias("_user"))
    rows = forest.rows.filter("user_id is not null").select("node", F.lower("user_id").alias("_user"))
    return written(links.join(rows, "_user").select("sap_id", "node").distinct(), "org_places")


def subtree_activity(org: DataFrame, org_linked: DataFrame, observer_counts: DataFrame) -> DataFrame:
    """Descendants and observations made within each row's subtree.

    ``observer_counts`` holds (observer_employee_id, n) observation counts.
    An observation counts once per branch however many links match.
    """
    forest = org_forest(org)
    below = branch_totals(forest, forest.nodes.select("node", "members"), ["members"])
    marks = marked_places(forest, places_of(forest, org_linked), "sap_id")
    counted = marks.join(observer_counts.withColumnRenamed("observer_employee_id", "sap_id"), "sap_id") \
        .select("node", (F.col("mark") * F.col("n")).alias("n"))
    totals = below.join(branch_totals(forest, counted, ["n"]), "node", "left")
    return forest.rows.join(totals, "node").select(
        "source_file", "row_pos", "user_id", (F.col("members") - 1).alias("descendants"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("subtree_observations"))


def branch_compliance(org: DataFrame, org_linked: DataFrame, leaders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compliant leaders in the branch of every org row, by week, and the leaders who stand nowhere.

    ``leaders`` holds one row (week_start, sap_id, compliant) per leader and week.
    Each leader counts once in a branch, however many of its rows are theirs.
    Members of a cycle share one branch. Rows without leaders below are left out.
    """
    forest = org_forest(org)
    places = places_of(forest, org_linked)
    counted = marked_places(forest, places, "sap_id").join(leaders, "sap_id").select(
        "node", "week_start", F.col("mark").alias("leaders"),
        F.when(F.col("compliant"), F.col("mark")).otherwise(0).alias("compliant"))
    totals = branch_totals(forest, counted, ["leaders", "compliant"], ["week_start"])
    found = forest.rows.join(totals, "node").select(
        "source_file", "row_pos", "week_start", "user_id", "leaders", "compliant",
        (F.col("compliant") / F.col("leaders")).alias("rate"))
    return found, leaders.join(places.select("sap_id").distinct(), "sap_id", "left_anti")
