"""Supervisor hierarchy of the org chart: lookups, flattening and depth.

A row's parent is the row whose user_id equals its supervisor_user_id
ignoring case (lower-casing both), the one with the smallest row_pos when
several match. Rows are identified by (source_file, row_pos).

Bounded walks (at most nine levels) are a fixed number of joins. The unbounded
walk of the depth check doubles its steps each round. Totals over whole
branches are in ``branches``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written
from .joins import first_by_order, left_join_keyed

MAX_LEVEL = 9


def _node(df: DataFrame) -> DataFrame:
    return df.withColumn("_id", F.struct("source_file", "row_pos"))


def canonical_rows(org: DataFrame) -> DataFrame:
    """Per lower-cased user id, the row that lookups resolve to: (_key, _pid)."""
    keyed = org.withColumn("_key", F.lower("user_id")).filter(F.col("_key").isNotNull())
    first = first_by_order(keyed, ["_key"], [F.col("row_pos"), F.col("source_file")],
                           ["source_file", "row_pos"])
    return first.select("_key", F.struct("source_file", "row_pos").alias("_pid"))


def parent_edges(org: DataFrame) -> DataFrame:
    """Org rows with _id and _pid (the parent's id, null when there is none)."""
    return left_join_keyed(_node(org), canonical_rows(org), F.lower("supervisor_user_id"),
                           F.col("_key"), ["_pid"], "_sup")


def ancestor_names(org_with_name2: DataFrame, depth: int) -> DataFrame:
    """All columns plus _a1.._a<depth>: name2 of the ancestors 1..depth steps up.

    Also _e1.._e<depth>: whether that ancestor exists (its name2 may be null).
    The walk runs on a narrow (id, parent, name) table and joins back once.
    """
    edges = written(parent_edges(org_with_name2).select("_id", "_pid", "name2"), "org_parents")
    lookup = edges.select(F.col("_id").alias("_lid"), F.col("name2").alias("_lname"),
                          F.col("_pid").alias("_lpid"))
    chain = edges.select("_id", F.col("_pid").alias("_cur"))
    done: list[str] = []
    for j in range(1, depth + 1):
        chain = left_join_keyed(chain, lookup, F.col("_cur"), F.col("_lid"),
                                ["_lname", "_lpid"], f"_s{j}")
        chain = chain.select("_id", *done, F.col("_cur").isNotNull().alias(f"_e{j}"),
                             F.col("_lname").alias(f"_a{j}"), F.col("_lpid").alias("_cur"))
        done += [f"_e{j}", f"_a{j}"]
    return _node(org_with_name2).join(chain.drop("_cur"), "_id", "left")


def flatten_hierarchy(org_with_name2: DataFrame, max_level: int = MAX_LEVEL) -> DataFrame:
    """Level1Supv..Level9Supv from each row's stored level.

    For stored level L (clamped to 0..9) column k is '' when k > L and the
    name2 of the ancestor L - k + 1 steps up otherwise; null when that
    ancestor does not exist.
    """
    anc = ancestor_names(org_with_name2, max_level)
    level = F.least(F.greatest(F.col("level"), F.lit(0)), F.lit(max_level))
    names = F.array(*[F.col(f"_a{j}") for j in range(1, max_level + 1)])
    exists = F.array(*[F.col(f"_e{j}") for j in range(1, max_level + 1)])
    cols = []
    for k in range(1, max_level + 1):
        steps = level - k + 1
        value = F.when(F.try_element_at(exists, steps), F.try_element_at(names, steps))
        cols.append(F.when(F.lit(k) > level, F.lit("")).otherwise(value).alias(f"level{k}_supv"))
    return anc.select("source_file", "row_pos", "user_id", "level", *cols)


def supervisor_names(org_with_name2: DataFrame) -> DataFrame:
    """Each row's direct supervisor's name2 and that supervisor's own supervisor's."""
    anc = ancestor_names(org_with_name2, 2)
    return anc.select("source_file", "row_pos", "user_id",
                      F.col("_a1").alias("supervisor_name2"),
                      F.col("_a2").alias("grand_supervisor_name2"))


def chain_ends(org: DataFrame) -> DataFrame:
    """Per row: _top (the chain's last row) and _depth (steps to it); both null in or below a cycle.

    Each round joins every open row with the row it has reached and so doubles
    its step. A row is closed as soon as it reaches a top, so the many rows below
    one top never meet there. Only chains that run into a cycle stay open.
    """
    nodes = parent_edges(org).select("_id", "_pid")
    parents = nodes.select(F.col("_id").alias("_to"), F.col("_pid").isNull().alias("_closed"))
    reached = written(
        nodes.filter("_pid is not null").select("_id", F.col("_pid").alias("_to"), F.lit(1).alias("_depth"))
        .join(parents, "_to"), "org_reached")
    still_open = reached.filter("not _closed").count()
    while still_open:
        further = reached.select(F.col("_id").alias("_to"), F.col("_to").alias("_next"),
                                 F.col("_depth").alias("_more"), F.col("_closed").alias("_ends"))
        stepped = reached.filter("not _closed").join(further, "_to").select(
            F.col("_next").alias("_to"), "_id", (F.col("_depth") + F.col("_more")).alias("_depth"),
            F.col("_ends").alias("_closed"))
        reached = written(reached.filter("_closed").unionByName(stepped), "org_reached")
        before, still_open = still_open, reached.filter("not _closed").count()
        if still_open == before:
            break
    tops = nodes.filter("_pid is null").select("_id", F.col("_id").alias("_top"), F.lit(0).alias("_depth"))
    return tops.unionByName(reached.filter("_closed").select("_id", F.col("_to").alias("_top"), "_depth"))


def depth_check(spark: SparkSession, org: DataFrame) -> DataFrame:
    """Stored level against the true depth of the chain; broken links and cycles."""
    tops = _node(org).select(F.col("_id").alias("_top"),
                             F.col("supervisor_user_id").isNotNull().alias("_top_has_sup"))
    info = chain_ends(org).join(tops, "_top")
    status = (F.when(F.col("_top").isNull(), "cycle")
              .when(F.col("_top_has_sup"), "broken")
              .otherwise("ok"))
    rows = _node(org).join(info, "_id", "left")
    return rows.select(
        "source_file", "row_pos", "user_id", "level",
        F.col("_depth").cast("int").alias("true_depth"), status.alias("status"),
        F.coalesce(F.col("level") == F.col("_depth"), F.lit(False)).alias("level_matches"))


def org_name_lookup(org: DataFrame, lookup: DataFrame) -> DataFrame:
    """Organisation name per org row from the lookup sheet; '' when missing or blank."""
    keyed = lookup.withColumn("_key", F.lower("user_id")).filter(F.col("_key").isNotNull())
    first = first_by_order(keyed, ["_key"], [F.col("row_pos")], ["org_name"])
    out = left_join_keyed(org, first, F.lower("user_id"), F.col("_key"), ["org_name"], "_org")
    name = F.when(F.col("org_name").isNull() | (F.col("org_name") == ""), F.lit("")).otherwise(
        F.col("org_name"))
    return out.select("source_file", "row_pos", "user_id", name.alias("organization_name"))


def org_lookup_conflicts(lookup: DataFrame) -> DataFrame:
    """User ids listed more than once (ignoring case), with distinct organisation names."""
    keyed = lookup.withColumn("user_key", F.lower("user_id")).filter(
        F.col("user_key").isNotNull())
    blank = F.coalesce(F.col("org_name"), F.lit(""))
    per_name = keyed.groupBy("user_key", blank.alias("_name")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct("row_pos", "org_name"), F.col("row_pos")).alias("_first"))
    return (per_name.groupBy("user_key")
            .agg(F.sum("_n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("names"),
                 F.min("_first").alias("_first"))
            .filter(F.col("rows") >= 2)
            .select("user_key", "rows", "names", F.col("_first.org_name").alias("first_org_name")))


def span_of_control(org: DataFrame) -> DataFrame:
    """Direct reports per upper-cased supervisor id and whether the id resolves."""
    reports = (org.filter(F.col("supervisor_user_id").isNotNull())
               .groupBy(F.upper("supervisor_user_id").alias("supervisor_key"))
               .agg(F.count(F.lit(1)).alias("direct_reports")))
    people = (org.filter(F.col("user_id").isNotNull())
              .select(F.upper("user_id").alias("supervisor_key")).distinct()
              .withColumn("resolved", F.lit(True)))
    return (reports.join(people, "supervisor_key", "left")
            .withColumn("resolved", F.coalesce("resolved", F.lit(False))))
