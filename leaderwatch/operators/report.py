"""The weekly compliance report.

For each week, each cleaned roster row is left-joined to the org link
(sap_id = sapid) and on to the target sheet (user ids equal after ASCII
upper-casing). Rows are grouped by the 11 roster columns and the four target
attributes; m is a group's size. With p and v the leader's paired and
pandemic observation rows in that week's pulls, each group gives one row
with paired = m * p and pandemic = v.

The observation counts are aggregated per (week, observer) before they meet
the roster, so a busy observer's rows are combined map-side and never
multiplied by the dimension joins; the result equals join-then-group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import ascii_upper
from ..sources.tables import REPORT_COLUMNS, ROSTER_COLUMNS, TARGET_ATTRIBUTES
from .joins import left_join_keyed

GROUP_COLUMNS = ["week_start"] + ROSTER_COLUMNS + TARGET_ATTRIBUTES


def attach_targets(roster: DataFrame, org: DataFrame, target: DataFrame) -> DataFrame:
    """Roster rows joined to org links and target rows; duplicates multiply rows.

    Adds org_user_id, target_user_id and the four target attributes.
    """
    with_org = left_join_keyed(roster, org.withColumnRenamed("user_id", "org_user_id"),
                               F.col("sap_id"), F.col("sapid"), ["org_user_id"], "_org")
    tgt = target.withColumnRenamed("user_id", "target_user_id")
    return left_join_keyed(with_org, tgt, ascii_upper("org_user_id"),
                           ascii_upper("target_user_id"),
                           ["target_user_id", *TARGET_ATTRIBUTES], "_tgt")


def observation_counts(obs: DataFrame, feed_pulls: DataFrame) -> DataFrame:
    """Observation rows per (week_start, observer) split into paired and pandemic.

    ``feed_pulls`` holds pull_id, feed and week_start of the pulls to count.
    Repeated rows count each time; rows without an observer are left out.
    """
    pulls = feed_pulls.filter(F.col("feed").isin("paired", "pandemic")).select(
        "pull_id", "feed", "week_start")
    return (obs.select("pull_id", "observer_employee_id")
            .filter(F.col("observer_employee_id").isNotNull())
            .join(pulls, "pull_id")
            .groupBy("week_start", "observer_employee_id")
            .agg(F.count_if(F.col("feed") == "paired").alias("p"),
                 F.count_if(F.col("feed") == "pandemic").alias("v")))


def report_groups(enriched: DataFrame) -> DataFrame:
    """The report's groups with their multiplicity m (nulls group together)."""
    return enriched.groupBy(*GROUP_COLUMNS).agg(F.count(F.lit(1)).alias("m"))


def build_report(roster: DataFrame, obs: DataFrame, feed_pulls: DataFrame, org: DataFrame,
                 target: DataFrame, fanout: str = "multiply") -> DataFrame:
    """The 18-column report (17 warehouse columns plus week_start).

    ``roster`` is cleaned roster rows with week_start; ``feed_pulls`` the
    observation pulls whose rows count for each week. ``fanout='once'``
    takes each leader's paired count once instead of m times.
    """
    if fanout not in ("multiply", "once"):
        raise ValueError("fanout must be 'multiply' or 'once'")
    groups = report_groups(attach_targets(roster, org, target))
    counts = observation_counts(obs, feed_pulls).withColumnRenamed(
        "observer_employee_id", "sap_id")
    joined = groups.join(counts, ["week_start", "sap_id"], "left")
    m = F.col("m") if fanout == "multiply" else F.lit(1)
    return (joined
            .withColumn("paired", (m * F.coalesce(F.col("p"), F.lit(0))).cast("bigint"))
            .withColumn("pandemic", F.coalesce(F.col("v"), F.lit(0)).cast("bigint"))
            .select(*REPORT_COLUMNS))


def fanout_groups(roster: DataFrame, org: DataFrame, target: DataFrame) -> DataFrame:
    """Report groups inflated (m > 1) or split (a leader in several groups of a week)."""
    groups = report_groups(attach_targets(roster, org, target))
    per_leader = groups.groupBy("week_start", "sap_id").agg(
        F.count(F.lit(1)).alias("groups_for_leader"))
    return (groups.join(per_leader, ["week_start", "sap_id"])
            .filter((F.col("m") > 1) | (F.col("groups_for_leader") > 1))
            .select("week_start", "sap_id", "m", "groups_for_leader"))


def leader_target_attributes(roster: DataFrame, org: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct leaders with their org links and target attributes, repeats kept."""
    leaders = roster.select("sap_id").filter(F.col("sap_id").isNotNull()).distinct()
    return attach_targets(leaders, org, target).select(
        "sap_id", "org_user_id", "target_user_id", *TARGET_ATTRIBUTES)


def leaders_missing_dimensions(roster: DataFrame, org: DataFrame, target: DataFrame) -> DataFrame:
    """Leader-weeks with no org link, no target row, or more than one of either."""
    leaders = roster.select("week_start", "sap_id").filter(F.col("sap_id").isNotNull()).distinct()
    links = org.filter(F.col("sapid").isNotNull())
    link_counts = links.groupBy("sapid").agg(F.count(F.lit(1)).alias("org_links"))
    tkeys = (target.filter(F.col("user_id").isNotNull())
             .groupBy(ascii_upper("user_id").alias("_k")).agg(F.count(F.lit(1)).alias("_n")))
    target_counts = (links.filter(F.col("user_id").isNotNull())
                     .join(tkeys, ascii_upper("user_id") == F.col("_k"))
                     .groupBy("sapid").agg(F.sum("_n").alias("target_rows")))
    per_leader = (link_counts.join(target_counts, "sapid", "full")
                  .withColumnRenamed("sapid", "sap_id"))
    return (leaders.join(per_leader, "sap_id", "left")
            .select("week_start", "sap_id",
                    F.coalesce("org_links", F.lit(0)).cast("bigint").alias("org_links"),
                    F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"))
            .filter((F.col("org_links") != 1) | (F.col("target_rows") != 1)))


def target_conflicts(target: DataFrame) -> DataFrame:
    """Users listed more than once (ASCII case folded) and whether attributes disagree."""
    keyed = target.filter(F.col("user_id").isNotNull()).withColumn(
        "user_key", ascii_upper("user_id"))
    variants = keyed.groupBy("user_key", *TARGET_ATTRIBUTES).agg(F.count(F.lit(1)).alias("_n"))
    return (variants.groupBy("user_key")
            .agg(F.sum("_n").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("variants"))
            .filter(F.col("rows") >= 2)
            .withColumn("conflicting", F.col("variants") > 1))


def requirement_follow_up(report: DataFrame) -> DataFrame:
    """Per week, target requirement and value: its leaders, and those who were compliant or made observations.

    Values are compared without outer white space and in upper case; blank ones count as null.
    """
    def value(column: str):
        text = F.upper(F.regexp_replace(column, r"^\s+|\s+$", ""))
        return F.struct(F.lit(column).alias("requirement"), F.when(text != "", text).alias("value"))

    did = {"compliant": F.col("leader_compliance") == 1, "paired_leaders": F.col("paired") > 0,
           "pandemic_leaders": F.col("pandemic") > 0}
    rows = report.select("week_start", "sap_id", *[c.alias(n) for n, c in did.items()],
                         F.explode(F.array(*[value(c) for c in TARGET_ATTRIBUTES])).alias("_"))
    leaders = rows.groupBy("week_start", "_.requirement", "_.value", "sap_id").agg(*[F.max(n).alias(n) for n in did])
    return leaders.groupBy("week_start", "requirement", "value").agg(
        F.count("sap_id").alias("leaders"), *[F.count_if(n).alias(n) for n in did])
