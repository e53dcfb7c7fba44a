"""Leader dimension: one current row per leader, and its slowly changing history.

Source rows are cleaned roster rows of every week's current compliance
pulls, tagged with week_start and the pull's run_id. Rows merge in
ascending (week_start, run_id); within one (week, run) repeats of a leader
resolve to the smallest email, then name (nulls last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import first_by_order, left_join_keyed

ATTRIBUTES = ["name", "email", "title", "direct_supervisor", "director"]
VERSIONED = ["title", "direct_supervisor", "director"]
DIMENSION_COLUMNS = ["sap_id", *ATTRIBUTES, "first_week", "last_week", "weeks_seen"]


def _resolution_order(newest_first: bool):
    sign = -1 if newest_first else 1
    return [F.lit(sign) * F.datediff("week_start", F.lit("1970-01-01")),
            F.lit(sign) * F.col("run_id"),
            F.col("email").isNull(), F.col("email"), F.col("name").isNull(), F.col("name")]


def leader_weeks(rows: DataFrame) -> DataFrame:
    """One row per (sap_id, week_start): the row that wins within that week.

    Rows that tie in email and name resolve to the smallest title, supervisor and director.
    """
    order = [-F.col("run_id")]
    for c in ("email", "name", *VERSIONED):
        order += [F.col(c).isNull(), F.col(c)]
    return first_by_order(rows.filter(F.col("sap_id").isNotNull()), ["sap_id", "week_start"],
                          order, [*ATTRIBUTES, "run_id"])


def updates(rows: DataFrame) -> DataFrame:
    """Per leader: the newest attributes and the weeks seen in ``rows``.

    Output: sap_id, attributes, _last_week, _last_run, weeks (sorted distinct).
    """
    latest = first_by_order(rows.filter(F.col("sap_id").isNotNull()), ["sap_id"],
                            _resolution_order(newest_first=True),
                            [*ATTRIBUTES, "week_start", "run_id"])
    weeks = (rows.filter(F.col("sap_id").isNotNull()).select("sap_id", "week_start").distinct()
             .groupBy("sap_id").agg(F.array_sort(F.collect_list("week_start")).alias("weeks")))
    return (latest.withColumnRenamed("week_start", "_last_week")
            .withColumnRenamed("run_id", "_last_run").join(weeks, "sap_id"))


def merge_dimension(existing: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Merge roster rows into a stored dimension keyed by sap_id.

    The stored form keeps _last_week, _last_run and the sorted weeks seen,
    so merging the same week again changes nothing and weeks arriving in
    any order give the same result.
    """
    new = updates(rows)
    if existing is None:
        return new
    e = existing.select(F.col("sap_id"), *[F.col(a).alias(f"_e_{a}") for a in ATTRIBUTES],
                        F.col("_last_week").alias("_e_week"), F.col("_last_run").alias("_e_run"),
                        F.col("weeks").alias("_e_weeks"))
    j = e.join(new, "sap_id", "full")
    newer = (F.col("_e_week").isNull()
             | (F.col("_last_week").isNotNull()
                & ((F.col("_last_week") > F.col("_e_week"))
                   | ((F.col("_last_week") == F.col("_e_week"))
                      & (F.col("_last_run") >= F.col("_e_run"))))))
    weeks = F.array_sort(F.array_distinct(F.concat(F.coalesce("_e_weeks", F.array()),
                                                   F.coalesce("weeks", F.array()))))
    return j.select(
        "sap_id",
        *[F.when(newer, F.col(a)).otherwise(F.col(f"_e_{a}")).alias(a) for a in ATTRIBUTES],
        F.when(newer, F.col("_last_week")).otherwise(F.col("_e_week")).alias("_last_week"),
        F.when(newer, F.col("_last_run")).otherwise(F.col("_e_run")).alias("_last_run"),
        weeks.alias("weeks"))


def dimension_view(stored: DataFrame) -> DataFrame:
    """The published dimension columns of a stored dimension."""
    return stored.select("sap_id", *ATTRIBUTES,
                         F.array_min("weeks").alias("first_week"),
                         F.array_max("weeks").alias("last_week"),
                         F.size("weeks").cast("bigint").alias("weeks_seen"))


def attribute_history(rows: DataFrame) -> DataFrame:
    """Versions of (title, direct_supervisor, director) per leader over weeks.

    A version starts at a leader's first week and whenever the attributes
    differ from the previous present week (nulls equal). valid_to is the
    week before the next version starts; null for the current version.
    """
    weekly = leader_weeks(rows)
    w = Window.partitionBy("sap_id").orderBy("week_start")
    prev = F.struct(*[F.lag(c).over(w) for c in VERSIONED])
    cur = F.struct(*[F.col(c) for c in VERSIONED])
    flagged = weekly.withColumn("_change", F.when(F.lag("week_start").over(w).isNull(), True)
                                .otherwise(~cur.eqNullSafe(prev)))
    versioned = flagged.withColumn(
        "_v", F.sum(F.col("_change").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = (versioned.filter(F.col("_change"))
                .select("sap_id", "_v", *VERSIONED, F.col("week_start").alias("valid_from")))
    wv = Window.partitionBy("sap_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(wv)
    return versions.select("sap_id", *VERSIONED, "valid_from",
                           F.date_sub(nxt, 7).alias("valid_to"),
                           nxt.isNull().alias("is_current"))


def credited_observations(obs: DataFrame, rows: DataFrame) -> DataFrame:
    """Observations with their observer's title, supervisor and director in that week.

    They come from the observer's newest roster row that isn't later than the
    observation's week (roster_week); current_director is the newest of all. Rows are
    looked up once per observer and week, not per observation.
    """
    weekly = leader_weeks(rows)
    newest = weekly.groupBy("sap_id").agg(F.max_by("director", "week_start").alias("current_director"))
    asked = (obs.select(F.col("observer_employee_id").alias("sap_id"), "week_start").dropna().distinct()
             .join(newest.select("sap_id"), "sap_id", "left_semi"))
    known = F.when(F.col("_known"), F.struct(F.col("week_start").alias("roster_week"), *VERSIONED))
    so_far = Window.partitionBy("sap_id").orderBy("week_start")
    held = (weekly.withColumn("_known", F.lit(True)).join(asked, ["sap_id", "week_start"], "full")
            .withColumn("_held", F.last(known, ignorenulls=True).over(so_far))
            .join(newest, "sap_id")
            .select(F.struct("sap_id", "week_start").alias("_key"), "_held.*", "current_director"))
    found = ["roster_week", *VERSIONED, "current_director"]
    key = F.when(F.col("observer_employee_id").isNotNull(), F.struct(
        F.col("observer_employee_id").alias("sap_id"), "week_start"))
    return left_join_keyed(obs, held, key, F.col("_key"), found).select(
        "obs_id", "feed", "week_start", "site_code", "observer_employee_id", *found)


class DimensionStore:
    """A dimension table kept as immutable versions under one folder.

    Each merge writes ``v=<n+1>`` from the current version and the new rows;
    readers take the highest complete version, so a merge that stops midway
    leaves the previous version current.
    """

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        from pyspark.sql.utils import AnalysisException
        try:
            done = self.spark.read.parquet(f"{self.root}/_versions")
        except AnalysisException:
            return []
        return sorted(int(r.v) for r in done.collect())

    def current(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.root}/v={versions[-1]}")

    def merge(self, rows: DataFrame) -> int:
        versions = self._versions()
        nxt = (versions[-1] + 1) if versions else 1
        merged = merge_dimension(self.current(), rows)
        merged.write.mode("overwrite").parquet(f"{self.root}/v={nxt}")
        (self.spark.createDataFrame([(nxt,)], "v int")
         .write.mode("append").parquet(f"{self.root}/_versions"))
        return nxt
