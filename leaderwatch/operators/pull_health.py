"""Health of the landed exports: volumes, path consistency, gaps, unmatched observers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import row_digest
from ..sources.manifest import FEEDS, export_manifest_scan
from ..sources.tables import SCHEMAS

ROSTER_ALL = [f.name for f in SCHEMAS["roster_export"].fields]
OBS_ALL = [f.name for f in SCHEMAS["observations"].fields]


def _volume(rows: DataFrame, columns, key: str) -> DataFrame:
    """Per pull_id: raw rows, distinct whole rows and rows with a null key.

    Rows are compared by their digests, so that whole rows needn't be moved.
    """
    distinct = (rows.groupBy("pull_id", F.col(key).isNull().alias("_null"), row_digest(rows.select(*columns)).alias("_row"))
                .agg(F.count(F.lit(1)).alias("_n")))
    return (distinct.groupBy("pull_id")
            .agg(F.sum("_n").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.sum(F.when(F.col("_null"), F.col("_n")).otherwise(0)).alias("null_key_rows")))


def pull_row_counts(pulls: DataFrame, roster: DataFrame, obs: DataFrame) -> DataFrame:
    """Raw, distinct and null-key row counts of every pull's landed rows."""
    rv = _volume(roster, ROSTER_ALL, "sap_id").withColumn("_feed_kind", F.lit("compliance"))
    ov = _volume(obs, OBS_ALL, "observer_employee_id").withColumn("_feed_kind", F.lit("obs"))
    vols = rv.unionByName(ov)
    kind = F.when(F.col("feed") == "compliance", "compliance").otherwise("obs")
    out = pulls.withColumn("_feed_kind", kind).join(vols, ["pull_id", "_feed_kind"], "left")
    return out.select("pull_id", "scope", "feed", "week_start", "run_id",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("raw_rows", "distinct_rows", "null_key_rows")])


def source_file_consistency(pulls: DataFrame, roster: DataFrame, obs: DataFrame) -> DataFrame:
    """Landed (pull_id, source_file) pairs whose path or envelope disagrees with the pull.

    Paths look like landing/SCOPE/FEED/START_END/PULL.csv. problem is the
    first of unknown_pull, scope, feed, week, pull_id, url that applies.
    """
    files = (roster.select("pull_id", "source_file")
             .unionByName(obs.select("pull_id", "source_file")).distinct())
    manifest = export_manifest_scan(pulls).select("pull_id", "url", "status")
    info = pulls.select("pull_id", "scope", "feed", "week_start", "week_end").join(
        manifest, "pull_id")
    parts = F.split("source_file", "/")
    span = F.split(F.try_element_at(parts, F.lit(4)), "_")
    leaf = F.try_element_at(parts, F.lit(5))
    j = files.join(info.withColumn("_known", F.lit(True)), "pull_id", "left")

    def differs(a, b):
        return ~F.coalesce(a.eqNullSafe(b), F.lit(False))

    url_ok = ((F.col("status") == "ok") & F.col("source_file").isNotNull()
              & F.col("url").endswith(F.col("source_file")))
    problem = (F.when(F.col("_known").isNull(), "unknown_pull")
               .when(differs(F.try_element_at(parts, F.lit(2)), F.col("scope")), "scope")
               .when(differs(F.try_element_at(parts, F.lit(3)), F.col("feed")), "feed")
               .when(differs(F.try_element_at(span, F.lit(1)), F.date_format("week_start", "yyyy-MM-dd"))
                     | differs(F.try_element_at(span, F.lit(2)), F.date_format("week_end", "yyyy-MM-dd")),
                     "week")
               .when(differs(F.regexp_replace(leaf, r"\.csv$", ""),
                             F.col("pull_id").cast("string")), "pull_id")
               .when(~F.coalesce(url_ok, F.lit(False)), "url"))
    return (j.withColumn("problem", problem).filter(F.col("problem").isNotNull())
            .select("pull_id", "source_file", "problem"))


def pull_completeness(pulls: DataFrame, roster: DataFrame, obs: DataFrame) -> DataFrame:
    """Expected (run, scope, feed, week) exports that are missing, unusable or empty.

    Every scope seen in the manifest is expected in every run, for all feeds
    and the three weeks ending at the run's newest week.
    """
    runs = (pulls.filter("run_id is not null").groupBy("run_id").agg(F.max("week_start").alias("_newest"))
            .filter("_newest is not null"))
    # All scopes as one list: there are as many as business units.
    scopes = pulls.agg(F.collect_set(F.struct("scope")).alias("s")).first().s
    expected = (runs.withColumn("scope", F.explode(F.array(*[F.lit(s.scope).cast("string") for s in scopes])))
                .withColumn("feed", F.explode(F.array(*[F.lit(f) for f in FEEDS])))
                .withColumn("_back", F.explode(F.array(*[F.lit(7 * k) for k in range(3)])))
                .select("run_id", "scope", "feed", F.date_sub("_newest", F.col("_back")).alias("week_start")))
    landed = (roster.select("pull_id").unionByName(obs.select("pull_id"))
              .groupBy("pull_id").agg(F.count(F.lit(1)).alias("_rows")))
    status = export_manifest_scan(pulls).select("pull_id", "status")
    cells = (pulls.select("pull_id", "run_id", "scope", "feed", "week_start")
             .join(status, "pull_id", "left").join(landed, "pull_id", "left")
             .groupBy("run_id", "scope", "feed", "week_start")
             .agg(F.max(F.col("status") == "ok").alias("_ok"),
                  F.max(F.coalesce("_rows", F.lit(0)) > 0).alias("_rows"),
                  F.lit(True).alias("_present")))
    keys = ["run_id", "scope", "feed", "week_start"]
    j = expected.join(cells, [expected[k].eqNullSafe(cells[k]) for k in keys], "left").select(
        *[expected[k] for k in keys], "_present", "_ok", "_rows")
    problem = (F.when(F.col("_present").isNull(), "missing")
               .when(~F.coalesce("_ok", F.lit(False)), "bad_envelope")
               .when(~F.coalesce("_rows", F.lit(False)), "empty"))
    return j.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        *keys, "problem")


def unmatched_observers(obs: DataFrame, current: DataFrame, roster: DataFrame) -> DataFrame:
    """Observation rows of current pulls whose observer is null or on no roster that week."""
    cur = current.select("pull_id", "feed", "week_start")
    comp = cur.filter(F.col("feed") == "compliance").select("pull_id", "week_start")
    leaders = (roster.select("pull_id", "sap_id").filter(F.col("sap_id").isNotNull())
               .join(comp, "pull_id")
               .select("week_start", F.col("sap_id").alias("observer_employee_id")).distinct())
    # Counted before the join, so an observer with very many rows is one row in it.
    counts = (obs.select("pull_id", "observer_employee_id")
              .join(cur.filter(F.col("feed") != "compliance"), "pull_id")
              .groupBy("week_start", "feed", "observer_employee_id")
              .agg(F.count(F.lit(1)).alias("obs_rows")))
    return (counts.join(leaders, ["week_start", "observer_employee_id"], "left_anti")
            .select("week_start", "feed", "observer_employee_id", "obs_rows"))
