"""Jobs that point coaches to people and habits worth a closer look."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cleaning, dimension, planning, report, restatements, sittings
from ..session import work_path
from ..sources.tables import TARGET_ATTRIBUTES, Tables
from . import activity, checks, reporting
from .activity import CURATED_SQL, current_observations


def noncompliance_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each leader's stretches of consecutive non-compliant weeks.

    A compliant week ends a stretch, and so does a week without the leader.
    """
    tables = Tables(spark, folder)
    current = reporting.latest_selection(tables).filter(F.col("feed") == "compliance")
    weeks = (cleaning.normalize_roster(tables.roster_export, current).groupBy("sap_id", "week_start")
             .agg(F.max("leader_compliance").alias("_compliant")))
    newest = weeks.agg(F.max("week_start")).first()[0]
    # Weeks of one stretch are equally far from their rank.
    rank = F.row_number().over(Window.partitionBy("sap_id").orderBy("week_start"))
    return (weeks.filter("_compliant = 0").withColumn("_stretch", F.date_sub("week_start", 7 * rank))
            .groupBy("sap_id", "_stretch")
            .agg(F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"),
                 F.count(F.lit(1)).alias("weeks"))
            .select("sap_id", "first_week", "last_week", "weeks", (F.col("last_week") == F.lit(newest)).alias("ongoing")))


def week_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each week's leaders, compliance and observations changed from run to run."""
    tables = Tables(spark, folder)
    pulls = tables.export_pulls.select("pull_id", "run_id", "feed", "week_start")
    roster = cleaning.normalize_roster(tables.roster_export, pulls.filter("feed = 'compliance'"), keep=["run_id"])
    return restatements.week_restatements(roster, tables.observations, pulls)


def worker_observation_gaps(spark: SparkSession, folder: str, curated: str | None = None) -> DataFrame:
    """When each worker was last observed, and the longest time that they went unobserved."""
    rows = current_observations(Tables(spark, folder), ["observed_at", "observer_employee_id", "observed_employee_id"], curated)
    rows = rows.withColumn("_day", F.to_date("observed_at"))
    newest = rows.agg(F.max("_day")).first()[0]
    known = rows.filter(F.col("observed_employee_id").isNotNull())
    totals = known.groupBy("observed_employee_id").agg(
        F.count(F.lit(1)).alias("observations"), F.countDistinct("observer_employee_id").alias("observers"))
    before = F.lag("_day").over(Window.partitionBy("observed_employee_id").orderBy("_day"))
    days = (known.select("observed_employee_id", "_day").distinct()
            .withColumn("_gap", F.datediff("_day", before)).groupBy("observed_employee_id")
            .agg(F.min("_day").alias("first_day"), F.max("_day").alias("last_day"), F.max("_gap").alias("longest_gap_days")))
    return totals.join(days, "observed_employee_id").withColumn("days_since_last", F.datediff(F.lit(newest), "last_day"))


def reused_comments(spark: SparkSession, folder: str, curated: str | None = None) -> DataFrame:
    """Comments that an observer filed more than once, whatever their case, spacing and numbers."""
    rows = current_observations(Tables(spark, folder), [
        "observer_employee_id", "observed_employee_id", "site_code", "observed_at", "comments"], curated)
    text = F.trim(F.regexp_replace(F.regexp_replace(F.lower("comments"), "[0-9]+", "#"), r"[ \t\r\n]+", " "))
    used = (rows.filter(F.col("observer_employee_id").isNotNull()).withColumn("comment_text", text)
            .filter("comment_text <> ''"))
    total = F.sum("observations").over(Window.partitionBy("observer_employee_id"))
    return (used.groupBy("observer_employee_id", "comment_text")
            .agg(F.count(F.lit(1)).alias("observations"), F.countDistinct("observed_employee_id").alias("workers"),
                 F.countDistinct("site_code").alias("sites"), F.min("observed_at").alias("first_observed_at"),
                 F.max("observed_at").alias("last_observed_at"))
            .withColumn("share", F.col("observations") / total).filter("observations > 1"))


def attribute_observations(spark: SparkSession, folder: str, curated: str | None = None,
                           output: str | None = None) -> DataFrame:
    """Each observation with the supervisor and director that its observer had at that time.

    Totals by director stay right after people move. Written partitioned by week_start.
    """
    tables = Tables(spark, folder)
    obs = current_observations(tables, ["site_code", "observer_employee_id"], curated)
    rows = dimension.credited_observations(obs, checks.leader_source_rows(tables))
    target = output or work_path(spark, "credited_observations")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("week_start").parquet(target)
    return spark.read.schema(rows.schema).parquet(target).select(*rows.columns)


def requirement_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """For each target requirement and week, how many of its leaders complied and observed."""
    return report.requirement_follow_up(reporting.compliance_report_all_weeks(spark, folder))


def late_entry_sittings(spark: SparkSession, folder: str, gap_minutes: int = 30, curated: str | None = None) -> DataFrame:
    """Sittings in which an observer entered observations of several days, maybe from memory."""
    rows = current_observations(Tables(spark, folder), ["observer_employee_id", "observed_at", "site_code"], curated)
    return sittings.late_entry_sittings(rows, gap_minutes)


def plan_next_observations(spark: SparkSession, folder: str, curated: str | None = None) -> DataFrame:
    """Which worker each leader should observe next week: those at their site who have waited longest."""
    gaps = activity.observation_target_gap(spark, folder, curated)
    newest = gaps.agg(F.max("week_start")).first()[0]
    leaders = gaps.filter(F.col("week_start") == F.lit(newest)).select("sap_id", "expected_per_week")
    rows = current_observations(Tables(spark, folder), [
        "observer_employee_id", "observed_employee_id", "observed_at", "site_code"], curated)
    return planning.plan_observations(leaders, rows)


# ---------------------------------------------------------------- the same results in SQL
# DuckDB statements of the same results, tables registered as views.

NONCOMPLIANCE_STREAKS_SQL = """
WITH pulls AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scope, week_start ORDER BY run_id DESC, pull_id DESC) AS rk
                 FROM export_pulls WHERE feed = 'compliance') WHERE rk = 1),
weeks AS (
  SELECT r.sap_id, p.week_start, max(CAST(r.leader_compliance = '100%' AS INTEGER)) AS compliant
  FROM roster_export r JOIN pulls p ON r.pull_id = p.pull_id
  WHERE r.sap_id IS NOT NULL AND r.leader_compliance IN ('100%', '0%', 'Indeterminate')
    AND r.actual_weeks_compliant IS NOT NULL AND r.expected_weeks_compliant IS NOT NULL
  GROUP BY r.sap_id, p.week_start),
bad AS (SELECT * FROM weeks WHERE compliant = 0),
starts AS (SELECT b.sap_id, b.week_start FROM bad b WHERE NOT EXISTS (
  SELECT 1 FROM bad x WHERE x.sap_id = b.sap_id AND x.week_start = b.week_start - 7)),
stretches AS (SELECT b.sap_id, max(s.week_start) AS first_week, b.week_start FROM bad b
  JOIN starts s ON s.sap_id = b.sap_id AND s.week_start <= b.week_start GROUP BY b.sap_id, b.week_start)
SELECT sap_id, first_week, max(week_start) AS last_week, count(*) AS weeks,
       max(week_start) = (SELECT max(week_start) FROM weeks) AS ongoing
FROM stretches GROUP BY sap_id, first_week
"""

WORKER_OBSERVATION_GAPS_SQL = f"""
WITH c AS (SELECT *, CAST(observed_at AS DATE) AS d FROM ({CURATED_SQL})),
gaps AS (SELECT w, max(d - before) AS gap FROM (
  SELECT w, d, lag(d) OVER (PARTITION BY w ORDER BY d) AS before
  FROM (SELECT DISTINCT observed_employee_id AS w, d FROM c WHERE observed_employee_id IS NOT NULL)) GROUP BY w)
SELECT c.observed_employee_id, count(*), count(DISTINCT c.observer_employee_id), min(c.d), max(c.d), max(g.gap),
       (SELECT max(d) FROM c) - max(c.d)
FROM c JOIN gaps g ON g.w = c.observed_employee_id GROUP BY c.observed_employee_id
"""

REUSED_COMMENTS_SQL = f"""
WITH c AS (
  SELECT *, trim(regexp_replace(regexp_replace(lower(comments), '[0-9]+', '#', 'g'), '[ \\t\\r\\n]+', ' ', 'g')) AS t
  FROM ({CURATED_SQL}) WHERE observer_employee_id IS NOT NULL AND comments IS NOT NULL),
totals AS (SELECT observer_employee_id AS o, count(*) AS n FROM c WHERE t <> '' GROUP BY observer_employee_id)
SELECT c.observer_employee_id, c.t, count(*), count(DISTINCT observed_employee_id), count(DISTINCT site_code),
       min(observed_at), max(observed_at), count(*) / max(totals.n)
FROM c JOIN totals ON totals.o = c.observer_employee_id WHERE t <> ''
GROUP BY c.observer_employee_id, c.t HAVING count(*) > 1
"""

WEEK_RESTATEMENTS_SQL = """
WITH runs AS (
  SELECT week_start, run_id, lag(run_id) OVER (PARTITION BY week_start ORDER BY run_id) AS previous_run_id
  FROM (SELECT DISTINCT week_start, run_id FROM export_pulls WHERE feed = 'compliance')),
leaders AS (
  SELECT p.week_start, p.run_id, x.sap_id, max(x.leader_compliance = '100%') AS ok
  FROM roster_export x JOIN export_pulls p ON x.pull_id = p.pull_id
  WHERE p.feed = 'compliance' AND x.sap_id IS NOT NULL
    AND x.leader_compliance IN ('100%', '0%', 'Indeterminate')
    AND x.actual_weeks_compliant IS NOT NULL AND x.expected_weeks_compliant IS NOT NULL
  GROUP BY ALL),
made AS (
  SELECT p.week_start, p.run_id, count(*) FILTER (WHERE p.feed = 'paired') AS paired,
         count(*) FILTER (WHERE p.feed = 'pandemic') AS pandemic
  FROM observations o JOIN export_pulls p ON o.pull_id = p.pull_id
  JOIN leaders l ON l.week_start = p.week_start AND l.run_id = p.run_id AND l.sap_id = o.observer_employee_id
  GROUP BY ALL),
moved AS (
  SELECT r.week_start, r.run_id, count(*) FILTER (WHERE b.sap_id IS NULL) AS new_leaders,
         count(*) FILTER (WHERE a.sap_id IS NULL) AS gone_leaders,
         count(*) FILTER (WHERE a.ok <> b.ok) AS flipped_leaders
  FROM runs r JOIN (
    SELECT r.week_start AS w, r.run_id AS r, l.sap_id FROM runs r JOIN leaders l
      ON l.week_start = r.week_start AND l.run_id IN (r.run_id, r.previous_run_id) GROUP BY ALL) s
    ON s.w = r.week_start AND s.r = r.run_id
  LEFT JOIN leaders a ON a.week_start = r.week_start AND a.run_id = r.run_id AND a.sap_id = s.sap_id
  LEFT JOIN leaders b ON b.week_start = r.week_start AND b.run_id = r.previous_run_id AND b.sap_id = s.sap_id
  GROUP BY ALL),
sizes AS (SELECT week_start, run_id, count(*) AS leaders, count(*) FILTER (WHERE ok) AS compliant
          FROM leaders GROUP BY ALL)
SELECT r.week_start, r.run_id, r.previous_run_id, coalesce(s.leaders, 0), coalesce(s.compliant, 0),
       coalesce(m.paired, 0), coalesce(m.pandemic, 0),
       CASE WHEN r.previous_run_id IS NOT NULL THEN coalesce(v.new_leaders, 0) END,
       CASE WHEN r.previous_run_id IS NOT NULL THEN coalesce(v.gone_leaders, 0) END,
       CASE WHEN r.previous_run_id IS NOT NULL THEN coalesce(v.flipped_leaders, 0) END
FROM runs r LEFT JOIN sizes s USING (week_start, run_id) LEFT JOIN made m USING (week_start, run_id)
LEFT JOIN moved v USING (week_start, run_id)
"""

ATTRIBUTE_OBSERVATIONS_SQL = f"""
WITH wk AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY sap_id, week_start ORDER BY run_id DESC, email ASC NULLS LAST, name ASC NULLS LAST,
        title ASC NULLS LAST, direct_supervisor ASC NULLS LAST, director ASC NULLS LAST) AS rk
    FROM ({checks.LEADER_SOURCE_SQL})) WHERE rk = 1),
newest AS (SELECT sap_id, director FROM wk QUALIFY row_number() OVER (PARTITION BY sap_id ORDER BY week_start DESC) = 1)
SELECT o.obs_id, o.feed, o.week_start, o.site_code, o.observer_employee_id, w.week_start AS roster_week,
       w.title, w.direct_supervisor, w.director, n.director AS current_director
FROM ({CURATED_SQL}) o ASOF LEFT JOIN wk w ON w.sap_id = o.observer_employee_id AND w.week_start <= o.week_start
LEFT JOIN newest n ON n.sap_id = o.observer_employee_id
"""

REQUIREMENT_FOLLOW_UP_SQL = "WITH r AS (" + reporting.COMPLIANCE_REPORT_ALL_WEEKS_SQL + ")" + " UNION ALL ".join(f"""
SELECT week_start, '{name}' AS requirement, nullif(upper(trim({name})), '') AS value, count(DISTINCT sap_id),
       count(DISTINCT sap_id) FILTER (WHERE leader_compliance = 1), count(DISTINCT sap_id) FILTER (WHERE paired > 0),
       count(DISTINCT sap_id) FILTER (WHERE pandemic > 0)
FROM r GROUP BY ALL""" for name in TARGET_ATTRIBUTES)

LATE_ENTRY_SITTINGS_SQL = f"""
WITH c AS (SELECT * FROM ({CURATED_SQL}) WHERE observer_employee_id IS NOT NULL),
starts AS (SELECT *, coalesce(submitted_at - lag(submitted_at) OVER w > INTERVAL 30 MINUTE, false) AS fresh
           FROM c WINDOW w AS (PARTITION BY observer_employee_id ORDER BY submitted_at, obs_id)),
numbered AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY observer_employee_id ORDER BY submitted_at, obs_id) AS s FROM starts)
SELECT observer_employee_id, min(submitted_at), max(submitted_at), count(*), count(DISTINCT observed_at::DATE) AS days,
       count(DISTINCT site_code), min(observed_at)
FROM numbered GROUP BY observer_employee_id, s HAVING days >= 2
"""

PLAN_NEXT_OBSERVATIONS_SQL = f"""
WITH c AS (SELECT * FROM ({CURATED_SQL})),
g AS (SELECT * FROM ({activity.OBSERVATION_TARGET_GAP_SQL}) QUALIFY week_start = max(week_start) OVER ()),
seen AS (SELECT observed_employee_id AS p, max(observed_at)::DATE AS last_day,
           arg_max(site_code, (observed_at, obs_id)) FILTER (WHERE site_code IS NOT NULL) AS site
         FROM c WHERE observed_employee_id IS NOT NULL GROUP BY ALL),
queue AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY last_day, p) AS turn
          FROM seen WHERE site IS NOT NULL AND p NOT IN (SELECT sap_id FROM g)),
homes AS (SELECT observer_employee_id AS sap_id, arg_max(site_code, (observed_at, obs_id)) AS site
          FROM c WHERE observer_employee_id IS NOT NULL AND site_code IS NOT NULL GROUP BY ALL),
seats AS (SELECT sap_id, site, expected_per_week AS quota,
            sum(expected_per_week) OVER (PARTITION BY site ORDER BY sap_id) AS upto
          FROM g JOIN homes USING (sap_id) WHERE expected_per_week >= 1)
SELECT q.site, q.turn, q.p, q.last_day, s.sap_id
FROM queue q JOIN seats s ON s.site = q.site AND q.turn <= s.upto AND q.turn > s.upto - s.quota
"""
