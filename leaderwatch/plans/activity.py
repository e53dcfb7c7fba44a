"""Observation jobs: curation, validity, activity counts, sketches and pull health.

``curate_observations`` writes one current row per observation. The jobs that count
or summarise observations take the path of that table as ``curated``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, cleaning, observations, pull_health
from ..session import work_path
from ..sources import manifest
from ..sources.tables import Tables

# Default reporting date of the window counts: the last scheduled run.
DEFAULT_AS_OF = dt.date(2024, 4, 3)


def current_observations(tables: Tables, columns: Sequence[str], curated: str | None = None) -> DataFrame:
    """obs_id, feed, week_start, scope, submitted_at and ``columns`` of every current observation.

    They are read from the table that ``curate_observations`` wrote at ``curated``,
    or worked out from the landed rows.
    """
    if curated is None:
        return observations.current_values(tables.observations, tables.export_pulls, columns)
    names = dict.fromkeys(["obs_id", "feed", "week_start", "scope", "submitted_at", *columns])
    scopes = tables.export_pulls.select("pull_id", "scope")
    return tables.spark.read.parquet(curated).join(scopes, "pull_id", "left").select(*names)


def _as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


# ---------------------------------------------------------------- queries

def curate_observations(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One current row per observation, written partitioned by week_start.

    The write replaces the whole output, so a rerun or a restart after a
    stop gives the same table.
    """
    tables = Tables(spark, folder)
    rows = observations.curate_observations(tables.observations, tables.export_pulls).drop("scope")
    target = output or work_path(spark, "curated_observations")
    # A full rewrite: every week folder of the output is replaced.
    (rows.sortWithinPartitions("week_start").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("week_start").parquet(target))
    return spark.read.parquet(target).select(*rows.columns)


def observation_quarantine(spark: SparkSession, folder: str,
                           output: str | None = None) -> DataFrame:
    """Landed observation rows breaking validity rules, one row per rule, written out."""
    tables = Tables(spark, folder)
    rows = observations.observation_quarantine(tables.observations, tables.export_pulls)
    target = output or work_path(spark, "observation_quarantine")
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*rows.columns)


def duplicate_observation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines repeated verbatim within a pull."""
    return observations.duplicate_observation_rows(Tables(spark, folder).observations)


def observation_week_labels(spark: SparkSession, folder: str, curated: str | None = None) -> DataFrame:
    """Each curated observation's week, label, local submission time and lag."""
    rows = current_observations(Tables(spark, folder), ["observed_at"], curated)
    return activity.observation_week_labels(rows)


def late_observations(spark: SparkSession, folder: str) -> DataFrame:
    """How many observations first landed after a week's first pull."""
    tables = Tables(spark, folder)
    pulls = tables.export_pulls
    return activity.late_observations(tables.observations, pulls, manifest.latest_pulls(pulls))


def observer_weekly_counts(spark: SparkSession, folder: str, curated: str | None = None) -> DataFrame:
    """Observations per observer, feed and week with a trailing four-week mean."""
    rows = current_observations(Tables(spark, folder), ["observer_employee_id"], curated)
    return activity.observer_weekly_counts(rows)


def top_observers_per_week(spark: SparkSession, folder: str, curated: str | None = None) -> DataFrame:
    """The ten most active observers per scope and week."""
    rows = current_observations(Tables(spark, folder), ["observer_employee_id"], curated)
    return activity.top_observers(rows, 10)


def site_risk_summary(spark: SparkSession, folder: str, curated: str | None = None) -> DataFrame:
    """Safe and at-risk counts per site and week."""
    rows = current_observations(Tables(spark, folder), ["site_code", "safe_count", "at_risk_count"], curated)
    return activity.site_risk_summary(rows)


def answer_breakdown(spark: SparkSession, folder: str, curated: str | None = None) -> DataFrame:
    """Questionnaire answers per feed, question and value."""
    rows = current_observations(Tables(spark, folder), ["answers"], curated)
    return activity.answer_breakdown(rows)


def feed_window_counts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, curated: str | None = None) -> DataFrame:
    """Observations per observer in the three calendar weeks up to ``as_of``."""
    rows = current_observations(Tables(spark, folder), ["observed_at", "observer_employee_id"], curated)
    return activity.feed_window_counts(rows, _as_date(as_of))


def observer_feed_mix(spark: SparkSession, folder: str, curated: str | None = None) -> DataFrame:
    """Each observer's split between paired and pandemic observations."""
    rows = current_observations(Tables(spark, folder), ["observer_employee_id"], curated)
    return activity.observer_feed_mix(rows)


def observation_volume_anomalies(spark: SparkSession, folder: str, curated: str | None = None) -> DataFrame:
    """Observer-weeks far above the observer's usual count."""
    rows = current_observations(Tables(spark, folder), ["observer_employee_id"], curated)
    weekly = activity.observer_weekly_counts(rows)
    return activity.volume_anomalies(weekly)


def distinct_workers_per_observer_approx(spark: SparkSession, folder: str, curated: str | None = None) -> DataFrame:
    """Estimated distinct employees observed per observer and week."""
    rows = current_observations(Tables(spark, folder), ["observer_employee_id", "observed_employee_id"], curated)
    return activity.distinct_workers_approx(rows)


def weekly_active_observers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct observers per scope and week over raw landed rows."""
    tables = Tables(spark, folder)
    return activity.active_observers_approx(tables.observations, tables.export_pulls)


def submission_lag_quantiles_approx(spark: SparkSession, folder: str, curated: str | None = None) -> DataFrame:
    """Approximate submission-delay quantiles per scope and feed."""
    rows = current_observations(Tables(spark, folder), ["observed_at"], curated)
    return activity.lag_quantiles_approx(rows)


def observation_sample(spark: SparkSession, folder: str, fraction: float = 0.01,
                       seed: int = 42, curated: str | None = None) -> DataFrame:
    """A reproducible one-percent sample of curated observations."""
    rows = current_observations(Tables(spark, folder), ["observer_employee_id", "comments"], curated)
    return activity.sample_observations(rows, fraction, seed)


def observation_target_gap(spark: SparkSession, folder: str, curated: str | None = None) -> DataFrame:
    """Observations made per leader-week against the expected weekly number."""
    tables = Tables(spark, folder)
    comp = manifest.latest_pulls(tables.export_pulls, with_count=False).filter(
        F.col("feed") == "compliance")
    raw = cleaning.tag_with_pulls(tables.roster_export, comp.select("pull_id", "week_start"))
    rows = current_observations(tables, ["observer_employee_id"], curated)
    return activity.observation_target_gap(raw, rows)


def unmatched_observers(spark: SparkSession, folder: str) -> DataFrame:
    """Observation rows the report drops: no observer, or one on no roster that week."""
    tables = Tables(spark, folder)
    current = manifest.latest_pulls(tables.export_pulls, with_count=False)
    return pull_health.unmatched_observers(tables.observations, current, tables.roster_export)


def pull_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, distinct and null-key row counts of every export pull."""
    tables = Tables(spark, folder)
    return pull_health.pull_row_counts(tables.export_pulls, tables.roster_export,
                                       tables.observations)


def source_file_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Landed file paths that disagree with their pull or its envelope."""
    tables = Tables(spark, folder)
    return pull_health.source_file_consistency(tables.export_pulls, tables.roster_export,
                                               tables.observations)


def pull_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, unusable or empty exports of every run."""
    tables = Tables(spark, folder)
    pulls = tables.export_pulls
    return pull_health.pull_completeness(pulls, tables.roster_export, tables.observations)


# ---------------------------------------------------------------- the same results in SQL
# DuckDB statements of the same results, tables registered as views.

CURATED_SQL = """
  SELECT * EXCLUDE (rk, run_id) FROM (
    SELECT t.*, count(*) OVER (PARTITION BY obs_id) AS pull_copies,
           row_number() OVER (PARTITION BY obs_id
                              ORDER BY run_id DESC NULLS LAST, pull_id DESC,
                                       submitted_at DESC, comments ASC NULLS LAST,
                                       CAST(source_file IS NULL AS INTEGER) + CAST(questionnaire_id IS NULL AS INTEGER) + CAST(observation_type IS NULL AS INTEGER) + CAST(observed_at IS NULL AS INTEGER) + CAST(observer_employee_id IS NULL AS INTEGER) + CAST(observer_name IS NULL AS INTEGER) + CAST(observed_employee_id IS NULL AS INTEGER) + CAST(site_code IS NULL AS INTEGER) + CAST(work_group IS NULL AS INTEGER) + CAST(task IS NULL AS INTEGER) + CAST(crew_size IS NULL AS INTEGER) + CAST(safe_count IS NULL AS INTEGER) + CAST(at_risk_count IS NULL AS INTEGER) + CAST(answers IS NULL AS INTEGER),
                                       source_file ASC NULLS LAST, questionnaire_id ASC NULLS LAST, observation_type ASC NULLS LAST, observed_at ASC NULLS LAST, observer_employee_id ASC NULLS LAST, observer_name ASC NULLS LAST, observed_employee_id ASC NULLS LAST, site_code ASC NULLS LAST, work_group ASC NULLS LAST, task ASC NULLS LAST, crew_size ASC NULLS LAST, safe_count ASC NULLS LAST, at_risk_count ASC NULLS LAST, answers ASC NULLS LAST) AS rk
    FROM (SELECT o.*, p.run_id, p.feed, p.week_start, p.scope
          FROM observations o LEFT JOIN export_pulls p ON o.pull_id = p.pull_id) t)
  WHERE rk = 1"""

_LATEST = """
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY scope, feed, week_start
                                   ORDER BY run_id DESC, pull_id DESC) AS rk
    FROM export_pulls p) WHERE rk = 1"""

CURATE_OBSERVATIONS_SQL = f"""
SELECT obs_id, feed, week_start, pull_id, questionnaire_id, observation_type, observed_at,
       submitted_at, observer_employee_id, observer_name, observed_employee_id, site_code,
       work_group, task, crew_size, safe_count, at_risk_count, comments, answers, pull_copies
FROM ({CURATED_SQL})
"""

DUPLICATE_OBSERVATION_ROWS_SQL = """
SELECT pull_id, obs_id, copies FROM (
  SELECT obs_id, pull_id, count(*) AS copies FROM observations GROUP BY ALL)
WHERE copies > 1
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join([
    "obs_id", "pull_id", "source_file", "questionnaire_id", "observation_type", "observed_at",
    "submitted_at", "observer_employee_id", "observer_name", "observed_employee_id",
    "site_code", "work_group", "task", "crew_size", "safe_count", "at_risk_count", "comments",
    "answers"]))

OBSERVER_WEEKLY_COUNTS_SQL = f"""
WITH c AS (
  SELECT observer_employee_id, feed, week_start, count(*) AS observations
  FROM ({CURATED_SQL}) WHERE observer_employee_id IS NOT NULL GROUP BY ALL)
SELECT a.observer_employee_id, a.feed, a.week_start, a.observations,
       sum(b.observations) / 4.0 AS avg_4wk
FROM c a JOIN c b
  ON a.observer_employee_id = b.observer_employee_id AND a.feed IS NOT DISTINCT FROM b.feed
 AND b.week_start BETWEEN a.week_start - INTERVAL 21 DAY AND a.week_start
GROUP BY a.observer_employee_id, a.feed, a.week_start, a.observations
"""

TOP_OBSERVERS_PER_WEEK_SQL = f"""
SELECT scope, week_start, CAST(rk AS INTEGER) AS rank, observer_employee_id, observations FROM (
  SELECT *, row_number() OVER (PARTITION BY scope, week_start
                               ORDER BY observations DESC, observer_employee_id) AS rk
  FROM (SELECT scope, week_start, observer_employee_id, count(*) AS observations
        FROM ({CURATED_SQL}) WHERE observer_employee_id IS NOT NULL GROUP BY ALL))
WHERE rk <= 10
"""

SITE_RISK_SUMMARY_SQL = f"""
SELECT site_code, week_start, observations, safe, at_risk,
       CASE WHEN safe + at_risk <> 0 THEN at_risk / (safe + at_risk) END AS at_risk_share
FROM (SELECT site_code, week_start, count(*) AS observations,
             CAST(coalesce(sum(safe_count), 0) AS BIGINT) AS safe,
             CAST(coalesce(sum(at_risk_count), 0) AS BIGINT) AS at_risk
      FROM ({CURATED_SQL}) GROUP BY ALL)
"""

ANSWER_BREAKDOWN_SQL = f"""
SELECT feed, question, value, count(*) AS answers, count(DISTINCT obs_id) AS observations
FROM (SELECT obs_id, feed,
             CASE WHEN strpos(a, ':') > 0 THEN substr(a, 1, strpos(a, ':') - 1) ELSE a END
               AS question,
             CASE WHEN strpos(a, ':') > 0 THEN substr(a, strpos(a, ':') + 1) END AS value
      FROM (SELECT obs_id, feed, unnest(answers) AS a FROM ({CURATED_SQL}))
      WHERE a IS NOT NULL)
GROUP BY ALL
"""

OBSERVER_FEED_MIX_SQL = f"""
SELECT observer_employee_id, paired, pandemic, paired + pandemic AS total,
       CASE WHEN paired + pandemic <> 0 THEN pandemic / (paired + pandemic) END
         AS pandemic_share, weeks_active
FROM (SELECT observer_employee_id, count(*) FILTER (WHERE feed = 'paired') AS paired,
             count(*) FILTER (WHERE feed = 'pandemic') AS pandemic,
             count(DISTINCT week_start) AS weeks_active
      FROM ({CURATED_SQL}) WHERE observer_employee_id IS NOT NULL GROUP BY ALL)
"""

FEED_WINDOW_COUNTS_SQL = f"""
SELECT CAST(date_diff('day', date_trunc('week', observed_at), DATE '2024-04-01') / 7
            AS INTEGER) AS week_offset,
       CAST(date_trunc('week', observed_at) AS DATE) AS week_start, feed,
       observer_employee_id, count(DISTINCT obs_id) AS observations
FROM ({CURATED_SQL})
WHERE observed_at >= TIMESTAMP '2024-03-18 00:00:00' AND observed_at < TIMESTAMP '2024-04-08'
GROUP BY ALL
"""

OBSERVATION_TARGET_GAP_SQL = f"""
WITH leaders AS (
  SELECT p.week_start, x.sap_id, max(x.expected_observations_per_week) AS expected_per_week
  FROM roster_export x JOIN ({_LATEST}) p ON x.pull_id = p.pull_id
  WHERE p.feed = 'compliance' AND x.sap_id IS NOT NULL GROUP BY ALL),
made AS (
  SELECT week_start, observer_employee_id, count(*) AS made FROM ({CURATED_SQL})
  WHERE observer_employee_id IS NOT NULL GROUP BY ALL)
SELECT l.week_start, l.sap_id, l.expected_per_week, coalesce(m.made, 0) AS made,
       coalesce(m.made, 0) >= l.expected_per_week AS met
FROM leaders l LEFT JOIN made m
  ON m.week_start = l.week_start AND m.observer_employee_id = l.sap_id
"""

UNMATCHED_OBSERVERS_SQL = f"""
WITH cur AS ({_LATEST}),
leaders AS (
  SELECT DISTINCT p.week_start, x.sap_id FROM roster_export x JOIN cur p
    ON x.pull_id = p.pull_id WHERE p.feed = 'compliance' AND x.sap_id IS NOT NULL),
rows AS (
  SELECT p.week_start, p.feed, o.observer_employee_id FROM observations o JOIN cur p
    ON o.pull_id = p.pull_id WHERE p.feed <> 'compliance')
SELECT week_start, feed, observer_employee_id, count(*) AS obs_rows
FROM rows r
WHERE observer_employee_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM leaders l WHERE l.week_start = r.week_start
                            AND l.sap_id = r.observer_employee_id)
GROUP BY ALL
"""

LATE_OBSERVATIONS_SQL = f"""
WITH cur AS ({_LATEST}),
rows AS (
  SELECT o.obs_id, p.pull_id, p.run_id, p.scope, p.feed, p.week_start,
         p.pull_id = c.pull_id AS is_current
  FROM observations o JOIN export_pulls p ON o.pull_id = p.pull_id
  LEFT JOIN cur c ON c.scope IS NOT DISTINCT FROM p.scope
                 AND c.feed IS NOT DISTINCT FROM p.feed
                 AND c.week_start IS NOT DISTINCT FROM p.week_start),
first AS (
  SELECT * FROM (
    SELECT obs_id, scope, feed, week_start, run_id,
           row_number() OVER (PARTITION BY obs_id ORDER BY run_id, pull_id) AS rk
    FROM rows) WHERE rk = 1),
in_cur AS (
  SELECT obs_id, scope, feed, week_start, bool_or(coalesce(is_current, false)) AS hit
  FROM rows GROUP BY ALL),
first_runs AS (SELECT scope, feed, week_start, min(run_id) AS first_run
               FROM export_pulls GROUP BY ALL)
SELECT f.scope, f.feed, f.week_start, count(*) AS observations,
       count(*) FILTER (WHERE f.run_id > r.first_run) AS late,
       count(*) FILTER (WHERE NOT i.hit) AS never_in_latest
FROM first f
JOIN in_cur i ON i.obs_id = f.obs_id AND i.scope IS NOT DISTINCT FROM f.scope
             AND i.feed IS NOT DISTINCT FROM f.feed
             AND i.week_start IS NOT DISTINCT FROM f.week_start
LEFT JOIN first_runs r ON r.scope IS NOT DISTINCT FROM f.scope
                      AND r.feed IS NOT DISTINCT FROM f.feed
                      AND r.week_start IS NOT DISTINCT FROM f.week_start
GROUP BY ALL
"""

PULL_ROW_COUNTS_SQL = """
WITH rv AS (
  SELECT pull_id, sum(n) AS raw_rows, count(*) AS distinct_rows,
         sum(CASE WHEN sap_id IS NULL THEN n ELSE 0 END) AS null_key_rows
  FROM (SELECT *, count(*) AS n FROM roster_export GROUP BY ALL) GROUP BY pull_id),
ov AS (
  SELECT pull_id, sum(n) AS raw_rows, count(*) AS distinct_rows,
         sum(CASE WHEN observer_employee_id IS NULL THEN n ELSE 0 END) AS null_key_rows
  FROM (SELECT obs_id, pull_id, source_file, questionnaire_id, observation_type, observed_at,
               submitted_at, observer_employee_id, observer_name, observed_employee_id,
               site_code, work_group, task, crew_size, safe_count, at_risk_count, comments,
               answers, count(*) AS n
        FROM observations GROUP BY ALL) GROUP BY pull_id)
SELECT p.pull_id, p.scope, p.feed, p.week_start, p.run_id,
       CAST(coalesce(CASE WHEN p.feed = 'compliance' THEN r.raw_rows ELSE o.raw_rows END, 0)
            AS BIGINT) AS raw_rows,
       CAST(coalesce(CASE WHEN p.feed = 'compliance' THEN r.distinct_rows
                          ELSE o.distinct_rows END, 0) AS BIGINT) AS distinct_rows,
       CAST(coalesce(CASE WHEN p.feed = 'compliance' THEN r.null_key_rows
                          ELSE o.null_key_rows END, 0) AS BIGINT) AS null_key_rows
FROM export_pulls p LEFT JOIN rv r ON r.pull_id = p.pull_id
LEFT JOIN ov o ON o.pull_id = p.pull_id
"""

OBSERVATION_QUARANTINE_SQL = """
WITH t AS (SELECT o.*, p.feed, p.week_start, p.week_end
           FROM observations o LEFT JOIN export_pulls p ON o.pull_id = p.pull_id)
SELECT obs_id, pull_id, 'null_observer' AS rule FROM t WHERE observer_employee_id IS NULL
UNION ALL
SELECT obs_id, pull_id, 'submitted_before_observed' FROM t
  WHERE submitted_at < timezone('UTC', observed_at)
UNION ALL
SELECT obs_id, pull_id, 'wrong_questionnaire' FROM t
  WHERE (feed = 'paired' AND questionnaire_id <> 5)
     OR (feed = 'pandemic' AND questionnaire_id <> 11)
UNION ALL
SELECT obs_id, pull_id, 'bad_type' FROM t
  WHERE observation_type <> 'employee-performing-observation'
UNION ALL
SELECT obs_id, pull_id, 'negative_count' FROM t
  WHERE safe_count < 0 OR at_risk_count < 0 OR crew_size < 0
UNION ALL
SELECT obs_id, pull_id, 'outside_week' FROM t
  WHERE CAST(observed_at AS DATE) < week_start OR CAST(observed_at AS DATE) > week_end
"""

OBSERVATION_WEEK_LABELS_SQL = f"""
SELECT obs_id, CAST(date_trunc('week', observed_at) AS DATE) AS obs_week_start,
       strftime(date_trunc('week', observed_at), '%-m/%-d/%Y') || ' - ' ||
       strftime(date_trunc('week', observed_at) + INTERVAL 6 DAY, '%-m/%-d/%Y') AS period,
       timezone('America/Detroit', submitted_at) AS submitted_local,
       CAST(timezone('America/Detroit', submitted_at) AS DATE) AS submitted_local_date,
       (epoch_us(submitted_at) - epoch_us(timezone('UTC', observed_at))) / 3.6e9 AS lag_hours
FROM ({CURATED_SQL})
"""

OBSERVATION_VOLUME_ANOMALIES_SQL = f"""
WITH w AS (
  SELECT observer_employee_id, week_start, count(*) AS observations FROM ({CURATED_SQL})
  WHERE observer_employee_id IS NOT NULL GROUP BY ALL),
s AS (
  SELECT observer_employee_id, count(*) AS weeks, avg(observations) AS mean,
         stddev_pop(observations) AS stddev FROM w GROUP BY ALL)
SELECT w.observer_employee_id, w.week_start, w.observations, s.mean, s.stddev,
       (w.observations - s.mean) / s.stddev AS z
FROM w JOIN s USING (observer_employee_id)
WHERE s.weeks >= 4 AND w.observations > s.mean + 3 * s.stddev
"""

SOURCE_FILE_CONSISTENCY_SQL = """
WITH files AS (
  SELECT DISTINCT pull_id, source_file FROM (
    SELECT pull_id, source_file FROM roster_export
    UNION ALL SELECT pull_id, source_file FROM observations)),
m AS (
  SELECT *, CASE WHEN json_valid(envelope) THEN json_extract_string(envelope, '$.url') END
         AS url FROM export_pulls),
j AS (
  SELECT f.pull_id, f.source_file, m.pull_id AS known, m.scope, m.feed, m.week_start,
         m.week_end, m.url, string_split(f.source_file, '/') AS parts
  FROM files f LEFT JOIN m ON f.pull_id = m.pull_id)
SELECT pull_id, source_file, problem FROM (
  SELECT pull_id, source_file,
    CASE WHEN known IS NULL THEN 'unknown_pull'
         WHEN parts[2] IS DISTINCT FROM scope THEN 'scope'
         WHEN parts[3] IS DISTINCT FROM feed THEN 'feed'
         WHEN string_split(parts[4], '_')[1] IS DISTINCT FROM strftime(week_start, '%Y-%m-%d')
           OR string_split(parts[4], '_')[2] IS DISTINCT FROM strftime(week_end, '%Y-%m-%d')
           THEN 'week'
         WHEN regexp_replace(parts[5], '\\.csv$', '') IS DISTINCT FROM CAST(pull_id AS VARCHAR)
           THEN 'pull_id'
         WHEN url IS NULL OR source_file IS NULL OR NOT ends_with(url, source_file) THEN 'url'
    END AS problem FROM j)
WHERE problem IS NOT NULL
"""

PULL_COMPLETENESS_SQL = """
WITH runs AS (SELECT run_id, max(week_start) AS newest FROM export_pulls GROUP BY run_id),
scopes AS (SELECT DISTINCT scope FROM export_pulls),
cells AS (
  SELECT r.run_id, s.scope, f.feed, CAST(r.newest - INTERVAL (7 * k.k) DAY AS DATE) AS week_start
  FROM runs r CROSS JOIN scopes s
  CROSS JOIN (SELECT unnest(['compliance', 'paired', 'pandemic']) AS feed) f
  CROSS JOIN (SELECT unnest([0, 1, 2]) AS k) k),
landed AS (SELECT pull_id, count(*) AS n FROM (
  SELECT pull_id FROM roster_export UNION ALL SELECT pull_id FROM observations) GROUP BY 1),
p AS (
  SELECT run_id, scope, feed, week_start,
         bool_or(CASE WHEN json_valid(envelope)
                      THEN json_extract_string(envelope, '$.url') END IS NOT NULL) AS ok,
         bool_or(coalesce(l.n, 0) > 0) AS has_rows
  FROM export_pulls e LEFT JOIN landed l USING (pull_id) GROUP BY ALL)
SELECT c.run_id, c.scope, c.feed, c.week_start,
       CASE WHEN p.run_id IS NULL THEN 'missing' WHEN NOT p.ok THEN 'bad_envelope'
            WHEN NOT p.has_rows THEN 'empty' END AS problem
FROM cells c LEFT JOIN p ON p.run_id = c.run_id AND p.scope IS NOT DISTINCT FROM c.scope
                        AND p.feed = c.feed AND p.week_start = c.week_start
WHERE p.run_id IS NULL OR NOT p.ok OR NOT p.has_rows
"""
