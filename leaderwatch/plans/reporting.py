"""Report jobs: one run's weekly report, the all-weeks backfill and their inputs.

Each job takes a session and the folder holding the landed tables, and
returns a DataFrame. Jobs that must persist their result write it under the
session's checkpoint folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, report
from ..session import work_path
from ..sources import manifest
from ..sources.tables import Tables


def run_selection(tables: Tables, run_id: int | None = None) -> tuple[int, DataFrame]:
    """The run (default the newest) and its pulls."""
    pulls = tables.export_pulls
    rid = manifest.latest_run_id(pulls) if run_id is None else int(run_id)
    return rid, manifest.run_pulls(pulls, rid)


def latest_selection(tables: Tables) -> DataFrame:
    """The current pull per (scope, feed, week_start) across all runs."""
    return manifest.latest_pulls(tables.export_pulls, with_count=False)


def rows_of(landed: DataFrame, pulls: DataFrame) -> DataFrame:
    """``landed`` within the range of the pulls' ids.

    Pull ids grow with time, so one run's pulls span a narrow range and row
    groups outside it are skipped at the scan; joins with ``pulls`` make the
    exact selection.
    """
    first, last = pulls.agg(F.min("pull_id"), F.max("pull_id")).first()
    return landed if first is None else landed.filter(F.col("pull_id").between(first, last))


def cleaned_roster(tables: Tables, pulls: DataFrame, keep=()) -> DataFrame:
    comp = pulls.filter(F.col("feed") == "compliance")
    return cleaning.normalize_roster(rows_of(tables.roster_export, comp), comp, keep)


def report_for_pulls(tables: Tables, pulls: DataFrame, fanout: str = "multiply") -> DataFrame:
    return report.build_report(cleaned_roster(tables, pulls), rows_of(tables.observations, pulls), pulls,
                               tables.org_linked, tables.target_master, fanout)


# ---------------------------------------------------------------- queries

def write_run_quarantine(spark: SparkSession, tables: Tables, pulls: DataFrame,
                         output: str | None = None) -> str:
    """Write the rejected roster rows of the given pulls to a quarantine table."""
    comp = pulls.filter(F.col("feed") == "compliance").select("pull_id", "week_start")
    roster = rows_of(tables.roster_export, comp).join(comp.select("pull_id"), "pull_id", "left_semi")
    rows = cleaning.roster_quarantine(roster, comp)
    target = output or work_path(spark, "roster_quarantine")
    rows.write.mode("overwrite").parquet(target)
    return target


def compliance_report(spark: SparkSession, folder: str, run_id: int | None = None,
                      quarantine: str | None = None) -> DataFrame:
    """Each leader's paired and pandemic counts for every week of one run.

    Roster rows failing validation are left out of the report and written to
    a quarantine table (``quarantine``, default a fresh folder).
    """
    tables = Tables(spark, folder)
    _, pulls = run_selection(tables, run_id)
    write_run_quarantine(spark, tables, pulls, quarantine)
    return report_for_pulls(tables, pulls)


def report_fanout_once(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """The run's report with each paired count taken once, not m times."""
    tables = Tables(spark, folder)
    _, pulls = run_selection(tables, run_id)
    return report_for_pulls(tables, pulls, fanout="once")


def compliance_report_all_weeks(spark: SparkSession, folder: str,
                                output: str | None = None) -> DataFrame:
    """Backfill: the report for every week, each from its current pulls.

    Written partitioned by week_start to ``output`` (default a fresh folder
    under the checkpoint root) and returned as read back.
    """
    tables = Tables(spark, folder)
    rows = report_for_pulls(tables, latest_selection(tables))
    target = output or work_path(spark, "report_all_weeks")
    # A full rewrite: every week folder of the output is replaced.
    (rows.sortWithinPartitions("week_start").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("week_start").parquet(target))
    return spark.read.parquet(target).select(*rows.columns)


def normalize_roster(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """One run's roster cleaned into typed rows tagged with their week."""
    tables = Tables(spark, folder)
    _, pulls = run_selection(tables, run_id)
    return cleaned_roster(tables, pulls)


def roster_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every rejected raw roster row with its reason, written to a quarantine table."""
    tables = Tables(spark, folder)
    rows = cleaning.roster_quarantine(tables.roster_export, tables.export_pulls)
    target = output or work_path(spark, "roster_quarantine")
    rows.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*rows.columns)


def latest_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """The current pull per (scope, feed, week_start) and how many pulls it has."""
    return manifest.latest_pulls(Tables(spark, folder).export_pulls)


def export_manifest_scan(spark: SparkSession, folder: str,
                         quarantine: str | None = None) -> DataFrame:
    """Each pull's envelope resolved to its landed file, with a usability status.

    Unusable envelopes (status other than 'ok') are also written, with the
    raw envelope, to a quarantine table (``quarantine``, default a fresh folder).
    """
    pulls = Tables(spark, folder).export_pulls
    scan = manifest.export_manifest_scan(pulls)
    bad = (scan.filter(F.col("status") != "ok")
           .join(pulls.select("pull_id", "envelope"), "pull_id"))
    bad.write.mode("overwrite").parquet(quarantine or work_path(spark, "envelope_quarantine"))
    return scan


def run_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks each run's exports cover and their offset within the run."""
    return manifest.run_periods(Tables(spark, folder).export_pulls)


def report_fanout_groups(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """Report groups inflated or split by repeated roster, org or target rows."""
    tables = Tables(spark, folder)
    _, pulls = run_selection(tables, run_id)
    return report.fanout_groups(cleaned_roster(tables, pulls), tables.org_linked,
                                tables.target_master)


def leader_target_attributes(spark: SparkSession, folder: str,
                             run_id: int | None = None) -> DataFrame:
    """Each leader of the run with its org links and target attributes."""
    tables = Tables(spark, folder)
    _, pulls = run_selection(tables, run_id)
    return report.leader_target_attributes(cleaned_roster(tables, pulls), tables.org_linked,
                                           tables.target_master)


def leaders_missing_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Leader-weeks without exactly one org link and one target row."""
    tables = Tables(spark, folder)
    comp = latest_selection(tables).filter(F.col("feed") == "compliance")
    roster = cleaning.tag_with_pulls(tables.roster_export, comp.select("pull_id", "week_start"))
    return report.leaders_missing_dimensions(roster, tables.org_linked, tables.target_master)


def target_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Users listed more than once in the target sheet and whether they disagree."""
    return report.target_conflicts(Tables(spark, folder).target_master)


# ---------------------------------------------------------------- the same results in SQL
# Independent statements of the same results for DuckDB, with the tables
# registered as views under their names. The report SQL joins first and
# groups afterwards, the plain reading of the report's definition.

_RUN = "(SELECT max(run_id) FROM export_pulls)"

_LATEST_PULLS = """
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY scope, feed, week_start
                                   ORDER BY run_id DESC, pull_id DESC) AS rk
    FROM export_pulls p) WHERE rk = 1"""

_LABEL = ("strftime({d}, '%-m/%-d/%Y') || ' - ' || "
          "strftime(CAST({d} AS DATE) + INTERVAL 6 DAY, '%-m/%-d/%Y')")


def _clean_roster_sql(pulls_sql: str) -> str:
    return f"""
  SELECT x.name, x.sap_id, x.email, x.title, x.direct_supervisor, x.director,
         x.extra AS unknown, {_LABEL.format(d='p.week_start')} AS period,
         x.actual_weeks_compliant AS completed, x.expected_weeks_compliant AS expected,
         CAST(CASE x.leader_compliance WHEN '100%' THEN 1 ELSE 0 END AS BIGINT)
           AS leader_compliance,
         p.week_start
  FROM roster_export x JOIN ({pulls_sql}) p ON x.pull_id = p.pull_id
  WHERE p.feed = 'compliance' AND x.sap_id IS NOT NULL
    AND x.leader_compliance IN ('100%', '0%', 'Indeterminate')
    AND x.actual_weeks_compliant IS NOT NULL AND x.expected_weeks_compliant IS NOT NULL"""


def _report_sql(pulls_sql: str, once: bool = False) -> str:
    """The report, joined then grouped; ``once`` counts each observation row once."""
    paired = "count(DISTINCT o.rid)" if once else "count(o.observer_employee_id)"
    up = "translate({c}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    return f"""
WITH rp AS ({pulls_sql}),
roster AS ({_clean_roster_sql("SELECT * FROM rp")}),
obs AS (
  SELECT p.week_start, p.feed, o.observer_employee_id, row_number() OVER () AS rid
  FROM observations o JOIN rp p ON o.pull_id = p.pull_id
  WHERE p.feed IN ('paired', 'pandemic')),
j AS (
  SELECT r.*, t.covid_requirement, t.do_elevated, t.july2020_requirement,
         t.dec2020_requirement
  FROM roster r
  LEFT JOIN org_linked g ON r.sap_id = g.sapid
  LEFT JOIN target_master t ON {up.format(c='g.user_id')} = {up.format(c='t.user_id')}),
s1 AS (
  SELECT j.name, j.sap_id, j.email, j.title, j.direct_supervisor, j.director, j.unknown,
         j.period, j.completed, j.expected, j.leader_compliance, j.covid_requirement,
         j.do_elevated, j.july2020_requirement, j.dec2020_requirement, j.week_start,
         CAST({paired} AS BIGINT) AS paired
  FROM j LEFT JOIN obs o ON o.week_start = j.week_start AND o.feed = 'paired'
                        AND o.observer_employee_id = j.sap_id
  GROUP BY ALL),
v AS (SELECT week_start, observer_employee_id, count(*) AS n FROM obs
      WHERE feed = 'pandemic' GROUP BY ALL)
SELECT s1.name, s1.sap_id, s1.email, s1.title, s1.direct_supervisor, s1.director,
       s1.unknown, s1.period, s1.completed, s1.expected, s1.leader_compliance, s1.paired,
       CAST(coalesce(v.n, 0) AS BIGINT) AS pandemic, s1.covid_requirement, s1.do_elevated,
       s1.july2020_requirement, s1.dec2020_requirement, s1.week_start
FROM s1 LEFT JOIN v ON v.week_start = s1.week_start AND v.observer_employee_id = s1.sap_id
"""


COMPLIANCE_REPORT_SQL = _report_sql(f"SELECT * FROM export_pulls WHERE run_id = {_RUN}")

COMPLIANCE_REPORT_ALL_WEEKS_SQL = _report_sql(_LATEST_PULLS)

REPORT_FANOUT_ONCE_SQL = _report_sql(f"SELECT * FROM export_pulls WHERE run_id = {_RUN}",
                                     once=True)

NORMALIZE_ROSTER_SQL = _clean_roster_sql(f"SELECT * FROM export_pulls WHERE run_id = {_RUN}")

ROSTER_QUARANTINE_SQL = """
SELECT x.pull_id, p.week_start, x.sap_id, x.name, x.leader_compliance,
       x.actual_weeks_compliant, x.expected_weeks_compliant,
       CASE WHEN x.sap_id IS NULL THEN 'null_sap_id'
            WHEN x.leader_compliance IS NULL
              OR x.leader_compliance NOT IN ('100%', '0%', 'Indeterminate') THEN 'bad_compliance'
            WHEN x.actual_weeks_compliant IS NULL THEN 'null_completed'
            WHEN x.expected_weeks_compliant IS NULL THEN 'null_expected' END AS reason
FROM roster_export x LEFT JOIN export_pulls p ON x.pull_id = p.pull_id
WHERE x.sap_id IS NULL OR x.leader_compliance IS NULL
   OR x.leader_compliance NOT IN ('100%', '0%', 'Indeterminate')
   OR x.actual_weeks_compliant IS NULL OR x.expected_weeks_compliant IS NULL
"""

LATEST_PULLS_SQL = """
SELECT scope, feed, week_start, pull_id, run_id, pull_count FROM (
  SELECT scope, feed, week_start, pull_id, run_id,
         count(*) OVER (PARTITION BY scope, feed, week_start) AS pull_count,
         row_number() OVER (PARTITION BY scope, feed, week_start
                            ORDER BY run_id DESC, pull_id DESC) AS rk
  FROM export_pulls) WHERE rk = 1
"""

RUN_PERIODS_SQL = f"""
SELECT run_id, week_start, {_LABEL.format(d='week_start')} AS period,
       CAST(date_diff('day', week_start, max(week_start) OVER (PARTITION BY run_id)) / 7
            AS INTEGER) AS week_offset,
       pulls, feeds
FROM (SELECT run_id, week_start, count(*) AS pulls, count(DISTINCT feed) AS feeds
      FROM export_pulls GROUP BY run_id, week_start)
"""

_UP = "translate({c}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"

LEADER_TARGET_ATTRIBUTES_SQL = f"""
WITH leaders AS (SELECT DISTINCT sap_id FROM ({NORMALIZE_ROSTER_SQL}))
SELECT l.sap_id, g.user_id AS org_user_id, t.user_id AS target_user_id,
       t.covid_requirement, t.do_elevated, t.july2020_requirement, t.dec2020_requirement
FROM leaders l
LEFT JOIN org_linked g ON l.sap_id = g.sapid
LEFT JOIN target_master t ON {_UP.format(c='g.user_id')} = {_UP.format(c='t.user_id')}
"""

TARGET_CONFLICTS_SQL = f"""
SELECT user_key, count(*) AS rows,
       count(DISTINCT (covid_requirement, do_elevated, july2020_requirement,
                       dec2020_requirement)) AS variants,
       count(DISTINCT (covid_requirement, do_elevated, july2020_requirement,
                       dec2020_requirement)) > 1 AS conflicting
FROM (SELECT *, {_UP.format(c='user_id')} AS user_key FROM target_master
      WHERE user_id IS NOT NULL)
GROUP BY user_key HAVING count(*) >= 2
"""

LEADERS_MISSING_DIMENSIONS_SQL = f"""
WITH cur AS ({_LATEST_PULLS}),
leaders AS (
  SELECT DISTINCT p.week_start, x.sap_id
  FROM roster_export x JOIN cur p ON x.pull_id = p.pull_id
  WHERE p.feed = 'compliance' AND x.sap_id IS NOT NULL),
links AS (SELECT sapid, count(*) AS org_links FROM org_linked GROUP BY sapid),
targets AS (
  SELECT g.sapid, count(*) AS target_rows
  FROM org_linked g JOIN target_master t
    ON {_UP.format(c='g.user_id')} = {_UP.format(c='t.user_id')}
  WHERE g.user_id IS NOT NULL AND t.user_id IS NOT NULL GROUP BY g.sapid)
SELECT l.week_start, l.sap_id, CAST(coalesce(k.org_links, 0) AS BIGINT) AS org_links,
       CAST(coalesce(t.target_rows, 0) AS BIGINT) AS target_rows
FROM leaders l LEFT JOIN links k ON l.sap_id = k.sapid
LEFT JOIN targets t ON l.sap_id = t.sapid
WHERE coalesce(k.org_links, 0) <> 1 OR coalesce(t.target_rows, 0) <> 1
"""

EXPORT_MANIFEST_SCAN_SQL = """
SELECT pull_id, run_id, scope, feed, week_start, url,
       CASE WHEN strpos(url, '/files/') > 0
            THEN substr(url, strpos(url, '/files/') + 7) END AS landed_path,
       CASE WHEN envelope IS NULL THEN 'missing'
            WHEN NOT json_valid(envelope) THEN 'malformed'
            WHEN url IS NULL THEN 'no_url' ELSE 'ok' END AS status
FROM (SELECT *, CASE WHEN json_valid(envelope)
                     THEN json_extract_string(envelope, '$.url') END AS url
      FROM export_pulls)
"""

REPORT_FANOUT_GROUPS_SQL = f"""
WITH roster AS ({NORMALIZE_ROSTER_SQL}),
j AS (
  SELECT r.*, t.covid_requirement, t.do_elevated, t.july2020_requirement,
         t.dec2020_requirement
  FROM roster r LEFT JOIN org_linked g ON r.sap_id = g.sapid
  LEFT JOIN target_master t ON {_UP.format(c='g.user_id')} = {_UP.format(c='t.user_id')}),
groups AS (
  SELECT week_start, sap_id, count(*) AS m FROM j
  GROUP BY week_start, name, sap_id, email, title, direct_supervisor, director, unknown,
           period, completed, expected, leader_compliance, covid_requirement, do_elevated,
           july2020_requirement, dec2020_requirement)
SELECT week_start, sap_id, m, groups_for_leader FROM (
  SELECT *, count(*) OVER (PARTITION BY week_start, sap_id) AS groups_for_leader FROM groups)
WHERE m > 1 OR groups_for_leader > 1
"""
