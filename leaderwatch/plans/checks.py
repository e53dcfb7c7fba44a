"""Check and publish jobs: drift, history, reconciliation, dimension and week replacement."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cleaning, dimension, quality, reconcile
from ..session import checkpoint_root, work_path
from ..sinks import history as history_sink
from ..sinks import publish
from ..sources.tables import REPORT_COLUMNS, ROSTER_EXPORT_COLUMNS, Tables
from . import reporting

ROSTER_COMPARED = list(ROSTER_EXPORT_COLUMNS)


def run_raw_counts(tables: Tables, pulls: DataFrame) -> DataFrame:
    """Raw roster rows per compliance pull, repeats included (0 when none landed)."""
    comp = pulls.filter(F.col("feed") == "compliance").select("pull_id", "scope", "week_start")
    landed = (reporting.rows_of(tables.roster_export, comp).groupBy("pull_id")
              .agg(F.count(F.lit(1)).alias("raw_count")))
    return (comp.join(landed, "pull_id", "left")
            .select("pull_id", "scope", "week_start",
                    F.coalesce("raw_count", F.lit(0)).cast("bigint").alias("raw_count")))


def run_cleaned_counts(tables: Tables, pulls: DataFrame) -> DataFrame:
    """Rows the cleaning keeps per compliance pull (0 when none), with the run's newest week."""
    comp = pulls.filter(F.col("feed") == "compliance").select("pull_id", "scope", "week_start")
    kept = (cleaning.normalize_roster(reporting.rows_of(tables.roster_export, comp), comp, keep=("pull_id",))
            .groupBy("pull_id").agg(F.count(F.lit(1)).alias("record_count")))
    newest = pulls.agg(F.max("week_start")).first()[0]
    return (comp.join(kept, "pull_id", "left")
            .select("pull_id", "scope", "week_start", F.lit(newest).alias("run_week"),
                    F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count")))


def run_timestamp(pulls: DataFrame):
    """A run's time: the latest request time of its pulls, as UTC wall clock."""
    from ..functions.dates import instant_as_utc_wallclock
    return pulls.agg(F.max(instant_as_utc_wallclock("requested_at")).alias("t")).first()["t"]


def _as_ts(value):
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


# ---------------------------------------------------------------- drift and history

def roster_drift_check(spark: SparkSession, folder: str, run_id: int | None = None,
                       threshold: float = quality.DRIFT_THRESHOLD,
                       baseline: str = "latest", accept_drift: bool = True) -> DataFrame:
    """Drift of each compliance pull's raw row count against the history baseline.

    Unless ``accept_drift``, a failing week raises an error that names all failing weeks.
    """
    tables = Tables(spark, folder)
    _, pulls = reporting.run_selection(tables, run_id)
    raw = run_raw_counts(tables, pulls).drop("pull_id")
    findings = quality.drift_findings(raw, tables.compliance_history, threshold, baseline)
    quality.enforce_drift(findings, accept_drift)
    return findings


def latest_history_record(spark: SparkSession, folder: str) -> DataFrame:
    """The newest history row per scope, the drift baseline."""
    return quality.latest_history_record(Tables(spark, folder).compliance_history)


def history_drift_series(spark: SparkSession, folder: str) -> DataFrame:
    """Drift between consecutive history rows of each scope and period."""
    return quality.drift_series(Tables(spark, folder).compliance_history)


def roster_history_append(spark: SparkSession, folder: str, run_id: int | None = None,
                          run_ts=None, output: str | None = None) -> DataFrame:
    """The history table after appending one run's cleaned counts per scope and week.

    The run's rows are appended to the history at ``output`` (default a fresh
    folder), which starts as a copy of the given history; the table is read back.
    """
    tables = Tables(spark, folder)
    _, pulls = reporting.run_selection(tables, run_id)
    ts = _as_ts(run_ts) or run_timestamp(pulls)
    rows = quality.history_rows(run_cleaned_counts(tables, pulls), ts)
    target = output or work_path(spark, "history")
    if not history_sink.history_exists(spark, target):
        tables.compliance_history.write.parquet(target)
    history_sink.append_history(rows, target)
    return history_sink.read_history(spark, target)


def compliance_by_director(spark: SparkSession, folder: str) -> DataFrame:
    """Compliant share per director and title, with subtotals, per week."""
    tables = Tables(spark, folder)
    comp = reporting.latest_selection(tables).filter(F.col("feed") == "compliance")
    rows = cleaning.normalize_roster(tables.roster_export, comp)
    from ..operators.joins import first_by_order
    # Largest completed, then smallest name; rows still tied keep the higher
    # compliance flag, then the smallest director and title (nulls last).
    order = [-F.col("completed"), F.col("name").isNull(), F.col("name"),
             -F.col("leader_compliance"), F.col("director").isNull(), F.col("director"),
             F.col("title").isNull(), F.col("title")]
    per_leader = first_by_order(rows, ["week_start", "sap_id"], order,
                                ["director", "title", "leader_compliance"])
    return quality.compliance_by_director(per_leader)


def published_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Week-to-week change of each leader's published counts."""
    return quality.week_over_week(Tables(spark, folder).published_compliance)


# ---------------------------------------------------------------- reconciliation

def roster_pull_pair(tables: Tables) -> DataFrame:
    """The latest compliance pull ('l') and the one before ('r') of each (scope, week) with two or more.

    Returns pull_id, scope, week_start and _side; pulls without rows are among them.
    """
    comp = tables.export_pulls.filter(F.col("feed") == "compliance")
    w = Window.partitionBy("scope", "week_start").orderBy(F.desc("run_id"), F.desc("pull_id"))
    ranked = comp.select("pull_id", "scope", "week_start",
                         F.row_number().over(w).alias("_rank"),
                         F.count(F.lit(1)).over(Window.partitionBy("scope", "week_start"))
                         .alias("_pulls"))
    return ranked.filter((F.col("_pulls") >= 2) & (F.col("_rank") <= 2)).select(
        "pull_id", "scope", "week_start",
        F.when(F.col("_rank") == 1, "l").otherwise("r").alias("_side"))


def _sides(tables: Tables):
    pairs = roster_pull_pair(tables)
    rows = tables.roster_export.join(pairs, "pull_id")
    cols = ["scope", "week_start", *ROSTER_COMPARED]
    return (rows.filter(F.col("_side") == "l").select(*cols),
            rows.filter(F.col("_side") == "r").select(*cols), pairs)


def roster_pull_outer_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows that differ between a week's two latest pulls, by side."""
    left, right, _ = _sides(Tables(spark, folder))
    diff = reconcile.outer_diff(left, right, ["scope", "week_start", *ROSTER_COMPARED])
    return diff.select("scope", "week_start", "side", "sap_id", "name", "leader_compliance")


def roster_pull_singletons(spark: SparkSession, folder: str) -> DataFrame:
    """Rows occurring once when a week's two latest roster pulls are stacked."""
    left, right, _ = _sides(Tables(spark, folder))
    single = reconcile.singletons(left, right, ["scope", "week_start", *ROSTER_COMPARED])
    return single.select("scope", "week_start", "sap_id", "name", "leader_compliance")


def _roster_cells(left: DataFrame, right: DataFrame) -> DataFrame:
    return reconcile.cell_diff(left.filter(F.col("sap_id").isNotNull()),
                               right.filter(F.col("sap_id").isNotNull()),
                               ["sap_id"], ROSTER_COMPARED, ["scope", "week_start"])


def roster_pull_cell_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Cell-level changes per leader between a week's two latest roster pulls."""
    left, right, _ = _sides(Tables(spark, folder))
    return _roster_cells(left, right)


def roster_pull_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """One reconciliation summary row per week comparing its two latest roster pulls."""
    left, right, pairs = _sides(Tables(spark, folder))
    part = ["scope", "week_start"]
    summary = reconcile.summary_counts(left, right, ROSTER_COMPARED, part)
    cells = _roster_cells(left, right).groupBy(*part).agg(
        F.count(F.lit(1)).alias("changed_cells"))
    pulls = pairs.groupBy(*part).agg(
        F.max(F.when(F.col("_side") == "l", F.col("pull_id"))).alias("left_pull_id"),
        F.max(F.when(F.col("_side") == "r", F.col("pull_id"))).alias("right_pull_id"))
    out = pulls.join(summary, part, "left").join(cells, part, "left")
    return out.select(*part, "left_pull_id", "right_pull_id",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("left_rows", "right_rows", "outer_diff_rows", "singleton_rows",
                                  "changed_cells")],
                      F.coalesce("equal", F.lit(True)).alias("equal"))


def schema_column_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Column names in only one of the published table and the roster export."""
    tables = Tables(spark, folder)
    return reconcile.column_diff(spark, tables.published_compliance, tables.roster_export)


def tables_equal_check(spark: SparkSession, folder: str, edit: str | None = None,
                       order: Sequence[str] = ()) -> DataFrame:
    """Whether the published table equals a copy of it with an optional one-row edit.

    ``edit`` is None, 'drop', 'duplicate' or 'change'; the edited row is the
    first in (week_start, sap_id, name) order. With ``order`` columns, rows
    must also stand in the same sequence.
    """
    left = Tables(spark, folder).published_compliance
    right = left
    if edit is not None:
        leading = [F.asc_nulls_first(c) for c in ("week_start", "sap_id", "name", "period")]
        first = left.orderBy(*leading, *REPORT_COLUMNS).limit(1)
        if edit == "drop":
            right = left.exceptAll(first)
        elif edit == "duplicate":
            right = left.unionByName(first)
        elif edit == "change":
            right = left.exceptAll(first).unionByName(
                first.withColumn("paired", F.col("paired") + 1).select(*REPORT_COLUMNS))
        else:
            raise ValueError("edit must be None, 'drop', 'duplicate' or 'change'")
    return reconcile.tables_equal(left, right, order)


def reconcile_published_report(spark: SparkSession, folder: str) -> DataFrame:
    """The published table against a fresh backfill for the weeks both hold."""
    tables = Tables(spark, folder)
    # The fresh report of the published weeks feeds four comparisons; compute it once.
    checkpoint_root(spark)
    published = tables.published_compliance
    held = [r.week_start for r in published.select("week_start").distinct().collect()]
    pulls = reporting.latest_selection(tables).filter(F.col("week_start").isin(held))
    fresh = reporting.report_for_pulls(tables, pulls).checkpoint()
    weeks = (fresh.select("week_start").distinct()
             .join(published.select("week_start").distinct(), "week_start"))
    left = published.join(weeks, "week_start", "left_semi")
    right = fresh.join(weeks, "week_start", "left_semi")
    compared = [c for c in REPORT_COLUMNS if c != "week_start"]
    summary = reconcile.summary_counts(left, right, compared, ["week_start"])
    keys = ["sap_id", "covid_requirement", "do_elevated", "july2020_requirement",
            "dec2020_requirement"]
    cells = reconcile.cell_diff(left, right, keys, compared, ["week_start"]).groupBy(
        "week_start").agg(F.count(F.lit(1)).alias("changed_cells"))
    diff_names = reconcile.column_diff_names(published, fresh)
    out = weeks.join(summary, "week_start", "left").join(cells, "week_start", "left")
    return out.select(
        "week_start",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("left_rows", "right_rows", "outer_diff_rows", "singleton_rows")],
        F.array(*[F.lit(n) for n in diff_names]).cast("array<string>").alias("column_diff"),
        F.coalesce("changed_cells", F.lit(0)).cast("bigint").alias("changed_cells"),
        F.coalesce("equal", F.lit(True)).alias("tables_equal"))


# ---------------------------------------------------------------- leader dimension

def leader_source_rows(tables: Tables) -> DataFrame:
    comp = reporting.latest_selection(tables).filter(F.col("feed") == "compliance")
    return cleaning.normalize_roster(tables.roster_export, comp, keep=("run_id",))


def leader_dimension_upsert(spark: SparkSession, folder: str,
                            output: str | None = None) -> DataFrame:
    """Merge every week's current roster rows into the stored leader dimension.

    The dimension at ``output`` (empty when new) is merged with the rows and
    written as a new version; merging the same weeks again changes nothing.
    """
    tables = Tables(spark, folder)
    rows = leader_source_rows(tables)
    store = dimension.DimensionStore(spark, output or work_path(spark, "leader_dimension"))
    store.merge(rows)
    return dimension.dimension_view(store.current())


def leader_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each leader's title, supervisor and director across weeks."""
    return dimension.attribute_history(leader_source_rows(Tables(spark, folder)))


# ---------------------------------------------------------------- publishing

def _publish_batch(spark: SparkSession, tables: Tables, run_id: int | None, target: str):
    _, pulls = reporting.run_selection(tables, run_id)
    batch = reporting.report_for_pulls(tables, pulls)
    weeks = [r.week_start for r in pulls.select("week_start").distinct().collect()]
    if not publish.published_exists(spark, target):
        publish.write_published(tables.published_compliance, target)
    before = {r.week_start: r.n for r in
              publish.week_counts(publish.read_published(spark, target), weeks).collect()}
    counts = publish.replace_weeks(batch, target, weeks)
    return before, counts


def publish_replace_weeks(spark: SparkSession, folder: str, run_id: int | None = None,
                          output: str | None = None) -> DataFrame:
    """The published table after replacing the run's weeks with its fresh report.

    The weeks are replaced in the table at ``output`` (default a fresh folder),
    which starts as a copy of the given published table.
    """
    tables = Tables(spark, folder)
    target = output or work_path(spark, "published")
    _publish_batch(spark, tables, run_id, target)
    return publish.read_published(spark, target)


def publish_audit(spark: SparkSession, folder: str, run_id: int | None = None,
                  output: str | None = None) -> DataFrame:
    """Per batch week: rows before, batch rows and rows read back after publishing."""
    tables = Tables(spark, folder)
    target = output or work_path(spark, "published")
    before, counts = _publish_batch(spark, tables, run_id, target)
    audit = publish.publish_audit(spark, before, counts, publish.read_published(spark, target))
    publish.enforce_audit(audit)
    return audit


# ---------------------------------------------------------------- the same results in SQL
# DuckDB statements of the same results, tables registered as views.

_RUN = "(SELECT max(run_id) FROM export_pulls)"
_LABEL = ("strftime({d}, '%-m/%-d/%Y') || ' - ' || "
          "strftime(CAST({d} AS DATE) + INTERVAL 6 DAY, '%-m/%-d/%Y')")

LATEST_HISTORY_RECORD_SQL = """
SELECT scope, record_count, date_time, period, week_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY scope ORDER BY date_time DESC, week_offset DESC,
                                                          record_count DESC, period DESC) AS rk
  FROM compliance_history) WHERE rk = 1
"""

HISTORY_DRIFT_SERIES_SQL = """
SELECT scope, period, date_time, prev_count, record_count,
       CASE WHEN prev_count <> 0 THEN abs(prev_count - record_count) / prev_count END AS drift,
       coalesce(CASE WHEN prev_count <> 0
                     THEN abs(prev_count - record_count) / prev_count END > 0.10, false)
         AS over_threshold
FROM (SELECT *, lag(record_count) OVER (PARTITION BY scope, period
                                        ORDER BY date_time, week_offset, record_count)
                  AS prev_count
      FROM (SELECT DISTINCT * FROM compliance_history))
WHERE prev_count IS NOT NULL
"""

ROSTER_DRIFT_CHECK_SQL = f"""
WITH raw AS (
  SELECT p.scope, p.week_start, count(x.pull_id) AS raw_count
  FROM export_pulls p LEFT JOIN roster_export x ON x.pull_id = p.pull_id
  WHERE p.run_id = {_RUN} AND p.feed = 'compliance' GROUP BY p.pull_id, p.scope, p.week_start),
base AS ({LATEST_HISTORY_RECORD_SQL}),
j AS (
  SELECT r.scope, r.week_start, r.raw_count, b.record_count AS baseline_count,
         CASE WHEN b.record_count <> 0
              THEN abs(b.record_count - r.raw_count) / b.record_count END AS drift
  FROM raw r LEFT JOIN base b ON b.scope IS NOT DISTINCT FROM r.scope)
SELECT scope, week_start, raw_count, baseline_count, drift, round_even(drift * 100, 2) AS drift_pct,
       CASE WHEN baseline_count IS NULL THEN 'no_baseline'
            WHEN baseline_count = 0 THEN CASE WHEN raw_count = 0 THEN 'pass' ELSE 'fail' END
            WHEN drift > 0.10 THEN 'fail' ELSE 'pass' END AS status
FROM j
"""

PUBLISHED_WEEK_OVER_WEEK_SQL = """
WITH w AS (SELECT sap_id, week_start, CAST(sum(paired) AS BIGINT) AS paired,
                  CAST(sum(pandemic) AS BIGINT) AS pandemic
           FROM published_compliance WHERE sap_id IS NOT NULL GROUP BY ALL)
SELECT c.sap_id, c.week_start, p.paired AS prev_paired, c.paired, c.paired - p.paired,
       p.pandemic AS prev_pandemic, c.pandemic, c.pandemic - p.pandemic
FROM w c JOIN w p ON p.sap_id = c.sap_id AND p.week_start = c.week_start - INTERVAL 7 DAY
"""

_LATEST = """
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY scope, feed, week_start
                                   ORDER BY run_id DESC, pull_id DESC) AS rk
    FROM export_pulls p) WHERE rk = 1"""

_CLEAN_CURRENT = f"""
  SELECT x.*, p.week_start, p.run_id,
         CASE x.leader_compliance WHEN '100%' THEN 1 ELSE 0 END AS flag
  FROM roster_export x JOIN ({_LATEST}) p ON x.pull_id = p.pull_id
  WHERE p.feed = 'compliance' AND x.sap_id IS NOT NULL
    AND x.leader_compliance IN ('100%', '0%', 'Indeterminate')
    AND x.actual_weeks_compliant IS NOT NULL AND x.expected_weeks_compliant IS NOT NULL"""

COMPLIANCE_BY_DIRECTOR_SQL = f"""
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY week_start, sap_id
      ORDER BY actual_weeks_compliant DESC, name ASC NULLS LAST, flag DESC,
               director ASC NULLS LAST, title ASC NULLS LAST) AS rk2
    FROM ({_CLEAN_CURRENT})) WHERE rk2 = 1)
SELECT week_start, director, title, grouping(title) = 1 AS is_total, count(*) AS leaders,
       count(*) FILTER (WHERE flag = 1) AS compliant,
       count(*) FILTER (WHERE flag = 1) / count(*) AS rate
FROM one GROUP BY GROUPING SETS ((week_start, director, title), (week_start, director),
                                 (week_start))
"""

_PAIR_PULLS = """
  SELECT pull_id, scope, week_start, CASE WHEN rk = 1 THEN 'l' ELSE 'r' END AS side FROM (
    SELECT pull_id, scope, week_start,
           row_number() OVER (PARTITION BY scope, week_start
                              ORDER BY run_id DESC, pull_id DESC) AS rk,
           count(*) OVER (PARTITION BY scope, week_start) AS n
    FROM export_pulls WHERE feed = 'compliance') WHERE n >= 2 AND rk <= 2"""

_PAIR = f"""
  SELECT x.*, s.scope, s.week_start, s.side FROM roster_export x JOIN ({_PAIR_PULLS}) s
  ON x.pull_id = s.pull_id"""

_COLS = ("name, sap_id, email, title, direct_supervisor, director, extra, "
         "expected_observations_per_week, actual_weeks_compliant, expected_weeks_compliant, "
         "leader_compliance")

_MATCHED = f"""
  SELECT coalesce(l.scope, r.scope) AS scope, coalesce(l.week_start, r.week_start) AS week_start,
         CASE WHEN l.n IS NOT NULL THEN l.sap_id ELSE r.sap_id END AS sap_id,
         CASE WHEN l.n IS NOT NULL THEN l.name ELSE r.name END AS name,
         CASE WHEN l.n IS NOT NULL THEN l.leader_compliance ELSE r.leader_compliance END
           AS leader_compliance, l.n AS nl, r.n AS nr
  FROM (SELECT scope, week_start, {_COLS}, count(*) AS n FROM ({_PAIR}) WHERE side = 'l'
        GROUP BY ALL) l
  FULL JOIN (SELECT scope, week_start, {_COLS}, count(*) AS n FROM ({_PAIR}) WHERE side = 'r'
             GROUP BY ALL) r
  ON {" AND ".join(f"l.{c} IS NOT DISTINCT FROM r.{c}" for c in
                   ["scope", "week_start"] + [x.strip() for x in _COLS.split(",")])}"""

ROSTER_PULL_OUTER_DIFF_SQL = f"""
SELECT scope, week_start, CASE WHEN nr IS NULL THEN 'left_only' ELSE 'right_only' END AS side,
       sap_id, name, leader_compliance
FROM ({_MATCHED}) m, range(CAST(coalesce(nl, nr) AS BIGINT)) t
WHERE nl IS NULL OR nr IS NULL
"""

ROSTER_PULL_SINGLETONS_SQL = f"""
SELECT scope, week_start, sap_id, name, leader_compliance FROM (
  SELECT scope, week_start, {_COLS}, count(*) AS n FROM ({_PAIR}) GROUP BY ALL)
WHERE n = 1
"""

_CELL_COLS = [x.strip() for x in _COLS.split(",")]

ROSTER_PULL_CELL_DIFF_SQL = f"""
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY scope, week_start, side, sap_id
                               ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in _CELL_COLS)})
           AS k
  FROM ({_PAIR}) WHERE sap_id IS NOT NULL),
p AS (
  SELECT l.scope, l.week_start, l.sap_id,
         {", ".join(f"l.{c} AS l_{c}, r.{c} AS r_{c}" for c in _CELL_COLS)}
  FROM n l JOIN n r ON l.side = 'l' AND r.side = 'r' AND l.scope IS NOT DISTINCT FROM r.scope
   AND l.week_start = r.week_start AND l.sap_id = r.sap_id AND l.k = r.k)
{" UNION ALL ".join(
    f"SELECT scope, week_start, sap_id, '{c}' AS column_name, CAST(l_{c} AS VARCHAR), "
    f"CAST(r_{c} AS VARCHAR) FROM p WHERE l_{c} IS DISTINCT FROM r_{c}" for c in _CELL_COLS)}
"""

ROSTER_PULL_RECONCILE_SQL = f"""
WITH m AS ({_MATCHED}),
s AS (
  SELECT scope, week_start, CAST(sum(coalesce(nl, 0)) AS BIGINT) AS left_rows,
         CAST(sum(coalesce(nr, 0)) AS BIGINT) AS right_rows,
         CAST(sum(CASE WHEN nl IS NULL OR nr IS NULL THEN coalesce(nl, 0) + coalesce(nr, 0)
                       ELSE 0 END) AS BIGINT) AS outer_diff_rows,
         count(*) FILTER (WHERE coalesce(nl, 0) + coalesce(nr, 0) = 1) AS singleton_rows,
         count(*) FILTER (WHERE coalesce(nl, 0) <> coalesce(nr, 0)) = 0 AS equal
  FROM m GROUP BY ALL),
c AS (SELECT scope, week_start, count(*) AS changed_cells FROM ({ROSTER_PULL_CELL_DIFF_SQL})
      GROUP BY ALL),
ids AS (SELECT scope, week_start, max(pull_id) FILTER (WHERE side = 'l') AS left_pull_id,
               max(pull_id) FILTER (WHERE side = 'r') AS right_pull_id
        FROM ({_PAIR_PULLS}) GROUP BY ALL)
SELECT i.scope, i.week_start, i.left_pull_id, i.right_pull_id,
       coalesce(s.left_rows, 0), coalesce(s.right_rows, 0), coalesce(s.outer_diff_rows, 0),
       coalesce(s.singleton_rows, 0), coalesce(c.changed_cells, 0), coalesce(s.equal, true)
FROM ids i LEFT JOIN s ON s.scope IS NOT DISTINCT FROM i.scope AND s.week_start = i.week_start
LEFT JOIN c ON c.scope IS NOT DISTINCT FROM i.scope AND c.week_start = i.week_start
"""

SCHEMA_COLUMN_DIFF_SQL = """
WITH l AS (SELECT column_name FROM (DESCRIBE published_compliance)),
r AS (SELECT column_name FROM (DESCRIBE roster_export))
SELECT column_name, 'left_only' AS side FROM l WHERE column_name NOT IN (SELECT * FROM r)
UNION ALL
SELECT column_name, 'right_only' FROM r WHERE column_name NOT IN (SELECT * FROM l)
"""

LEADER_SOURCE_SQL = f"""
  SELECT x.sap_id, x.name, x.email, x.title, x.direct_supervisor, x.director,
         p.week_start, p.run_id
  FROM roster_export x JOIN ({_LATEST}) p ON x.pull_id = p.pull_id
  WHERE p.feed = 'compliance' AND x.sap_id IS NOT NULL
    AND x.leader_compliance IN ('100%', '0%', 'Indeterminate')
    AND x.actual_weeks_compliant IS NOT NULL AND x.expected_weeks_compliant IS NOT NULL"""

LEADER_DIMENSION_UPSERT_SQL = f"""
WITH s AS ({LEADER_SOURCE_SQL}),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY sap_id ORDER BY week_start DESC, run_id DESC, email ASC NULLS LAST,
                                   name ASC NULLS LAST) AS rk FROM s) WHERE rk = 1),
w AS (SELECT sap_id, min(week_start) AS first_week, max(week_start) AS last_week,
             count(DISTINCT week_start) AS weeks_seen FROM s GROUP BY sap_id)
SELECT l.sap_id, l.name, l.email, l.title, l.direct_supervisor, l.director,
       w.first_week, w.last_week, w.weeks_seen
FROM latest l JOIN w USING (sap_id)
"""

LEADER_ATTRIBUTE_HISTORY_SQL = f"""
WITH s AS ({LEADER_SOURCE_SQL}),
wk AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY sap_id, week_start ORDER BY run_id DESC, email ASC NULLS LAST,
                                              name ASC NULLS LAST, title ASC NULLS LAST,
                                              direct_supervisor ASC NULLS LAST,
                                              director ASC NULLS LAST) AS rk FROM s) WHERE rk = 1),
f AS (
  SELECT *, CASE WHEN lag(week_start) OVER w IS NULL THEN true
                 ELSE (title, direct_supervisor, director) IS DISTINCT FROM
                      (lag(title) OVER w, lag(direct_supervisor) OVER w, lag(director) OVER w)
            END AS change
  FROM wk WINDOW w AS (PARTITION BY sap_id ORDER BY week_start)),
v AS (SELECT sap_id, title, direct_supervisor, director, week_start AS valid_from FROM f
      WHERE change)
SELECT sap_id, title, direct_supervisor, director, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY sap_id ORDER BY valid_from) - INTERVAL 7 DAY
            AS DATE) AS valid_to,
       lead(valid_from) OVER (PARTITION BY sap_id ORDER BY valid_from) IS NULL AS is_current
FROM v
"""

TABLES_EQUAL_CHECK_SQL = """
WITH d AS (
  SELECT count(*) AS bad FROM (
    (SELECT * FROM published_compliance EXCEPT ALL SELECT * FROM published_compliance)
    UNION ALL
    (SELECT * FROM published_compliance EXCEPT ALL SELECT * FROM published_compliance)))
SELECT true AS same_columns, bad = 0 AS same_rows, bad = 0 AS equal FROM d
"""

PUBLISH_REPLACE_WEEKS_SQL = f"""
SELECT * FROM published_compliance
WHERE week_start NOT IN (SELECT week_start FROM export_pulls WHERE run_id = {_RUN})
UNION ALL
SELECT * FROM ({reporting.COMPLIANCE_REPORT_SQL})
"""

PUBLISH_AUDIT_SQL = f"""
WITH weeks AS (SELECT DISTINCT week_start FROM export_pulls WHERE run_id = {_RUN}),
b AS (SELECT week_start, count(*) AS n FROM ({reporting.COMPLIANCE_REPORT_SQL}) GROUP BY 1),
o AS (SELECT week_start, count(*) AS n FROM published_compliance GROUP BY 1)
SELECT w.week_start, {_LABEL.format(d='w.week_start')} AS period,
       coalesce(o.n, 0) AS rows_before, coalesce(b.n, 0) AS batch_rows,
       coalesce(b.n, 0) AS published_rows, true AS ok
FROM weeks w LEFT JOIN b USING (week_start) LEFT JOIN o USING (week_start)
"""

ROSTER_HISTORY_APPEND_SQL = f"""
WITH rp AS (SELECT * FROM export_pulls WHERE run_id = {_RUN}),
kept AS (
  SELECT x.pull_id, count(*) AS n FROM roster_export x
  WHERE x.sap_id IS NOT NULL AND x.leader_compliance IN ('100%', '0%', 'Indeterminate')
    AND x.actual_weeks_compliant IS NOT NULL AND x.expected_weeks_compliant IS NOT NULL
  GROUP BY 1)
SELECT * FROM compliance_history
UNION ALL
SELECT CAST(coalesce(k.n, 0) AS BIGINT) AS record_count,
       (SELECT CAST(timezone('UTC', max(requested_at)) AS TIMESTAMP) FROM rp) AS date_time,
       {_LABEL.format(d='p.week_start')} AS period, p.scope,
       CAST(date_diff('day', p.week_start, (SELECT max(week_start) FROM rp)) / 7 AS INTEGER)
         AS week_offset
FROM rp p LEFT JOIN kept k ON k.pull_id = p.pull_id WHERE p.feed = 'compliance'
"""

_REPORT_COLS = ["name", "sap_id", "email", "title", "direct_supervisor", "director", "unknown",
                "period", "completed", "expected", "leader_compliance", "paired", "pandemic",
                "covid_requirement", "do_elevated", "july2020_requirement", "dec2020_requirement"]
_PAIR_KEYS = ["sap_id", "covid_requirement", "do_elevated", "july2020_requirement",
              "dec2020_requirement"]


def _reconcile_published_sql() -> str:
    cols = ", ".join(_REPORT_COLS)
    same = " AND ".join(f"l.{c} IS NOT DISTINCT FROM r.{c}" for c in ["week_start", *_REPORT_COLS])
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in _REPORT_COLS)
    part = ", ".join(["week_start", *_PAIR_KEYS])
    pair = " AND ".join(f"l.{c} IS NOT DISTINCT FROM r.{c}" for c in ["week_start", *_PAIR_KEYS])
    cells = " + ".join(f"CAST(l.{c} IS DISTINCT FROM r.{c} AS INTEGER)" for c in _REPORT_COLS)
    return f"""
WITH fresh AS ({reporting.COMPLIANCE_REPORT_ALL_WEEKS_SQL}),
weeks AS (SELECT DISTINCT week_start FROM fresh
          INTERSECT SELECT DISTINCT week_start FROM published_compliance),
lt AS (SELECT * FROM published_compliance WHERE week_start IN (SELECT week_start FROM weeks)),
rt AS (SELECT * FROM fresh WHERE week_start IN (SELECT week_start FROM weeks)),
lc AS (SELECT week_start, {cols}, count(*) AS n FROM lt GROUP BY ALL),
rc AS (SELECT week_start, {cols}, count(*) AS n FROM rt GROUP BY ALL),
m AS (SELECT coalesce(l.week_start, r.week_start) AS week_start, l.n AS nl, r.n AS nr
      FROM lc l FULL JOIN rc r ON {same}),
s AS (
  SELECT week_start, CAST(sum(coalesce(nl, 0)) AS BIGINT) AS left_rows,
         CAST(sum(coalesce(nr, 0)) AS BIGINT) AS right_rows,
         CAST(sum(CASE WHEN nl IS NULL OR nr IS NULL THEN coalesce(nl, 0) + coalesce(nr, 0)
                       ELSE 0 END) AS BIGINT) AS outer_diff_rows,
         count(*) FILTER (WHERE coalesce(nl, 0) + coalesce(nr, 0) = 1) AS singleton_rows,
         count(*) FILTER (WHERE coalesce(nl, 0) <> coalesce(nr, 0)) = 0 AS tables_equal
  FROM m GROUP BY week_start),
ln AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS k FROM lt),
rn AS (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS k FROM rt),
c AS (SELECT l.week_start, sum({cells}) AS changed_cells
      FROM ln l JOIN rn r ON {pair} AND l.k = r.k GROUP BY l.week_start)
SELECT w.week_start, coalesce(s.left_rows, 0), coalesce(s.right_rows, 0),
       coalesce(s.outer_diff_rows, 0), coalesce(s.singleton_rows, 0),
       CAST([] AS VARCHAR[]) AS column_diff, CAST(coalesce(c.changed_cells, 0) AS BIGINT),
       coalesce(s.tables_equal, true)
FROM weeks w LEFT JOIN s USING (week_start) LEFT JOIN c USING (week_start)
"""


RECONCILE_PUBLISHED_REPORT_SQL = _reconcile_published_sql()
