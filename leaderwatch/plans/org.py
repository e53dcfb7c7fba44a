"""Org-chart jobs: unique names, supervisor lookups, flattening and chain checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import branches, hierarchy, links, names, observations
from ..session import work_path, written
from ..sources.tables import Tables
from . import activity, reporting


def named_org(tables: Tables) -> DataFrame:
    return names.disambiguate_names(tables.org_people)


# ---------------------------------------------------------------- queries

def disambiguate_org_names(spark: SparkSession, folder: str) -> DataFrame:
    """Org rows with name2: repeated title-cased names numbered by user id."""
    return named_org(Tables(spark, folder))


def flag_duplicate_names(spark: SparkSession, folder: str) -> DataFrame:
    """Org rows flagged when their title-cased name repeats, with the ordinal."""
    flagged = names.flag_duplicate_names(Tables(spark, folder).org_people)
    return flagged.select("source_file", "row_pos", "user_id", "titled_name", "dup_name",
                          "dup_ordinal")


def disambiguate_adjacent_names(spark: SparkSession, folder: str) -> DataFrame:
    """The spreadsheet rule: neighbouring equal names numbered within their run."""
    return names.disambiguate_adjacent(Tables(spark, folder).org_people)


def name_suffix_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Disambiguated names that still collide."""
    return names.suffix_collisions(named_org(Tables(spark, folder)))


def title_case_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct roster names and their title-cased form."""
    return names.title_case_names(Tables(spark, folder).roster_export)


def flatten_org_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Level1Supv..Level9Supv for every org row from its stored level."""
    return hierarchy.flatten_hierarchy(named_org(Tables(spark, folder)))


def direct_supervisor_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's supervisor and grand-supervisor by disambiguated name."""
    return hierarchy.supervisor_names(named_org(Tables(spark, folder)))


def org_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Organisation name per org row; '' when missing or blank."""
    tables = Tables(spark, folder)
    return hierarchy.org_name_lookup(tables.org_people, tables.org_lookup)


def org_lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """User ids listed more than once in the organisation lookup."""
    return hierarchy.org_lookup_conflicts(Tables(spark, folder).org_lookup)


def supervisor_span_of_control(spark: SparkSession, folder: str) -> DataFrame:
    """Direct reports per supervisor id and whether the id resolves to a person."""
    return hierarchy.span_of_control(Tables(spark, folder).org_people)


def org_depth_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored level against true chain depth, with broken links and cycles."""
    return hierarchy.depth_check(spark, Tables(spark, folder).org_people)


def org_subtree_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Descendants and subtree observations for every org row."""
    tables = Tables(spark, folder)
    cur = observations.current_values(tables.observations, tables.export_pulls, ["observer_employee_id"])
    counts = (cur.filter(F.col("observer_employee_id").isNotNull())
              .groupBy("observer_employee_id").agg(F.count(F.lit(1)).alias("n")))
    return branches.subtree_activity(tables.org_people, tables.org_linked, counts)


def compliance_by_org_branch(spark: SparkSession, folder: str, unplaced: str | None = None) -> DataFrame:
    """For every manager and week, the share of compliant leaders in their whole branch.

    Each week's roster comes from its current pulls. Leaders without a place in the
    org chart are written to ``unplaced`` (default a fresh folder).
    """
    tables = Tables(spark, folder)
    roster = reporting.cleaned_roster(tables, reporting.latest_selection(tables))
    leaders = written(roster.groupBy("week_start", "sap_id")
                      .agg((F.max("leader_compliance") == 1).alias("compliant")), "leaders")
    found, nowhere = branches.branch_compliance(tables.org_people, tables.org_linked, leaders)
    nowhere.write.mode("overwrite").parquet(unplaced or work_path(spark, "unplaced_leaders"))
    return found


def suggest_org_links(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """A user id for each leader of a run who has no org link, where exactly one person fits."""
    tables = Tables(spark, folder)
    _, pulls = reporting.run_selection(tables, run_id)
    return links.suggest_links(reporting.cleaned_roster(tables, pulls), tables.org_people, tables.org_linked)


def org_name_sheet_check(spark: SparkSession, folder: str, changes: str | None = None) -> DataFrame:
    """Per org sheet, whether the names made unique here agree with those of its own formulas.

    Rows whose two names differ are written to ``changes`` (default a fresh folder).
    """
    both = written(names.compared_names(Tables(spark, folder).org_people), "compared_names")
    both.filter(~F.col("name2").eqNullSafe(F.col("sheet_name2"))) \
        .write.mode("overwrite").parquet(changes or work_path(spark, "changed_names"))
    return names.sheet_check(both)


def build_linked_org_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The finished org table: unique names, organisation, supervisors per level and employee numbers."""
    tables = Tables(spark, folder)
    people = written(named_org(tables), "named_people")
    place = ["source_file", "row_pos"]
    rows = (people.join(hierarchy.org_name_lookup(people, tables.org_lookup).select(*place, "organization_name"), place)
            .join(hierarchy.flatten_hierarchy(people).drop("user_id", "level"), place))
    table = links.with_employee_numbers(rows, tables.org_linked).select(
        *place, "level", "user_id", "name", "name2", "supervisor_user_id", "title", "organization_name",
        *[f"level{n}_supv" for n in range(1, hierarchy.MAX_LEVEL + 1)], "sap_ids")
    target = output or work_path(spark, "linked_org_table")
    table.write.mode("overwrite").parquet(target)
    return spark.read.schema(table.schema).parquet(target)


# ---------------------------------------------------------------- the same results in SQL
# DuckDB statements of the same results, tables registered as views.


def _title_sql(c: str) -> str:
    runs = f"regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)')"
    cased = (f"list_transform({runs}, lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') "
             "THEN upper(x[1]) || lower(x[2:]) ELSE x END)")
    return f"CASE WHEN {c} IS NOT NULL THEN array_to_string({cased}, '') END"


_FLAGGED = f"""
  SELECT *, CASE WHEN titled_name IS NULL THEN false
                 ELSE count(*) OVER (PARTITION BY titled_name) > 1 END AS dup_name,
         CASE WHEN titled_name IS NOT NULL THEN CAST(row_number() OVER (
           PARTITION BY titled_name ORDER BY user_id ASC NULLS LAST, row_pos, source_file) - 1
           AS INTEGER) END AS dup_ordinal
  FROM (SELECT *, {_title_sql('name')} AS titled_name FROM org_people)"""

_NAMED = f"""
  SELECT source_file, row_pos, level, user_id, name,
         CASE WHEN dup_name THEN name || CAST(dup_ordinal + 1 AS VARCHAR) ELSE name END AS name2,
         supervisor_user_id, title
  FROM ({_FLAGGED})"""

FLAG_DUPLICATE_NAMES_SQL = f"""
SELECT source_file, row_pos, user_id, titled_name, dup_name, dup_ordinal FROM ({_FLAGGED})
"""

DISAMBIGUATE_ORG_NAMES_SQL = _NAMED

NAME_SUFFIX_COLLISIONS_SQL = f"""
SELECT name2, count(*) AS rows FROM ({_NAMED}) WHERE name2 IS NOT NULL
GROUP BY name2 HAVING count(*) >= 2
"""

TITLE_CASE_NAMES_SQL = f"""
SELECT name, {_title_sql('name')} AS titled
FROM (SELECT DISTINCT name FROM roster_export WHERE name IS NOT NULL)
"""

DISAMBIGUATE_ADJACENT_NAMES_SQL = """
WITH o AS (
  SELECT source_file, row_pos, name, lower(name) AS k,
         lag(lower(name)) OVER w AS pk, lead(lower(name)) OVER w AS nk,
         row_number() OVER w AS seq
  FROM org_people WINDOW w AS (PARTITION BY source_file ORDER BY row_pos)),
s AS (
  SELECT *, coalesce(k = pk, false) AS same_prev, coalesce(k = nk, false) AS same_next,
         max(CASE WHEN NOT coalesce(k = pk, false) THEN seq END) OVER (
           PARTITION BY source_file ORDER BY row_pos
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_seq
  FROM o)
SELECT source_file, row_pos, name, CAST(seq - start_seq + 1 AS INTEGER) AS qty,
       CASE WHEN same_prev OR same_next THEN 'Y' ELSE 'N' END AS dup,
       CASE WHEN same_prev OR same_next THEN name || CAST(seq - start_seq + 1 AS VARCHAR)
            ELSE name END AS name2
FROM s
"""

_PARENT = """
  SELECT c.source_file, c.row_pos, p.source_file AS p_file, p.row_pos AS p_pos
  FROM org_people c LEFT JOIN (
    SELECT * FROM (SELECT source_file, row_pos, lower(user_id) AS k,
                          row_number() OVER (PARTITION BY lower(user_id)
                                             ORDER BY row_pos, source_file) AS rk
                   FROM org_people WHERE user_id IS NOT NULL) WHERE rk = 1) p
    ON lower(c.supervisor_user_id) = p.k"""

DIRECT_SUPERVISOR_NAMES_SQL = f"""
WITH named AS ({_NAMED}), par AS ({_PARENT})
SELECT o.source_file, o.row_pos, o.user_id, s.name2 AS supervisor_name2,
       g.name2 AS grand_supervisor_name2
FROM org_people o
JOIN par a ON a.source_file = o.source_file AND a.row_pos = o.row_pos
LEFT JOIN named s ON s.source_file = a.p_file AND s.row_pos = a.p_pos
LEFT JOIN par b ON b.source_file = a.p_file AND b.row_pos = a.p_pos
LEFT JOIN named g ON g.source_file = b.p_file AND g.row_pos = b.p_pos
"""

FLATTEN_ORG_HIERARCHY_SQL = f"""
WITH RECURSIVE named AS ({_NAMED}), par AS ({_PARENT}),
chain(source_file, row_pos, step, a_file, a_pos) AS (
  SELECT source_file, row_pos, 1, p_file, p_pos FROM par WHERE p_file IS NOT NULL
  UNION ALL
  SELECT c.source_file, c.row_pos, c.step + 1, p.p_file, p.p_pos
  FROM chain c JOIN par p ON p.source_file = c.a_file AND p.row_pos = c.a_pos
  WHERE p.p_file IS NOT NULL AND c.step < 9),
names AS (
  SELECT c.source_file, c.row_pos, c.step, n.name2
  FROM chain c JOIN named n ON n.source_file = c.a_file AND n.row_pos = c.a_pos),
base AS (SELECT source_file, row_pos, user_id, level,
                least(greatest(level, 0), 9) AS lv FROM org_people),
cells AS (
  SELECT b.source_file, b.row_pos, b.user_id, b.level, k.k,
         CASE WHEN k.k > b.lv THEN '' ELSE n.name2 END AS v
  FROM base b CROSS JOIN (SELECT unnest(range(1, 10)) AS k) k
  LEFT JOIN names n ON n.source_file = b.source_file AND n.row_pos = b.row_pos
                   AND n.step = b.lv - k.k + 1)
SELECT source_file, row_pos, user_id, level,
       max(v) FILTER (WHERE k = 1) AS level1_supv, max(v) FILTER (WHERE k = 2) AS level2_supv,
       max(v) FILTER (WHERE k = 3) AS level3_supv, max(v) FILTER (WHERE k = 4) AS level4_supv,
       max(v) FILTER (WHERE k = 5) AS level5_supv, max(v) FILTER (WHERE k = 6) AS level6_supv,
       max(v) FILTER (WHERE k = 7) AS level7_supv, max(v) FILTER (WHERE k = 8) AS level8_supv,
       max(v) FILTER (WHERE k = 9) AS level9_supv
FROM cells GROUP BY source_file, row_pos, user_id, level
"""

ORG_NAME_LOOKUP_SQL = """
SELECT o.source_file, o.row_pos, o.user_id,
       CASE WHEN l.org_name IS NULL OR l.org_name = '' THEN '' ELSE l.org_name END
         AS organization_name
FROM org_people o LEFT JOIN (
  SELECT * FROM (SELECT lower(user_id) AS k, org_name,
                        row_number() OVER (PARTITION BY lower(user_id) ORDER BY row_pos) AS rk
                 FROM org_lookup WHERE user_id IS NOT NULL) WHERE rk = 1) l
  ON lower(o.user_id) = l.k
"""

ORG_LOOKUP_CONFLICTS_SQL = """
SELECT user_key, count(*) AS rows, count(DISTINCT coalesce(org_name, '')) AS names,
       arg_min(org_name, row_pos) AS first_org_name
FROM (SELECT lower(user_id) AS user_key, org_name, row_pos FROM org_lookup
      WHERE user_id IS NOT NULL)
GROUP BY user_key HAVING count(*) >= 2
"""

SUPERVISOR_SPAN_OF_CONTROL_SQL = """
SELECT r.supervisor_key, r.direct_reports, p.k IS NOT NULL AS resolved
FROM (SELECT upper(supervisor_user_id) AS supervisor_key, count(*) AS direct_reports
      FROM org_people WHERE supervisor_user_id IS NOT NULL GROUP BY 1) r
LEFT JOIN (SELECT DISTINCT upper(user_id) AS k FROM org_people WHERE user_id IS NOT NULL) p
  ON p.k = r.supervisor_key
"""

_WALK = f"""
  par AS ({_PARENT}),
  walk(source_file, row_pos, cur_file, cur_pos, step, seen, cyc) AS (
    SELECT source_file, row_pos, source_file, row_pos, 0,
           [struct_pack(f := source_file, p := row_pos)], false FROM org_people
    UNION ALL
    SELECT w.source_file, w.row_pos, p.p_file, p.p_pos, w.step + 1,
           list_append(w.seen, struct_pack(f := p.p_file, p := p.p_pos)),
           list_contains(w.seen, struct_pack(f := p.p_file, p := p.p_pos))
    FROM walk w JOIN par p ON p.source_file = w.cur_file AND p.row_pos = w.cur_pos
    WHERE p.p_file IS NOT NULL AND NOT w.cyc)"""

ORG_DEPTH_CHECK_SQL = f"""
WITH RECURSIVE {_WALK},
ends AS (
  SELECT source_file, row_pos, bool_or(cyc) AS cyc, max(step) AS depth,
         arg_max(cur_file, step) AS top_file, arg_max(cur_pos, step) AS top_pos
  FROM walk GROUP BY source_file, row_pos)
SELECT o.source_file, o.row_pos, o.user_id, o.level,
       CASE WHEN e.cyc THEN NULL ELSE CAST(e.depth AS INTEGER) END AS true_depth,
       CASE WHEN e.cyc THEN 'cycle' WHEN t.supervisor_user_id IS NOT NULL THEN 'broken'
            ELSE 'ok' END AS status,
       coalesce(o.level = CASE WHEN e.cyc THEN NULL ELSE e.depth END, false) AS level_matches
FROM org_people o JOIN ends e ON e.source_file = o.source_file AND e.row_pos = o.row_pos
LEFT JOIN org_people t ON t.source_file = e.top_file AND t.row_pos = e.top_pos
"""

ORG_SUBTREE_ACTIVITY_SQL = f"""
WITH RECURSIVE {_WALK},
anc AS (
  SELECT DISTINCT source_file, row_pos, cur_file AS a_file, cur_pos AS a_pos FROM walk
  WHERE step > 0 AND NOT (cur_file = source_file AND cur_pos = row_pos)),
cur AS ({activity.CURATED_SQL}),
obs AS (SELECT observer_employee_id, count(*) AS n FROM cur
        WHERE observer_employee_id IS NOT NULL GROUP BY 1),
mapped AS (
  SELECT DISTINCT g.sapid AS observer, o.source_file, o.row_pos
  FROM org_linked g JOIN org_people o ON lower(g.user_id) = lower(o.user_id)
  WHERE g.user_id IS NOT NULL),
reach AS (
  SELECT DISTINCT observer, a_file, a_pos FROM (
    SELECT observer, source_file AS a_file, row_pos AS a_pos FROM mapped
    UNION ALL
    SELECT m.observer, a.a_file, a.a_pos FROM mapped m
    JOIN anc a ON a.source_file = m.source_file AND a.row_pos = m.row_pos)),
act AS (
  SELECT r.a_file, r.a_pos, sum(b.n) AS n FROM reach r
  JOIN obs b ON b.observer_employee_id = r.observer GROUP BY 1, 2),
des AS (SELECT a_file, a_pos, count(*) AS n FROM anc GROUP BY 1, 2)
SELECT o.source_file, o.row_pos, o.user_id, CAST(coalesce(d.n, 0) AS BIGINT) AS descendants,
       CAST(coalesce(a.n, 0) AS BIGINT) AS subtree_observations
FROM org_people o
LEFT JOIN des d ON d.a_file = o.source_file AND d.a_pos = o.row_pos
LEFT JOIN act a ON a.a_file = o.source_file AND a.a_pos = o.row_pos
"""

COMPLIANCE_BY_ORG_BRANCH_SQL = f"""
WITH RECURSIVE {_WALK},
cur AS (SELECT * FROM (SELECT *, row_number() OVER (
          PARTITION BY scope, week_start ORDER BY run_id DESC, pull_id DESC) AS rk
        FROM export_pulls WHERE feed = 'compliance') WHERE rk = 1),
leaders AS (
  SELECT p.week_start, x.sap_id, max(x.leader_compliance = '100%') AS ok
  FROM roster_export x JOIN cur p ON x.pull_id = p.pull_id
  WHERE x.sap_id IS NOT NULL AND x.leader_compliance IN ('100%', '0%', 'Indeterminate')
    AND x.actual_weeks_compliant IS NOT NULL AND x.expected_weeks_compliant IS NOT NULL
  GROUP BY ALL),
held AS (
  SELECT DISTINCT w.cur_file AS source_file, w.cur_pos AS row_pos, g.sapid
  FROM walk w JOIN org_people o ON o.source_file = w.source_file AND o.row_pos = w.row_pos
  JOIN org_linked g ON lower(g.user_id) = lower(o.user_id))
SELECT o.source_file, o.row_pos, l.week_start, o.user_id, count(*) AS leaders,
       count(*) FILTER (WHERE l.ok) AS compliant, count(*) FILTER (WHERE l.ok) / count(*) AS rate
FROM org_people o JOIN held h ON h.source_file = o.source_file AND h.row_pos = o.row_pos
JOIN leaders l ON l.sap_id = h.sapid
GROUP BY ALL
"""

SUGGEST_ORG_LINKS_SQL = f"""
WITH par AS ({_PARENT}),
leaders AS (
  SELECT DISTINCT x.sap_id, lower(trim(x.name)) AS name, lower(trim(x.title)) AS title,
         lower(trim(x.direct_supervisor)) AS boss
  FROM roster_export x JOIN export_pulls p ON x.pull_id = p.pull_id
  WHERE p.feed = 'compliance' AND p.run_id = (SELECT max(run_id) FROM export_pulls)
    AND x.sap_id IS NOT NULL AND x.leader_compliance IN ('100%', '0%', 'Indeterminate')
    AND x.actual_weeks_compliant IS NOT NULL AND x.expected_weeks_compliant IS NOT NULL
    AND x.sap_id NOT IN (SELECT sapid FROM org_linked WHERE user_id IS NOT NULL)),
people AS (
  SELECT upper(o.user_id) AS user_id, lower(trim(o.name)) AS name, lower(trim(o.title)) AS title,
         lower(trim(b.name)) AS boss
  FROM org_people o JOIN par p ON p.source_file = o.source_file AND p.row_pos = o.row_pos
  JOIN org_people b ON b.source_file = p.p_file AND b.row_pos = p.p_pos
  WHERE lower(o.user_id) NOT IN (SELECT lower(user_id) FROM org_linked WHERE user_id IS NOT NULL)),
fits AS (
  SELECT l.sap_id, count(DISTINCT p.user_id) AS candidates, min(p.user_id) AS user_id
  FROM leaders l LEFT JOIN people p USING (name, title, boss) GROUP BY l.sap_id),
chosen AS (SELECT sap_id, candidates, CASE WHEN candidates = 1 THEN user_id END AS user_id FROM fits)
SELECT sap_id, candidates, user_id,
       user_id IS NOT NULL AND count(*) OVER (PARTITION BY user_id) > 1 AS contested
FROM chosen
"""

ORG_NAME_SHEET_CHECK_SQL = f"""
WITH both_names AS (
  SELECT a.source_file, a.row_pos, a.name2, b.name2 AS sheet
  FROM ({_NAMED}) a JOIN ({DISAMBIGUATE_ADJACENT_NAMES_SQL}) b
    ON a.source_file = b.source_file AND a.row_pos = b.row_pos)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE name2 IS DISTINCT FROM sheet) AS changed,
       min(row_pos) FILTER (WHERE name2 IS DISTINCT FROM sheet) AS first_changed_row,
       list_sort(list(coalesce('.' || name2, ''))) = list_sort(list(coalesce('.' || sheet, ''))) AS same_names,
       count(*) FILTER (WHERE name2 IS DISTINCT FROM sheet) = 0 AS same_order
FROM both_names GROUP BY source_file
"""

BUILD_LINKED_ORG_TABLE_SQL = f"""
SELECT n.source_file, n.row_pos, n.level, n.user_id, n.name, n.name2, n.supervisor_user_id, n.title, l.organization_name,
       f.level1_supv, f.level2_supv, f.level3_supv, f.level4_supv, f.level5_supv, f.level6_supv, f.level7_supv,
       f.level8_supv, f.level9_supv, coalesce(k.sap_ids, [])
FROM ({_NAMED}) n JOIN ({ORG_NAME_LOOKUP_SQL}) l USING (source_file, row_pos)
JOIN ({FLATTEN_ORG_HIERARCHY_SQL}) f USING (source_file, row_pos)
LEFT JOIN (SELECT lower(user_id) AS u, list_sort(list(DISTINCT sapid)) AS sap_ids FROM org_linked
           WHERE user_id IS NOT NULL AND sapid IS NOT NULL GROUP BY ALL) k ON k.u = lower(n.user_id)
"""
