"""Observation exports: one current row per observation, validity rules, repeats.

An observation lands in every pull of its week that ran after it was
submitted, so most obs_ids appear two or three times. The curated table keeps
the copy from the latest pull; later jobs read that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_wallclock_as_instant
from ..functions.text import row_digest
from ..session import written
from ..sources.manifest import FEED_QUESTIONNAIRE
from ..sources.tables import SCHEMAS

OBSERVATION_COLUMNS = [f.name for f in SCHEMAS["observations"].fields]
CURATED_COLUMNS = ["obs_id", "feed", "week_start", "pull_id", "questionnaire_id",
                   "observation_type", "observed_at", "submitted_at", "observer_employee_id",
                   "observer_name", "observed_employee_id", "site_code", "work_group", "task",
                   "crew_size", "safe_count", "at_risk_count", "comments", "answers",
                   "pull_copies"]
# Columns that break remaining ties between copies of one observation.
TIE_BREAK_COLUMNS = ["source_file", "questionnaire_id", "observation_type", "observed_at",
                     "observer_employee_id", "observer_name", "observed_employee_id",
                     "site_code", "work_group", "task", "crew_size", "safe_count",
                     "at_risk_count", "answers"]
# The only observation type the exports should carry.
EXPECTED_OBSERVATION_TYPE = "employee-performing-observation"


def curate_observations(obs: DataFrame, pulls: DataFrame) -> DataFrame:
    """One row per obs_id, taken from the latest pull that contains it.

    Latest means largest run_id, then pull_id. Within that pull, the row with
    the latest submitted_at wins, then the smallest comments (nulls last),
    then the copy with the fewest nulls and the smallest remaining values.
    pull_copies counts the obs_id's rows over all pulls, repeats included.
    feed, week_start and scope come from the chosen pull.
    """
    tags = pulls.select("pull_id", "run_id", "feed", "week_start", "scope")
    tagged = obs.join(tags, "pull_id", "left")
    order = [F.desc_nulls_last("run_id"), F.desc("pull_id"), F.desc("submitted_at"),
             F.asc_nulls_last("comments")]
    # Copies still tied differ only in other columns: keep the most complete
    # copy, then the smallest values in a fixed column order (nulls last).
    nulls = sum(F.col(c).isNull().cast("int") for c in TIE_BREAK_COLUMNS)
    order += [F.asc(nulls)] + [F.asc_nulls_last(c) for c in TIE_BREAK_COLUMNS]
    # A row_number filter lets Spark keep one row per obs_id within each map
    # task before the shuffle; obs_id groups are a handful of copies.
    w = Window.partitionBy("obs_id").orderBy(*order)
    chosen = tagged.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    copies = obs.groupBy("obs_id").agg(F.count(F.lit(1)).alias("pull_copies"))
    return chosen.join(copies, "obs_id").select(*CURATED_COLUMNS, "scope")


def current_values(obs: DataFrame, pulls: DataFrame, columns: Sequence[str]) -> DataFrame:
    """obs_id, feed, week_start, scope and ``columns`` of :func:`curate_observations`.

    Only these columns are read and moved. Copies within the latest pull nearly
    always agree in them; the few observations whose copies don't are looked up
    in the full curation, which compares every column.
    """
    columns = [c for c in columns if c not in ("obs_id", "submitted_at")]
    rows = obs.select("obs_id", "pull_id", "submitted_at", *columns).join(
        pulls.select("pull_id", "run_id", "feed", "week_start", "scope"), "pull_id", "left")
    newest = Window.partitionBy("obs_id").orderBy(
        F.desc_nulls_last("run_id"), F.desc("pull_id"), F.desc("submitted_at"))
    out = ["obs_id", "feed", "week_start", "scope", "submitted_at", *columns]
    latest = rows.withColumn("_rank", F.rank().over(newest)).filter("_rank = 1").select(*out).distinct()
    counted = latest.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("obs_id")))
    unclear = written(counted.filter("_n > 1").select("obs_id").distinct(), "unclear_observations")
    if unclear.isEmpty():
        return latest
    compared = curate_observations(obs.join(unclear, "obs_id", "left_semi"), pulls).select(*out)
    return latest.join(unclear, "obs_id", "left_anti").unionByName(compared)


def observation_quarantine(obs: DataFrame, pulls: DataFrame) -> DataFrame:
    """One row per (landed row, broken rule); repeats are kept.

    Rules: null_observer, submitted_before_observed, wrong_questionnaire,
    bad_type, negative_count and outside_week. Nulls other than the observer
    break no rule.
    """
    tags = pulls.select("pull_id", "feed", "week_start", "week_end")
    tagged = obs.join(tags, "pull_id", "left")
    expected_q = F.lit(None).cast("int")
    for feed, q in FEED_QUESTIONNAIRE.items():
        expected_q = F.when(F.col("feed") == feed, F.lit(q)).otherwise(expected_q)
    observed_date = F.to_date("observed_at")
    rules = [
        ("null_observer", F.col("observer_employee_id").isNull()),
        ("submitted_before_observed",
         F.col("submitted_at") < utc_wallclock_as_instant("observed_at")),
        ("wrong_questionnaire", F.col("questionnaire_id") != expected_q),
        ("bad_type", F.col("observation_type") != F.lit(EXPECTED_OBSERVATION_TYPE)),
        ("negative_count", (F.col("safe_count") < 0) | (F.col("at_risk_count") < 0)
         | (F.col("crew_size") < 0)),
        ("outside_week", (observed_date < F.col("week_start"))
         | (observed_date > F.col("week_end"))),
    ]
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull())
    return (tagged.select("obs_id", "pull_id", F.explode(broken).alias("rule")))


def duplicate_observation_rows(obs: DataFrame) -> DataFrame:
    """Export lines repeated verbatim: groups of identical whole rows, with copies.

    Rows are compared by their digests, so that whole rows needn't be moved.
    """
    digest = row_digest(obs.select(*OBSERVATION_COLUMNS)).alias("_row")
    return (obs.groupBy("pull_id", "obs_id", digest).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select("pull_id", "obs_id", "copies"))
