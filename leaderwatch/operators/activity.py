"""Observation activity: weekly counts, leaderboards, mixes, anomalies, sketches.

All functions read the curated table (one row per obs_id, see
``observations.curate_observations``), so "distinct obs_ids" is a row count.
Aggregations are written so that partial aggregation runs before each
shuffle: a coordinator with a tenth of all rows is combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import (hours_between, period_label, to_local_time,
                               utc_wallclock_as_instant, week_calendar, week_monday)



def observation_week_labels(curated: DataFrame) -> DataFrame:
    """Each observation's Monday-to-Sunday week, its label and local submission time."""
    local = to_local_time("submitted_at")
    return curated.select(
        "obs_id",
        week_monday("observed_at").alias("obs_week_start"),
        period_label(week_monday("observed_at")).alias("period"),
        local.alias("submitted_local"),
        F.to_date(local).alias("submitted_local_date"),
        hours_between("submitted_at", utc_wallclock_as_instant("observed_at")).alias("lag_hours"))


def observer_weekly_counts(curated: DataFrame) -> DataFrame:
    """Observations per (observer, feed, week) and the trailing four-week mean.

    The mean divides by 4 and counts absent weeks as 0. Each week's count is
    sent to itself and the three following weeks, then summed: no window
    over an observer's whole history is needed.
    """
    counts = (curated.filter(F.col("observer_employee_id").isNotNull())
              .groupBy("observer_employee_id", "feed", "week_start")
              .agg(F.count(F.lit(1)).alias("observations")))
    spread = counts.select(
        "observer_employee_id", "feed",
        F.explode(F.array(*[F.date_add("week_start", 7 * k) for k in range(4)])).alias("week_start"),
        "observations")
    trailing = (spread.groupBy("observer_employee_id", "feed", "week_start")
                .agg((F.sum("observations") / 4.0).alias("avg_4wk")))
    return counts.join(trailing, ["observer_employee_id", "feed", "week_start"], "left")


def top_observers(curated: DataFrame, k: int = 10) -> DataFrame:
    """The k most active observers per (scope, week); ties by observer id."""
    counts = (curated.filter(F.col("observer_employee_id").isNotNull())
              .groupBy("scope", "week_start", "observer_employee_id")
              .agg(F.count(F.lit(1)).alias("observations")))
    w = Window.partitionBy("scope", "week_start").orderBy(
        F.desc("observations"), F.asc("observer_employee_id"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("scope", "week_start", F.col("rank").cast("int"), "observer_employee_id",
                    "observations"))


def site_risk_summary(curated: DataFrame) -> DataFrame:
    """Safe and at-risk behaviour per (site, week) and the at-risk share."""
    out = (curated.groupBy("site_code", "week_start")
           .agg(F.count(F.lit(1)).alias("observations"),
                F.coalesce(F.sum("safe_count"), F.lit(0)).cast("bigint").alias("safe"),
                F.coalesce(F.sum("at_risk_count"), F.lit(0)).cast("bigint").alias("at_risk")))
    total = F.col("safe") + F.col("at_risk")
    return out.withColumn("at_risk_share",
                          F.when(total != 0, F.col("at_risk") / total).cast("double"))


def answer_breakdown(curated: DataFrame) -> DataFrame:
    """Answers per (feed, question, value): elements and distinct observations.

    Each element is listed once as an answer, and each different one of an
    observation once more for the observation. So no observation is grouped.
    """
    listed = F.concat(F.transform("answers", lambda a: F.struct(a.alias("a"), F.lit(False).alias("once"))),
                      F.transform(F.array_distinct("answers"), lambda a: F.struct(a.alias("a"), F.lit(True).alias("once"))))
    counts = (curated.select("feed", F.explode(listed).alias("e")).select("feed", "e.a", "e.once")
              .filter(F.col("a").isNotNull()).groupBy("feed", "a")
              .agg(F.count_if(~F.col("once")).alias("answers"), F.count_if("once").alias("observations")))
    pos = F.instr("a", ":")
    return counts.select(
        "feed",
        F.when(pos > 0, F.substring("a", F.lit(1), pos - 1)).otherwise(F.col("a")).alias("question"),
        F.when(pos > 0, F.substring("a", pos + 1, F.lit(1 << 30))).alias("value"),
        "answers", "observations")


def feed_window_counts(curated: DataFrame, as_of: dt.date, weeks: int = 3) -> DataFrame:
    """Distinct observations per (week_offset, feed, observer) by observation time.

    The weeks are the calendar's: as_of's week and the ``weeks - 1`` before.
    The bounds are on the raw timestamp, so a stored curated table is read only
    where they can hold.
    """
    this_monday = as_of - dt.timedelta(days=as_of.weekday())
    first = this_monday - dt.timedelta(days=7 * (weeks - 1))
    end = this_monday + dt.timedelta(days=7)
    lo = dt.datetime.combine(first, dt.time())
    hi = dt.datetime.combine(end, dt.time())
    rows = curated.filter((F.col("observed_at") >= F.lit(lo).cast("timestamp_ntz"))
                          & (F.col("observed_at") < F.lit(hi).cast("timestamp_ntz")))
    counts = (rows.groupBy(week_monday("observed_at").alias("week_start"), "feed", "observer_employee_id")
              .agg(F.count(F.lit(1)).alias("observations")))
    weeks = week_calendar(curated.sparkSession, as_of, weeks).select("week_offset", "week_start")
    return counts.join(weeks, "week_start").select(
        "week_offset", "week_start", "feed", "observer_employee_id", "observations")


def observer_feed_mix(curated: DataFrame) -> DataFrame:
    """Per observer: paired and pandemic observations, share and active weeks."""
    weekly = (curated.filter(F.col("observer_employee_id").isNotNull())
              .groupBy("observer_employee_id", "week_start")
              .agg(F.count_if(F.col("feed") == "paired").alias("p"),
                   F.count_if(F.col("feed") == "pandemic").alias("v")))
    out = (weekly.groupBy("observer_employee_id")
           .agg(F.sum("p").cast("bigint").alias("paired"),
                F.sum("v").cast("bigint").alias("pandemic"),
                F.count_if(F.col("week_start").isNotNull()).alias("weeks_active")))
    total = F.col("paired") + F.col("pandemic")
    return out.select("observer_employee_id", "paired", "pandemic", total.alias("total"),
                      F.when(total != 0, F.col("pandemic") / total).alias("pandemic_share"),
                      "weeks_active")


def volume_anomalies(weekly_counts: DataFrame, min_weeks: int = 4,
                     sigmas: float = 3.0) -> DataFrame:
    """Observer-weeks far above the observer's own mean (population stddev)."""
    per_week = (weekly_counts.groupBy("observer_employee_id", "week_start")
                .agg(F.sum("observations").cast("bigint").alias("observations")))
    stats = (per_week.groupBy("observer_employee_id")
             .agg(F.count(F.lit(1)).alias("_weeks"), F.avg("observations").alias("mean"),
                  F.stddev_pop("observations").alias("stddev"))
             .filter(F.col("_weeks") >= min_weeks))
    return (per_week.join(stats, "observer_employee_id")
            .filter(F.col("observations") > F.col("mean") + sigmas * F.col("stddev"))
            .select("observer_employee_id", "week_start", "observations", "mean", "stddev",
                    ((F.col("observations") - F.col("mean")) / F.col("stddev")).alias("z")))


def approx_distinct(value: str, precision: int = 13) -> Column:
    """Estimated number of distinct non-null values, from one mergeable sketch per group.

    The standard error is about 1.04 / sqrt(2 ** precision), 1.2 percent by
    default. Groups of some hundred values are counted exactly, since the
    sketch still lists them.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, precision)), F.lit(0)).cast("bigint")


def distinct_workers_approx(curated: DataFrame) -> DataFrame:
    """Estimated distinct observed employees per (observer, week)."""
    return (curated.filter(F.col("observer_employee_id").isNotNull() & F.col("observed_employee_id").isNotNull())
            .groupBy("observer_employee_id", "week_start")
            .agg(approx_distinct("observed_employee_id").alias("distinct_workers")))


def active_observers_approx(obs: DataFrame, pulls: DataFrame) -> DataFrame:
    """Estimated distinct observers per (scope, week) over raw landed rows."""
    return (obs.select("pull_id", "observer_employee_id")
            .join(pulls.select("pull_id", "scope", "week_start"), "pull_id")
            .groupBy("scope", "week_start")
            .agg(approx_distinct("observer_employee_id").alias("active_observers")))


def lag_quantiles_approx(curated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of submission lag per (scope, feed)."""
    lag = hours_between("submitted_at", utc_wallclock_as_instant("observed_at"))
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    out = curated.groupBy("scope", "feed").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("scope", "feed", "n", F.col("_q")[0].alias("p50_lag_hours"),
                      F.col("_q")[1].alias("p90_lag_hours"), F.col("_q")[2].alias("p99_lag_hours"))


def sample_observations(curated: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample decided by a hash of (seed, obs_id) alone."""
    bits = F.xxhash64(F.lit(seed), F.col("obs_id")).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / float(1 << 53)
    return (curated.filter(u < F.lit(fraction))
            .select("obs_id", "feed", "week_start", "observer_employee_id", "comments"))


def observation_target_gap(raw_roster: DataFrame, curated: DataFrame) -> DataFrame:
    """Observations made per leader-week against the number expected per week.

    ``raw_roster`` is roster rows of each week's current compliance pulls,
    tagged with week_start.
    """
    leaders = (raw_roster.filter(F.col("sap_id").isNotNull())
               .groupBy("week_start", "sap_id")
               .agg(F.max("expected_observations_per_week").alias("expected_per_week")))
    made = (curated.filter(F.col("observer_employee_id").isNotNull())
            .groupBy("week_start", F.col("observer_employee_id").alias("sap_id"))
            .agg(F.count(F.lit(1)).alias("made")))
    out = leaders.join(made, ["week_start", "sap_id"], "left").withColumn(
        "made", F.coalesce("made", F.lit(0)).cast("bigint"))
    return out.select("week_start", "sap_id", "expected_per_week", "made",
                      (F.col("made") >= F.col("expected_per_week")).alias("met"))


def late_observations(obs: DataFrame, pulls: DataFrame, current: DataFrame) -> DataFrame:
    """Per (scope, feed, week): observations, those first landing late, those never current.

    ``current`` is the current pull per triple (see ``manifest.latest_pulls``).
    An observation belongs to the triple of the first pull holding it
    (smallest run_id, then pull_id).
    """
    triple = ["scope", "feed", "week_start"]
    cur = current.select(F.col("pull_id").alias("pull_id"), F.lit(True).alias("_is_current"))
    tags = pulls.select("pull_id", "run_id", *triple).join(cur, "pull_id", "left")
    per_triple = (obs.select("obs_id", "pull_id").join(tags, "pull_id")
                  .groupBy("obs_id", *triple)
                  .agg(F.min("run_id").alias("_run"), F.min("pull_id").alias("_pull"),
                       F.max(F.coalesce("_is_current", F.lit(False))).alias("_in")))
    first = per_triple.groupBy("obs_id").agg(F.min_by(
        F.struct(*triple, "_run", "_in"), F.struct("_run", "_pull")).alias("f"))
    firsts = first.select(*[F.col("f")[c].alias(c) for c in triple],
                          F.col("f._run").alias("_run"), F.col("f._in").alias("_in"))
    first_runs = (pulls.groupBy(*triple).agg(F.min("run_id").alias("_first_run"))
                  .select(*[F.col(c).alias(f"_k_{c}") for c in triple], "_first_run"))
    joined = firsts.join(first_runs, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in triple],
                         "left")
    return (joined.groupBy(*triple)
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count_if(F.col("_run") > F.col("_first_run")).alias("late"),
                 F.count_if(~F.col("_in")).alias("never_in_latest")))
