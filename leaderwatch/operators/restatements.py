"""How the figures of a week moved from one run to the next.

The runs of a week are numbered. A leader's rows of a week then lie side by side in
one window, where a gap in the numbers tells that the leader left and came back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def week_restatements(roster: DataFrame, obs: DataFrame, pulls: DataFrame) -> DataFrame:
    """One row per week and run that pulled its roster: totals, and changes since the run before.

    ``roster`` holds cleaned rows with week_start and run_id. Observations count for
    a run if they lie in its own pulls and their observer is on its roster.
    """
    weeks = pulls.filter("feed = 'compliance'").select("week_start", "run_id").distinct()
    in_week = Window.partitionBy("week_start").orderBy("run_id")
    runs = weeks.withColumn("_turn", F.row_number().over(in_week)) \
        .withColumn("previous_run_id", F.lag("run_id").over(in_week))
    feeds = pulls.filter("feed in ('paired', 'pandemic')").select("pull_id", "week_start", "run_id", "feed")
    made = obs.filter("observer_employee_id is not null").select("pull_id", F.col("observer_employee_id").alias("sap_id")) \
        .join(feeds, "pull_id").groupBy("week_start", "run_id", "sap_id") \
        .agg(F.count_if(F.col("feed") == "paired").alias("paired"), F.count_if(F.col("feed") == "pandemic").alias("pandemic"))
    leaders = roster.groupBy("week_start", "run_id", "sap_id").agg((F.max("leader_compliance") == 1).alias("_ok")) \
        .join(made, ["week_start", "run_id", "sap_id"], "left").join(runs.drop("previous_run_id"), ["week_start", "run_id"])

    own = Window.partitionBy("week_start", "sap_id").orderBy("_turn")
    stayed = F.coalesce(F.lag("_turn").over(own) == F.col("_turn") - 1, F.lit(False))
    stays = F.coalesce(F.lead("_turn").over(own) == F.col("_turn") + 1, F.lit(False))
    seen = leaders.withColumn("_new", ~stayed).withColumn("_gone", ~stays) \
        .withColumn("_flipped", stayed & (F.lag("_ok").over(own) != F.col("_ok")))
    here = F.struct(F.col("_turn").alias("turn"), F.lit(True).alias("here"))
    later = F.when(F.col("_gone"), F.struct((F.col("_turn") + 1).alias("turn"), F.lit(False).alias("here")))
    events = seen.select("*", F.explode(F.array_compact(F.array(here, later))).alias("_at"))
    is_here = F.col("_at.here")
    number = lambda what, name: F.count_if(what).alias(name)
    summed = events.groupBy("week_start", F.col("_at.turn").alias("_turn")).agg(
        number(is_here, "leaders"), number(is_here & F.col("_ok"), "compliant"),
        F.sum(F.when(is_here, F.col("paired"))).alias("paired"),
        F.sum(F.when(is_here, F.col("pandemic"))).alias("pandemic"),
        number(is_here & F.col("_new"), "new_leaders"), number(~is_here, "gone_leaders"),
        number(is_here & F.col("_flipped"), "flipped_leaders"))
    total = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    change = lambda c: F.when(F.col("previous_run_id").isNotNull(), total(F.col(c))).alias(c)
    return runs.join(summed, ["week_start", "_turn"], "left").select(
        "week_start", "run_id", "previous_run_id",
        *[total(F.col(c)).alias(c) for c in ("leaders", "compliant", "paired", "pandemic")],
        *[change(c) for c in ("new_leaders", "gone_leaders", "flipped_leaders")])
