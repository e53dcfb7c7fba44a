"""Next week's observations: the workers of a site who went unobserved longest, dealt to its leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import number_within_groups, running_totals


def last_sites(rows: DataFrame, person: str) -> DataFrame:
    """Each person's last known site, and the day of their last observation; people without a site are left out."""
    latest = F.when(F.col("site_code").isNotNull(), F.struct("observed_at", "obs_id"))
    return (rows.filter(F.col(person).isNotNull()).groupBy(person)
            .agg(F.max_by("site_code", latest).alias("site_code"), F.to_date(F.max("observed_at")).alias("last_day"))
            .filter(F.col("site_code").isNotNull()))


def plan_observations(leaders: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per worker to observe, with the leader who takes them.

    ``leaders`` has sap_id and expected_per_week; ``rows`` are current observations.
    Leaders take places in their site's queue by running totals of what is expected of
    them. Each taken place is a row of its own that finds its worker by number, so even a
    site with a third of all people is spread over many tasks.
    """
    workers = last_sites(rows, "observed_employee_id").join(
        leaders.select(F.col("sap_id").alias("observed_employee_id")), "observed_employee_id", "left_anti")
    queue = number_within_groups(workers, ["site_code"], ["last_day", "observed_employee_id"], "turn", "_waiting")
    lengths = workers.groupBy("site_code").agg(F.count(F.lit(1)).alias("_waiting"))
    placed = leaders.filter("expected_per_week >= 1").join(
        last_sites(rows, "observer_employee_id").withColumnRenamed("observer_employee_id", "sap_id"), "sap_id")
    # No leader can take more than their whole queue.
    asked = placed.join(lengths, "site_code").select(
        "site_code", "sap_id", "_waiting", F.least("expected_per_week", "_waiting").alias("_quota"))
    summed = running_totals(asked, ["site_code", "sap_id"], "_quota", "_before")
    first = summed.groupBy("site_code").agg(F.min("_before").alias("_first"))
    start = F.col("_before") - F.col("_first") + 1
    taken = (summed.join(first, "site_code").withColumn("_start", start).filter("_start <= _waiting")
             .select("site_code", "sap_id", F.explode(F.sequence(
                 "_start", F.least(F.col("_start") + F.col("_quota") - 1, F.col("_waiting")))).alias("turn")))
    return queue.withColumn("turn", F.col("turn").cast("bigint")).join(taken, ["site_code", "turn"]) \
        .select("site_code", "turn", "observed_employee_id", "last_day", "sap_id")
