"""Suggested org links for leaders whose employee number has no user id yet.

A person of the org chart fits a leader if their name, title and supervisor's
name agree in one of the leader's roster rows. A common name could make very many
pairs, so leaders with the same descriptions form one class, and so do people with
the same descriptions; only classes are matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hierarchy import parent_edges
from .joins import left_join_keyed


def comparable(c: str) -> Column:
    """Text without outer white space and case; accents and inner spaces stay."""
    return F.lower(F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def _classes(rows: DataFrame, who: str, name: str, title: str, supervisor: str) -> DataFrame:
    """(who, said): everything that is said about each person, as a sorted list of descriptions."""
    said = F.when(F.col(name).isNotNull() & F.col(title).isNotNull() & F.col(supervisor).isNotNull(),
                  F.struct(comparable(name).alias("name"), comparable(title).alias("title"),
                           comparable(supervisor).alias("supervisor")))
    return rows.groupBy(who).agg(F.sort_array(F.collect_set(said)).alias("said"))


def unlinked_people(org: DataFrame, org_linked: DataFrame) -> DataFrame:
    """Org rows, with their supervisor's plain name, whose user_id no link holds, ignoring case."""
    linked = org_linked.filter("user_id is not null").select(F.lower("user_id").alias("_linked")).distinct()
    rows = parent_edges(org)
    bosses = rows.select(F.col("_id").alias("_pid"), F.col("name").alias("supervisor"))
    return rows.filter("user_id is not null and _pid is not null").join(bosses, "_pid") \
        .join(linked, F.lower("user_id") == F.col("_linked"), "left_anti") \
        .select(F.upper("user_id").alias("user_id"), "name", "title", "supervisor")


def suggest_links(roster: DataFrame, org: DataFrame, org_linked: DataFrame) -> DataFrame:
    """One row per leader of ``roster`` without a link: how many people fit, and who if it is one.

    contested tells that the same user_id is suggested for another leader too.
    """
    linked = org_linked.filter("user_id is not null").select(F.col("sapid").alias("sap_id")).distinct()
    leaders = _classes(roster.join(linked, "sap_id", "left_anti"), "sap_id", "name", "title", "direct_supervisor")
    people = _classes(unlinked_people(org, org_linked), "user_id", "name", "title", "supervisor") \
        .groupBy("said").agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("user_id"))
    wanted = leaders.groupBy("said").agg(F.count(F.lit(1)).alias("leaders"))
    pairs = wanted.select(F.col("said").alias("_wanted"), "leaders", F.explode("said").alias("_one")) \
        .join(people.select(F.col("said").alias("_found"), "n", "user_id", F.explode("said").alias("_one")), "_one") \
        .drop("_one").distinct()
    fits = pairs.groupBy("_wanted", "leaders").agg(F.sum("n").alias("candidates"), F.min("user_id").alias("_user")) \
        .withColumn("user_id", F.when(F.col("candidates") == 1, F.col("_user")))
    rivals = fits.filter("user_id is not null").groupBy("user_id").agg((F.sum("leaders") > 1).alias("_contested"))
    found = fits.join(rivals, "user_id", "left").select(F.col("_wanted").alias("said"), "candidates", "user_id", "_contested")
    return leaders.join(found, "said", "left").select(
        "sap_id", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), "user_id",
        F.coalesce("_contested", F.lit(False)).alias("contested"))


def with_employee_numbers(people: DataFrame, org: DataFrame) -> DataFrame:
    """People with sap_ids: the employee numbers linked to their user id, ignoring case, in ascending order."""
    numbers = (org.filter("user_id is not null").groupBy(F.lower("user_id").alias("_user"))
               .agg(F.array_sort(F.collect_set("sapid")).alias("sap_ids")))
    joined = left_join_keyed(people, numbers, F.lower("user_id"), F.col("_user"), ["sap_ids"], "_link")
    return joined.withColumn("sap_ids", F.coalesce("sap_ids", F.array().cast("array<bigint>")))
