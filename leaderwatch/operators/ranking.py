"""Exact positions within groups that stay balanced when one group is huge.

``row_number()`` over ``partitionBy(group)`` sorts a whole group in one task.
Groups up to ``hot_rows`` rows are numbered that way. Larger groups are
range-partitioned on (group, order) so a hot group spans many partitions;
each partition numbers its rows locally, the result is checkpointed so the
partition assignment is fixed, and every partition's offset is the count of
the group's rows in the partitions before it (a table of at most one row per
partition and group). The numbers equal the single-window result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, written

HOT_GROUP_ROWS = 1_000_000


def number_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[str],
                         alias: str = "_pos", size_alias: str = "_size",
                         hot_rows: int = HOT_GROUP_ROWS,
                         partitions: int | None = None) -> DataFrame:
    """Add 1-based ``alias`` (position within ``group``) and the group's size.

    Rows are ordered by the ``order`` columns ascending with nulls last; the
    order must be total within a group (end it with a unique key) for the
    numbering to be deterministic.
    """
    group = list(group)
    sort = [F.asc_nulls_last(c) for c in order]
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias(size_alias))
    sized = df.join(sizes, group)
    w = Window.partitionBy(*group).orderBy(*sort)
    if sizes.filter(F.col(size_alias) > hot_rows).limit(1).count() == 0:
        return sized.withColumn(alias, F.row_number().over(w))

    normal = sized.filter(F.col(size_alias) <= hot_rows).withColumn(
        alias, F.row_number().over(w))
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = (sized.filter(F.col(size_alias) > hot_rows)
              .repartitionByRange(n, *[F.asc_nulls_last(g) for g in group], *sort)
              .withColumn("_part", F.spark_partition_id()))
    local_w = Window.partitionBy("_part", *group).orderBy(*sort)
    local = spread.withColumn("_local", F.row_number().over(local_w)).checkpoint()
    counts = local.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = (local.join(offsets.drop("_n"), [*group, "_part"])
                .withColumn(alias, (F.col("_off") + F.col("_local")).cast("int"))
                .drop("_part", "_local", "_off"))
    return normal.unionByName(numbered)


def running_totals(df: DataFrame, order: Sequence[str], value: str, alias: str) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over all rows before this one, by ``order`` with nulls first.

    Rows are range-partitioned, summed within their partition and offset by the
    sums of the partitions before it, so no task holds more than a partition.
    The order must be total.
    """
    sort = [F.asc_nulls_first(c) for c in order]
    before = [Window.unboundedPreceding, -1]
    spread = df.repartitionByRange(*sort).withColumn("_part", F.spark_partition_id())
    local = written(spread.withColumn("_local", F.coalesce(F.sum(value).over(
        Window.partitionBy("_part").orderBy(*sort).rowsBetween(*before)), F.lit(0))), "running_totals")
    parts = local.groupBy("_part").agg(F.sum(value).alias("_sum")).withColumn(
        "_offset", F.coalesce(F.sum("_sum").over(Window.orderBy("_part").rowsBetween(*before)), F.lit(0)))
    return local.join(parts.drop("_sum"), "_part") \
        .withColumn(alias, F.col("_local") + F.col("_offset")).drop("_part", "_local", "_offset")
