"""Join helpers: left joins that spread null keys, and the first row of each group.

Spark broadcasts a side by its size in bytes, known from the files or, with
adaptive execution, once it has been computed; no job asks for it.

``left_join_keyed`` salts rows whose join key is null: they can never
match, and shuffling them unsalted would send every one of them to the
single partition that hashes null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def left_join_keyed(left: DataFrame, right: DataFrame, left_key: Column,
                    right_key: Column, right_columns: Sequence[str],
                    key_name: str = "_jk") -> DataFrame:
    """Left equi-join on ``left_key == right_key`` that spreads null keys.

    Returns all left columns plus ``right_columns``; left rows whose key is
    null (or without a match) get nulls there. Duplicate right keys multiply
    left rows, as a SQL left join does. A null key can never match, so such
    rows carry a salt (a hash of the row) in a second join key: they are
    spread over all partitions instead of meeting in the one that hashes
    null, and the salt is deterministic so a retried task places them alike.
    """
    lk, rk, ls, rs = f"{key_name}_l", f"{key_name}_r", f"{key_name}_ls", f"{key_name}_rs"
    salt = F.when(F.col(lk).isNull(), F.xxhash64(*[F.col(c) for c in left.columns])).otherwise(
        F.lit(0).cast("bigint"))
    keyed = left.withColumn(lk, left_key).withColumn(ls, salt)
    right_side = (right.select(right_key.alias(rk), *right_columns)
                  .filter(F.col(rk).isNotNull()).withColumn(rs, F.lit(0).cast("bigint")))
    return (keyed.join(right_side, (F.col(lk) == F.col(rk)) & (F.col(ls) == F.col(rs)), "left")
            .drop(lk, rk, ls, rs))


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   value_columns: Sequence[str], count_alias: str | None = None) -> DataFrame:
    """One row per ``keys``: the values of the row that sorts first by ``order``.

    A grouped ``min_by`` over a struct, so it aggregates partially on the map
    side and a key held by many rows never gathers them into one task.
    """
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    aggs = [F.min_by(F.struct(*value_columns), ordering).alias("_first")]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_alias] if count_alias else []
    return out.select(*keys, *[F.col("_first")[c].alias(c) for c in value_columns], *extra)
