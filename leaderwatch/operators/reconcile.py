"""Table reconciliation in the five ways the accuracy check reports.

* outer difference: rows with no equal row on the other side (nulls equal;
  repeated rows match pairwise, so only a side with zero copies is unmatched);
* singletons: rows occurring exactly once when both sides are stacked;
* column difference: names in one table only, case-sensitive;
* cell difference: cells that differ between rows paired by key, repeats
  paired by position in ascending order of all columns;
* equality: same columns and types, and the same multiset of rows.

Each side is first reduced to (distinct row, copies); everything else is a
join or aggregate over those counts, so heavily repeated rows never multiply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ranking import number_within_groups


def copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows over ``columns`` with their number of copies (_n)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))


def matched_counts(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Full outer match of the two sides' distinct rows: columns, _nl, _nr."""
    lc = copies(left, columns).select(*[F.col(c).alias(f"_l_{c}") for c in columns],
                                      F.col("_n").alias("_nl"))
    rc = copies(right, columns).select(*[F.col(c).alias(f"_r_{c}") for c in columns],
                                       F.col("_n").alias("_nr"))
    cond = [F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}")) for c in columns]
    joined = lc.join(rc, cond, "full")
    both = F.col("_nl").isNotNull()
    return joined.select(
        *[F.when(both, F.col(f"_l_{c}")).otherwise(F.col(f"_r_{c}")).alias(c) for c in columns],
        "_nl", "_nr")


def outer_diff(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unmatched rows of a full outer match, one per copy, marked left_only/right_only."""
    m = matched_counts(left, right, columns)
    side = F.when(F.col("_nr").isNull(), "left_only").otherwise("right_only")
    n = F.coalesce(F.col("_nl"), F.col("_nr"))
    return (m.filter(F.col("_nl").isNull() | F.col("_nr").isNull())
            .select(side.alias("side"), *columns, F.explode(F.sequence(F.lit(1), n)).alias("_k"))
            .drop("_k"))


def singletons(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that occur exactly once in the stack of both sides."""
    stacked = left.select(*columns).unionByName(right.select(*columns))
    return copies(stacked, columns).filter(F.col("_n") == 1).drop("_n")


def summary_counts(left: DataFrame, right: DataFrame, columns: Sequence[str],
                   part: Sequence[str]) -> DataFrame:
    """Per ``part``: left_rows, right_rows, outer_diff_rows, singleton_rows, equal."""
    m = matched_counts(left, right, [*part, *columns])
    nl, nr = F.coalesce("_nl", F.lit(0)), F.coalesce("_nr", F.lit(0))
    return m.groupBy(*part).agg(
        F.sum(nl).cast("bigint").alias("left_rows"),
        F.sum(nr).cast("bigint").alias("right_rows"),
        F.sum(F.when(F.col("_nl").isNull() | F.col("_nr").isNull(), nl + nr).otherwise(0))
        .cast("bigint").alias("outer_diff_rows"),
        F.count_if(nl + nr == 1).alias("singleton_rows"),
        (F.count_if(nl != nr) == 0).alias("equal"))


def cell_diff(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str],
              part: Sequence[str] = ()) -> DataFrame:
    """Cells that differ between rows paired by ``keys`` (null-safe) within ``part``.

    When a key repeats, the k-th rows of each side pair, each side ordered
    by all ``columns`` ascending with nulls first; unpaired rows are left
    out. Values are compared null-safe and reported as text.
    """
    group = [*part, *keys]
    order = [F.asc_nulls_first(c) for c in columns]

    def numbered(df: DataFrame, tag: str) -> DataFrame:
        w = Window.partitionBy(*group).orderBy(*order)
        return df.select(*[F.col(c).alias(f"{tag}{c}") for c in dict.fromkeys([*group, *columns])],
                         F.row_number().over(w).alias(f"{tag}_k"))

    lt, rt = numbered(left, "_l_"), numbered(right, "_r_")
    cond = [F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}")) for c in group]
    cond.append(F.col("_l__k") == F.col("_r__k"))
    paired = lt.join(rt, cond)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"_l_{c}").cast("string").alias("left_value"),
                               F.col(f"_r_{c}").cast("string").alias("right_value"),
                               F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}")).alias("_same"))
                      for c in columns])
    out = paired.select(*[F.col(f"_l_{c}").alias(c) for c in group],
                        F.explode(F.filter(cells, lambda x: ~x["_same"])).alias("_c"))
    return out.select(*group, "_c.column_name", "_c.left_value", "_c.right_value")


def column_diff(spark: SparkSession, left: DataFrame, right: DataFrame) -> DataFrame:
    """Column names in exactly one table (case-sensitive), with the side."""
    lcols, rcols = list(left.columns), list(right.columns)
    rows = ([(c, "left_only") for c in lcols if c not in rcols]
            + [(c, "right_only") for c in rcols if c not in lcols])
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("side", T.StringType())])
    return spark.createDataFrame(rows, schema)


def column_diff_names(left: DataFrame, right: DataFrame) -> list[str]:
    lcols, rcols = set(left.columns), set(right.columns)
    return sorted(lcols ^ rcols)


def with_positions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Rows with their place in the table's order; rows equal in ``order`` go by their other columns."""
    rest = [c for c in df.columns if c not in order]
    return number_within_groups(df.withColumn("_table", F.lit(0)), ["_table"], [*order, *rest]).drop("_table", "_size")


def tables_equal(left: DataFrame, right: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """One row: same_columns (names, order, types), same_rows (multiset), equal.

    With ``order``, columns that put the rows in sequence, rows must also be
    equal place by place; the order columns' own values needn't be.
    """
    same_columns = ([(f.name, f.dataType) for f in left.schema.fields]
                    == [(f.name, f.dataType) for f in right.schema.fields])
    shared = [c for c in left.columns if c in right.columns]
    if set(shared) != set(left.columns) or set(shared) != set(right.columns):
        return left.agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit(same_columns).alias("same_columns"), F.lit(False).alias("same_rows"),
            F.lit(False).alias("equal"))
    if order:
        left, right = (with_positions(df, order).drop(*order) for df in (left, right))
        shared = left.columns
    weighted = (left.select(*shared, F.lit(1).alias("_w"))
                .unionByName(right.select(*[F.col(c).cast(left.schema[c].dataType).alias(c) for c in shared],
                                          F.lit(-1).alias("_w"))))
    diffs = weighted.groupBy(*shared).agg(F.sum("_w").alias("_d")).filter(F.col("_d") != 0)
    found = diffs.agg(F.count(F.lit(1)).alias("_bad"))
    return found.select(F.lit(same_columns).alias("same_columns"),
                        (F.col("_bad") == 0).alias("same_rows"),
                        (F.lit(same_columns) & (F.col("_bad") == 0)).alias("equal"))
