"""Name disambiguation for the org chart.

Two rules exist. The global rule: names that repeat after title-casing get
1, 2, ... appended, numbered by user id (then sheet position), and every
repeated row, the first included, gets a suffix. The spreadsheet rule: only
neighbouring rows whose names are equal ignoring case count, numbered
within each run of neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import suffix_if, title_case
from .ranking import HOT_GROUP_ROWS, number_within_groups
from .sequence import DEFAULT_BUCKET_ROWS, run_positions


def flag_duplicate_names(org: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Adds titled_name, dup_name and the zero-based dup_ordinal by user id.

    Null names are kept apart: they are never repeated and would otherwise
    all meet in one task. A name shared by more than ``hot_rows`` rows is
    numbered across many tasks (see ``ranking.number_within_groups``).
    """
    titled = org.withColumn("titled_name", title_case("name"))
    named = number_within_groups(titled.filter(F.col("titled_name").isNotNull()),
                                 ["titled_name"], ["user_id", "row_pos", "source_file"],
                                 hot_rows=hot_rows)
    named = (named.withColumn("dup_name", F.col("_size") > 1)
             .withColumn("dup_ordinal", (F.col("_pos") - 1).cast("int"))
             .drop("_size", "_pos"))
    unnamed = (titled.filter(F.col("titled_name").isNull())
               .withColumn("dup_name", F.lit(False))
               .withColumn("dup_ordinal", F.lit(None).cast("int")))
    return named.unionByName(unnamed)


def disambiguate_names(org: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """All org columns plus name2, the name made unique by the global rule."""
    flagged = flag_duplicate_names(org, hot_rows)
    name2 = suffix_if(F.col("dup_name"), F.col("name"), F.col("dup_ordinal") + 1)
    cols = list(org.columns)
    at = cols.index("name") + 1 if "name" in cols else len(cols)
    return flagged.select(*cols[:at], name2.alias("name2"), *cols[at:])


def disambiguate_adjacent(org: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The spreadsheet rule per source_file in row_pos order: qty, dup and name2."""
    runs = run_positions(org, ["source_file"], "row_pos", F.lower("name"), bucket_rows)
    dup = F.when(F.col("_in_run"), "Y").otherwise("N")
    return runs.select(
        "source_file", "row_pos", "name", F.col("_qty").alias("qty"), dup.alias("dup"),
        suffix_if(F.col("_in_run"), F.col("name"), F.col("_qty")).alias("name2"))


def suffix_collisions(disambiguated: DataFrame) -> DataFrame:
    """name2 values still held by two or more rows."""
    return (disambiguated.filter(F.col("name2").isNotNull()).groupBy("name2")
            .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") >= 2))


def title_case_names(roster: DataFrame) -> DataFrame:
    """Each distinct non-null roster name with its title-cased form."""
    names = roster.select("name").filter(F.col("name").isNotNull()).distinct()
    return names.select("name", title_case("name").alias("titled"))


def compared_names(org: DataFrame) -> DataFrame:
    """Each org row's unique name by the global rule (name2) and by the spreadsheet's (sheet_name2)."""
    sheet = disambiguate_adjacent(org).select("source_file", "row_pos", F.col("name2").alias("sheet_name2"))
    return disambiguate_names(org).select("source_file", "row_pos", "name2").join(sheet, ["source_file", "row_pos"])


def sheet_check(names: DataFrame) -> DataFrame:
    """Per sheet of :func:`compared_names`: differing rows, and whether both lists hold the same names.

    Names are compared as bags by counting each up for one list and down for the
    other, so a large sheet is spread over many tasks.
    """
    changed = ~F.col("name2").eqNullSafe(F.col("sheet_name2"))
    rows = names.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(changed).alias("changed"),
        F.min(F.when(changed, F.col("row_pos"))).alias("first_changed_row"))
    both = F.array(F.struct(F.col("name2").alias("name"), F.lit(1).alias("n")),
                   F.struct(F.col("sheet_name2").alias("name"), F.lit(-1).alias("n")))
    uneven = names.filter(changed).select("source_file", F.explode(both).alias("_")) \
        .groupBy("source_file", "_.name").agg(F.sum("_.n").alias("n")).filter("n <> 0") \
        .select("source_file").distinct().withColumn("_uneven", F.lit(True))
    return rows.join(uneven, "source_file", "left").select(
        "source_file", "rows", "changed", "first_changed_row", F.col("_uneven").isNull().alias("same_names"),
        (F.col("changed") == 0).alias("same_order"))
