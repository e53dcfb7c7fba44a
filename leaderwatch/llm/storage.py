"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaderwatch.session import work_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """``df`` written to the shared folder and read back.

    The written copy ends the lineage, so a lost executor costs no more than
    the tasks it was running, and later steps know the table's size.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.option("compression", codec).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Column with the number of a row, which no two rows share.
ROW = "row_number_in_store"


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` as stored with a number for each row in ROW, which stays the same however often it is read."""
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), name, "zstd")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
