"""Stream sources and the per-batch landing area shared by the streaming jobs.

Each micro-batch is written under its own batch id (``batch=<id>``) with
overwrite, so a batch that is executed again after a failure replaces its
own files and the landed data never holds a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from ..sources.tables import SCHEMAS


def single_file_glob(path: str) -> str:
    """A glob matching exactly ``path``, for a stream over one landed file.

    File stream sources list folders or globs; bracketing the last
    character turns a file path into a glob without matching anything else.
    """
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def read_stream(spark: SparkSession, source: str, table: str, base_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table's landed Parquet files with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def land_batch(batch: DataFrame, landed: str, batch_id: int) -> None:
    sep = "" if landed.endswith("/") else "/"
    batch.write.mode("overwrite").parquet(f"{landed}{sep}batch={int(batch_id)}")


def read_landed(spark: SparkSession, landed: str, table: str) -> DataFrame | None:
    """Every landed row of ``table`` so far (without the batch column), or None."""
    try:
        df = spark.read.schema(SCHEMAS[table]).parquet(landed)
    except AnalysisException:
        return None
    return df.select(*[f.name for f in SCHEMAS[table].fields])


def run_to_end(stream: DataFrame, process, checkpoint: str, mode: str = "append") -> None:
    """Consume everything available now through ``process`` and stop.

    Progress is kept in ``checkpoint``; a stopped job started again resumes
    after the last committed batch.
    """
    query = (stream.writeStream.outputMode(mode).foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
