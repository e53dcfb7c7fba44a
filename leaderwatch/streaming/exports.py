"""Load exports as they land, whichever of an export and its envelope arrives first.

An export is loaded in the batch that brings the later of the two. Until then its
content waits in a table, not in a state store, since exports can be large; of an
envelope only the name of its export is kept. Every batch writes each table under its
own batch id and looks only at earlier batches, so a batch that runs again after a
failure replaces its own files, and no export is lost or loaded twice.

Tables under the working folder: ``observations`` and ``roster_export`` (loaded rows),
``quarantine`` (records set aside, with their file), ``taken`` (exports read or found
unreadable), ``waiting`` (exports without an envelope yet) and ``named`` (by envelopes).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import files
from ..sources.manifest import OBSERVATION_FEEDS
from ..sources.tables import ROSTER_EXPORT_COLUMNS, SCHEMAS
from .landing import land_batch, run_to_end

FILE_SCHEMA = "path string, content binary"
TAKEN_SCHEMA = "path string, status string, records bigint, quarantined bigint"
EXPORT_PATH = r"^landing/[^/]+/(compliance|paired|pandemic)/[^/]+/[^/]+\.csv$"
OBSERVATION_COLUMNS = [f.name for f in SCHEMAS["observations"].fields if f.name not in ("pull_id", "source_file")]


def feed_of(path: str):
    return F.regexp_extract(path, EXPORT_PATH, 1)


def landed_before(spark: SparkSession, path: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """Rows of a batch-wise table, of all batches or of those before ``batch_id``."""
    try:
        rows = spark.read.schema(f"{schema}, batch bigint").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return (rows if batch_id is None else rows.filter(F.col("batch") < batch_id)).drop("batch")


def load_batch(batch: DataFrame, batch_id: int, work: str) -> None:
    """Take the exports that are complete with this batch's files; keep the rest waiting."""
    spark = batch.sparkSession
    land_batch(files.envelopes(batch).filter("status = 'ok'").select(F.col("landed_path").alias("path"))
               .filter(F.col("path").rlike(EXPORT_PATH)).distinct(), f"{work}/named", batch_id)
    fresh = spark.read.schema("path string").parquet(f"{work}/named/batch={batch_id}")
    named = landed_before(spark, f"{work}/named", "path string", batch_id).unionByName(fresh).distinct()
    exports = batch.filter(F.col("path").rlike(EXPORT_PATH)).select("path", "content")
    land_batch(exports.join(named, "path", "left_anti"), f"{work}/waiting", batch_id)
    taken = landed_before(spark, f"{work}/taken", TAKEN_SCHEMA, batch_id).select("path")
    ready = (exports.join(named, "path", "left_semi")
             .unionByName(landed_before(spark, f"{work}/waiting", FILE_SCHEMA, batch_id).join(fresh, "path", "left_semi"))
             .join(taken, "path", "left_anti").dropDuplicates(["path"]))
    observed = feed_of("path").isin(OBSERVATION_FEEDS)
    readable = F.when(observed, files.is_readable(OBSERVATION_COLUMNS)).otherwise(files.is_readable(ROSTER_EXPORT_COLUMNS))
    # Kept in a table of the batch, since several tables are made from it.
    land_batch(ready.withColumn("readable", readable), f"{work}/ready", batch_id)
    ready = spark.read.schema(f"{FILE_SCHEMA}, readable boolean").parquet(f"{work}/ready/batch={batch_id}")

    bad = []
    for table, chosen, key in (("observations", observed, "obs_id"), ("roster_export", ~observed, None)):
        rows, unread = files.read_exports(ready.filter("readable").filter(chosen), SCHEMAS[table], key)
        land_batch(rows, f"{work}/{table}", batch_id)
        bad.append(unread)
    land_batch(bad[0].unionByName(bad[1]), f"{work}/quarantine", batch_id)

    def counted(table: str, name: str) -> DataFrame:
        return spark.read.schema("source_file string").parquet(f"{work}/{table}/batch={batch_id}") \
            .groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias(name))

    def number(name: str):
        return F.when(F.col("readable"), F.coalesce(name, F.lit(0))).alias(name)

    loaded = counted("observations", "records").unionByName(counted("roster_export", "records"))
    land_batch(ready.select("path", "readable").join(loaded, "path", "left")
               .join(counted("quarantine", "quarantined"), "path", "left")
               .select("path", F.when(F.col("readable"), "loaded").otherwise("unreadable").alias("status"),
                       number("records"), number("quarantined")), f"{work}/taken", batch_id)


def export_register(spark: SparkSession, work: str) -> DataFrame:
    """Every export that has landed or that an envelope names, with what became of it."""
    taken = landed_before(spark, f"{work}/taken", TAKEN_SCHEMA)
    waiting = landed_before(spark, f"{work}/waiting", "path string").distinct().join(taken, "path", "left_anti")
    missing = landed_before(spark, f"{work}/named", "path string").distinct().join(taken, "path", "left_anti")
    none = F.lit(None).cast("bigint")
    rows = taken
    for paths, status in ((waiting, "no_envelope"), (missing, "no_export")):
        rows = rows.unionByName(paths.select("path", F.lit(status).alias("status"), none.alias("records"),
                                             none.alias("quarantined")))
    return rows.select("path", feed_of("path").alias("feed"), "status", "records", "quarantined")


def load_exports_stream(spark: SparkSession, source: str, work: str, base_path: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Load everything that has landed at ``source`` since the last call; returns the register."""
    work = work.rstrip("/")
    reader = spark.readStream.schema(FILE_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_to_end(reader.parquet(source), lambda batch, batch_id: load_batch(batch, batch_id, work), f"{work}/checkpoint")
    return export_register(spark, work)
