"""Streaming jobs over the landed export tables of a folder.

The tables are read as file streams (each landed file is one unit of
arrival) and consumed to the end; the functions return the output read
back. State and landing folders go under the session's checkpoint root
unless ``work`` names one, and passing the same ``work`` again resumes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..session import work_path
from . import activity, reporting
from ..sources.tables import Tables, table_path
from ..streaming import exports, observer_counts, refresh
from ..streaming.landing import single_file_glob


def refresh_stream(spark: SparkSession, folder: str, work: str | None = None, as_of: dt.date | None = None,
                   weeks: int = 3) -> DataFrame:
    """The weekly report kept current from streamed roster and observation exports.

    With ``as_of``, only its week and the ``weeks - 1`` before it can still change.
    """
    open_from = as_of and as_of - dt.timedelta(as_of.weekday() + 7 * (weeks - 1))
    tables = Tables(spark, folder)
    return refresh.refresh_stream(
        spark, single_file_glob(table_path(folder, "roster_export")),
        single_file_glob(table_path(folder, "observations")), tables.export_pulls,
        tables.org_linked, tables.target_master, work or work_path(spark, "refresh_stream"),
        base_path=folder, open_from=open_from)


def observer_weekly_counts_stream(spark: SparkSession, folder: str,
                                  work: str | None = None) -> DataFrame:
    """Weekly counts per observer and feed kept current from streamed observation exports."""
    tables = Tables(spark, folder)
    return observer_counts.observer_weekly_counts_stream(
        spark, single_file_glob(table_path(folder, "observations")), tables.export_pulls,
        work or work_path(spark, "observer_counts_stream"), base_path=folder)


def load_exports_stream(spark: SparkSession, folder: str, work: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Load exports as they and their envelopes land; returns the register of all exports.

    ``source`` is a glob of Parquet files of (path, content), by default the table
    landed_files. Loaded rows are found under ``work`` (see ``streaming.exports``).
    """
    return exports.load_exports_stream(
        spark, source or single_file_glob(table_path(folder, "landed_files")), work or work_path(spark, "loaded_exports"),
        None if source else folder, max_files_per_trigger)


# ---------------------------------------------------------------- the same results in SQL
# Once all input is consumed the streams equal these batch statements (DuckDB).

REFRESH_STREAM_SQL = reporting.COMPLIANCE_REPORT_ALL_WEEKS_SQL

OBSERVER_WEEKLY_COUNTS_STREAM_SQL = f"""
SELECT observer_employee_id, feed, week_start, count(*) AS observations
FROM ({activity.CURATED_SQL}) WHERE observer_employee_id IS NOT NULL GROUP BY ALL
"""
