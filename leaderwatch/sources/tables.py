"""Declared schemas of the landed tables and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, so a table whose
columns were renamed, reordered or retyped fails at the scan instead of
feeding wrong values into a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
_TS, _NTZ = T.TimestampType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Roster export columns in the order the export service writes them.
ROSTER_EXPORT_COLUMNS = [
    "name", "sap_id", "email", "title", "direct_supervisor", "director", "extra",
    "expected_observations_per_week", "actual_weeks_compliant",
    "expected_weeks_compliant", "leader_compliance",
]

SCHEMAS: dict[str, T.StructType] = {
    "export_pulls": _schema(
        ("pull_id", _L), ("run_id", _L), ("scope", _S), ("feed", _S),
        ("week_start", _D), ("week_end", _D), ("requested_at", _TS), ("envelope", _S)),
    "roster_export": _schema(
        ("pull_id", _L), ("source_file", _S), ("name", _S), ("sap_id", _L), ("email", _S),
        ("title", _S), ("direct_supervisor", _S), ("director", _S), ("extra", _S),
        ("expected_observations_per_week", _L), ("actual_weeks_compliant", _L),
        ("expected_weeks_compliant", _L), ("leader_compliance", _S)),
    "observations": _schema(
        ("obs_id", _L), ("pull_id", _L), ("source_file", _S), ("questionnaire_id", _I),
        ("observation_type", _S), ("observed_at", _NTZ), ("submitted_at", _TS),
        ("observer_employee_id", _L), ("observer_name", _S), ("observed_employee_id", _L),
        ("site_code", _S), ("work_group", _S), ("task", _S), ("crew_size", _I),
        ("safe_count", _I), ("at_risk_count", _I), ("comments", _S),
        ("answers", T.ArrayType(_S, True))),
    "org_linked": _schema(("sapid", _L), ("user_id", _S)),
    "target_master": _schema(
        ("user_id", _S), ("covid_requirement", _S), ("do_elevated", _S),
        ("july2020_requirement", _S), ("dec2020_requirement", _S)),
    "org_people": _schema(
        ("source_file", _S), ("row_pos", _L), ("level", _I), ("user_id", _S), ("name", _S),
        ("supervisor_user_id", _S), ("title", _S)),
    "org_lookup": _schema(("row_pos", _L), ("user_id", _S), ("org_name", _S)),
    "compliance_history": _schema(
        ("record_count", _L), ("date_time", _NTZ), ("period", _S), ("scope", _S),
        ("week_offset", _I)),
    "published_compliance": _schema(
        ("name", _S), ("sap_id", _L), ("email", _S), ("title", _S), ("direct_supervisor", _S),
        ("director", _S), ("unknown", _S), ("period", _S), ("completed", _L), ("expected", _L),
        ("leader_compliance", _L), ("paired", _L), ("pandemic", _L), ("covid_requirement", _S),
        ("do_elevated", _S), ("july2020_requirement", _S), ("dec2020_requirement", _S),
        ("week_start", _D)),
}

# The published report: 17 warehouse columns bound by position, plus week_start.
REPORT_COLUMNS = [f.name for f in SCHEMAS["published_compliance"].fields]
ROSTER_COLUMNS = REPORT_COLUMNS[:11]
TARGET_ATTRIBUTES = ["covid_requirement", "do_elevated", "july2020_requirement",
                     "dec2020_requirement"]


def table_path(folder: str, name: str) -> str:
    sep = "" if folder.endswith("/") else "/"
    return f"{folder}{sep}{name}.parquet"


def check_columns(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Fail unless ``df`` has exactly the declared column names, order and types."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if got != want:
        raise ValueError(f"{what}: columns {got} do not match the declared layout {want}")
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema.

    The file's own schema is checked against the declaration first, so a
    reordered or retyped export is rejected rather than silently realigned.
    """
    schema = SCHEMAS[name]
    path = table_path(folder, name)
    check_columns(spark.read.parquet(path), schema, path)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).observations``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def replace(self, **tables: DataFrame) -> None:
        """Use other DataFrames, with the declared columns, in place of the folder's tables."""
        for name, df in tables.items():
            self._cache[name] = check_columns(df, SCHEMAS[name], name)
