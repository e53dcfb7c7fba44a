"""Roster cleaning: typed, week-tagged leader rows, and the rows it rejects.

A roster row is usable when it has an employee id, a compliance value of
exactly '100%', '0%' or 'Indeterminate', and both compliance week counts.
'100%' becomes 1, the other two become 0. Text is kept as exported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import period_label
from ..sources.tables import ROSTER_EXPORT_COLUMNS

# Export compliance text and the flag it means.
COMPLIANCE_CODES = {"100%": 1, "0%": 0, "Indeterminate": 0}

NORMALIZED_COLUMNS = ["name", "sap_id", "email", "title", "direct_supervisor", "director",
                      "unknown", "period", "completed", "expected", "leader_compliance",
                      "week_start"]


def check_export_order(roster: DataFrame) -> DataFrame:
    """Fail when the roster's export columns are missing or out of export order."""
    present = [c for c in roster.columns if c in ROSTER_EXPORT_COLUMNS]
    if present != ROSTER_EXPORT_COLUMNS:
        raise ValueError(f"roster export columns {present} are not in export order "
                         f"{ROSTER_EXPORT_COLUMNS}")
    return roster


def compliance_flag(c: Column) -> Column:
    out = F.lit(None).cast("bigint")
    for text, flag in COMPLIANCE_CODES.items():
        out = F.when(c == F.lit(text), F.lit(flag).cast("bigint")).otherwise(out)
    return out


def rejection_reason(df: DataFrame) -> Column:
    """The first rule a raw roster row breaks, or null when it is usable."""
    good_compliance = F.col("leader_compliance").isin(*COMPLIANCE_CODES)
    return (F.when(F.col("sap_id").isNull(), "null_sap_id")
            .when(~F.coalesce(good_compliance, F.lit(False)), "bad_compliance")
            .when(F.col("actual_weeks_compliant").isNull(), "null_completed")
            .when(F.col("expected_weeks_compliant").isNull(), "null_expected"))


def tag_with_pulls(roster: DataFrame, pulls: DataFrame, how: str = "inner") -> DataFrame:
    """Attach each roster row's pull attributes (week_start, scope, run_id...)."""
    return roster.join(pulls, "pull_id", how)


def normalize_rows(tagged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean roster rows already tagged with ``week_start``; repeats are kept."""
    check_export_order(tagged)
    # The same rules as rejection_reason, written as a conjunction so the
    # null checks and the value list reach the Parquet scan.
    ok = tagged.filter(F.col("sap_id").isNotNull()
                       & F.col("leader_compliance").isin(*COMPLIANCE_CODES)
                       & F.col("actual_weeks_compliant").isNotNull()
                       & F.col("expected_weeks_compliant").isNotNull())
    return ok.select(
        "name", "sap_id", "email", "title", "direct_supervisor", "director",
        F.col("extra").alias("unknown"),
        period_label("week_start").alias("period"),
        F.col("actual_weeks_compliant").alias("completed"),
        F.col("expected_weeks_compliant").alias("expected"),
        compliance_flag(F.col("leader_compliance")).alias("leader_compliance"),
        "week_start", *keep)


def normalize_roster(roster: DataFrame, compliance_pulls: DataFrame,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Clean the roster rows of the given compliance pulls.

    ``compliance_pulls`` needs pull_id and week_start (plus any ``keep``
    columns, e.g. scope or pull_id, to carry through).
    """
    pulls = compliance_pulls.select("pull_id", "week_start",
                                    *[k for k in keep if k not in ("pull_id", "week_start")])
    return normalize_rows(tag_with_pulls(roster, pulls), keep)


def roster_quarantine(roster: DataFrame, pulls: DataFrame) -> DataFrame:
    """Every raw roster row the cleaning rejects, with the first rule it breaks."""
    tagged = tag_with_pulls(roster, pulls.select("pull_id", "week_start"), "left")
    return (tagged.withColumn("reason", rejection_reason(tagged))
            .filter(F.col("reason").isNotNull())
            .select("pull_id", "week_start", "sap_id", "name", "leader_compliance",
                    "actual_weeks_compliant", "expected_weeks_compliant", "reason"))
