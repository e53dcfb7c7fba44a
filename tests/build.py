"""Write small hand-built tables into a folder laid out like the landed tables."""

from __future__ import annotations

import datetime as dt

from leaderwatch.sources.tables import SCHEMAS, table_path


def write_tables(spark, folder: str, **rows) -> str:
    """Write every known table to ``folder``; tables not given are written empty."""
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            table_path(folder, name))
    return folder


def pull(pull_id, run_id, feed, week_start, scope="S1", envelope=None, requested_at=None):
    week_start = dt.date.fromisoformat(week_start) if isinstance(week_start, str) else week_start
    url = f"https://exports.example.net/files/landing/{scope}/{feed}/{pull_id}.csv"
    return (pull_id, run_id, scope, feed, week_start, week_start + dt.timedelta(days=6),
            requested_at or dt.datetime(2024, 1, 24, 6, 0, tzinfo=dt.timezone.utc),
            envelope if envelope is not None else f'{{"url": "{url}"}}')


def roster_row(pull_id, sap_id, compliance="100%", name=None, completed=40, expected=42,
               email=None):
    name = name if name is not None else f"Leader {sap_id}"
    return (pull_id, f"landing/S1/compliance/{pull_id}.csv", name, sap_id,
            email or f"l{sap_id}@example.com", "Supervisor", "Boss", "Director", "Dept", 2,
            completed, expected, compliance)


def obs_row(obs_id, pull_id, observer, questionnaire=5, observed=None, submitted=None,
            comments=None, answers=None, safe=3, at_risk=0, observed_emp=500):
    observed = observed or dt.datetime(2024, 1, 23, 8, 0)
    submitted = submitted or dt.datetime(2024, 1, 23, 9, 0, tzinfo=dt.timezone.utc)
    return (obs_id, pull_id, f"landing/S1/x/{pull_id}.csv", questionnaire,
            "employee-performing-observation", observed, submitted, observer, "Obs", observed_emp,
            "SC-1", "Crew", "Task", 4, safe, at_risk, comments, answers or ["Q1:Safe"])
