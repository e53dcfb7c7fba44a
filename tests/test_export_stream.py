"""Exports and envelopes that land in any order give one register and the same loaded rows."""

from __future__ import annotations

import json

from leaderwatch.plans import streams

OBSERVATIONS = ("Observer Employee ID,Observation ID,Questionnaire ID,Observation Type,Observed At,Submitted At,Observer Name,"
                "Observed Employee ID,Site Code,Work Group,Task,Crew Size,Safe Count,At Risk Count,Comments,Answers\n")
ROSTER = ("Name,Sap ID,Email,Title,Direct Supervisor,Director,,Expected Observations Per Week,Actual Weeks Compliant,"
          "Expected Weeks Compliant,Leader Compliance\n")
SEEN = "7,{},5,t,2024-01-23 08:00:00,2024-01-23T09:00:00Z,Ann,8,S,,,1,2,3,,Q1:Y\n"


def path(feed: str, pull: int) -> str:
    return f"landing/S1/{feed}/2024-01-22_2024-01-28/{pull}.csv"


def test_files_in_any_order_are_loaded_once(spark, tmp_path):
    """The files are made up for the test; some are broken on purpose."""
    def envelope(feed, pull, name="a"):
        return f"{path(feed, pull)[:-4]}{name}.json", json.dumps({"url": f"https://x/files/{path(feed, pull)}"}).encode()

    landings = [
        [(path("paired", 1), (OBSERVATIONS + SEEN.format(1) * 2 + SEEN.format("")).encode()), envelope("compliance", 2)],
        [envelope("paired", 1), (path("compliance", 2), (ROSTER + "Bo,,,,,,,2,1,1,100%\nBo,x,,,,,,2,1,1,100%\nBo\n").encode())],
        [envelope("paired", 1, "again"), (path("paired", 3), OBSERVATIONS.encode()), envelope("paired", 3),
         (path("pandemic", 4), b"Observation ID\n1\n"), envelope("pandemic", 4), envelope("pandemic", 5),
         (path("pandemic", 6), OBSERVATIONS.encode() + b"\xff\xfe\n"), envelope("pandemic", 6),
         (path("paired", 7), b""), (path("other", 8), b""), ("landing/x.json", b'{"url": "\xff'), (None, None)]]
    work, source = str(tmp_path / "work"), str(tmp_path / "src/*")
    for number, rows in enumerate(landings):
        spark.createDataFrame(rows, "path string, content binary").write.parquet(str(tmp_path / f"src/{number}"))
        register = streams.load_exports_stream(spark, "", work, source, max_files_per_trigger=1)
        if number == 0:
            assert {(r.path, r.status) for r in register.collect()} == {
                (path("paired", 1), "no_envelope"), (path("compliance", 2), "no_export")}
    assert sorted(tuple(r) for r in register.collect()) == sorted([
        (path("paired", 1), "paired", "loaded", 2, 1), (path("compliance", 2), "compliance", "loaded", 1, 2),
        (path("paired", 3), "paired", "loaded", 0, 0), (path("pandemic", 4), "pandemic", "unreadable", None, None),
        (path("pandemic", 5), "pandemic", "no_export", None, None), (path("pandemic", 6), "pandemic", "unreadable", None, None),
        (path("paired", 7), "paired", "no_envelope", None, None)])
    assert [r.obs_id for r in spark.read.parquet(f"{work}/observations").collect()] == [1, 1]
