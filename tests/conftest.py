"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from leaderwatch.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app="leaderwatch-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders():
    root = data_root()
    return {name: str(root / name) for name in ("sf0.001", "sf0.01")} | {
        "odd": str(root / "odd")}
