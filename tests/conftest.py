"""The local Spark session that all tests share."""

from __future__ import annotations

import tempfile

import pytest


@pytest.fixture(scope="session")
def spark():
    from freshet.session import build_session

    session = build_session(
        "local[8]",
        app_name="freshet-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
