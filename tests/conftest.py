"""Shared fixtures: one local Spark session and DuckDB views of the tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerwatch.session import build_session

TABLES = ["card_rows", "txn_messages", "scored_transactions", "fraud_alerts"]


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) of the test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="ledgerwatch-tests-")
    session = build_session(
        master="local[4]",
        app_name="ledgerwatch-tests",
        shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": work, "spark.driver.memory": "4g"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    """DuckDB connections per scale, with each table as a view under its name."""
    import duckdb

    cons = {}

    def get(scale: str):
        if scale not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for name in TABLES:
                path = os.path.join(data_dir(scale), f"{name}.parquet")
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
            cons[scale] = con
        return cons[scale]

    return get
