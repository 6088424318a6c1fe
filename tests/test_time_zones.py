"""Time-based queries give the same answer whatever the session time zone."""

from __future__ import annotations

import pytest

from ledgerwatch.operators import audit as U
from ledgerwatch.operators import card_data as C
from ledgerwatch.operators import messages as MS
from ledgerwatch.operators import monitoring as M
from ledgerwatch.operators import summaries as S
from tests.conftest import data_dir

JOBS = [
    M.run_count_series, M.run_volume_series, M.run_normalize_monitoring_rows, S.run_full_count_series,
    S.run_hourly_status_counts, S.run_daily_outcome_counts, S.run_risk_bins_by_day, MS.run_event_lag_by_hour,
    U.run_alert_reconciliation, U.run_batch_write_counts, C.run_card_events_table,
]


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/New_York"])
def test_same_answer_in_other_zones(spark, zone):
    root = data_dir("odd")
    expected = {job.__name__: _rows(job(spark, root)) for job in JOBS}
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for job in JOBS:
            assert _rows(job(spark, root)) == expected[job.__name__], job.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
