"""Event velocity against a direct reading of every pair of events."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerwatch.operators import velocity
from ledgerwatch.operators.messages import run_clean_event_table
from tests.conftest import data_dir


def _expected(events, span):
    """Metrics of each event, found by looking at all others."""
    out = {}
    for key, customer, merchant, t, _ in events:
        earlier = [e for e in events if t - span <= e[3] < t]
        same_customer = [e for e in earlier if customer is not None and e[1] == customer]
        same_merchant = [e for e in earlier if merchant is not None and e[2] == merchant]
        out[key] = (
            len(same_customer),
            pytest.approx(sum(e[4] for e in same_customer)),
            len({e[2] for e in same_customer} - {None}),
            len(same_merchant),
            pytest.approx(sum(e[4] for e in same_merchant)),
        )
    return out


def _found(df):
    return {(r["partition"], r["offset"]): tuple(r[5:]) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_velocity_of_stored_events(spark, scale):
    clean = run_clean_event_table(spark, data_dir(scale))
    found = velocity.event_velocity_features(clean)
    times = {(r["partition"], r["offset"]): r["event_ts"] for r in found.collect()}
    events = [
        ((r["partition"], r["offset"]), r["customer_id"], r["merchant_id"], times[r["partition"], r["offset"]], r["Amount"])
        for r in clean.collect()
        if (r["partition"], r["offset"]) in times
    ]
    assert _found(found) == _expected(events, dt.timedelta(hours=1))


def test_edges_of_the_span(spark):
    # Made-up events: exactly one span apart, at the same instant, just outside, and without ids or a time.
    rows = [
        (0, 1, "c", "m", "2026-03-02T10:00:00", 1.0),
        (0, 2, "c", "n", "2026-03-02T11:00:00", 2.0),
        (0, 3, "c", "m", "2026-03-02T11:00:00", 4.0),
        (0, 4, "c", "m", "2026-03-02T11:00:00.000001", 8.0),
        (0, 5, None, "m", "2026-03-02T11:30:00", 16.0),
        (0, 6, "c", None, "2026-03-02T12:00:00", 32.0),
        (0, 7, "c", "m", "soon", 64.0),
    ]
    events = spark.createDataFrame(
        rows, "partition int, offset long, customer_id string, merchant_id string, event_time string, Amount double"
    )
    assert _found(velocity.event_velocity_features(events)) == {
        (0, 1): (0, 0.0, 0, 0, 0.0),
        (0, 2): (1, 1.0, 1, 0, 0.0),
        (0, 3): (1, 1.0, 1, 1, 1.0),
        (0, 4): (2, 6.0, 2, 1, 4.0),
        (0, 5): (0, 0.0, 0, 2, 12.0),
        (0, 6): (3, 14.0, 2, 0, 0.0),
    }
