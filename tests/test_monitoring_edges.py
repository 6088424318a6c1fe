"""Edge cases of the monitoring series and normalization, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.operators import monitoring as M

NOW = dt.datetime(2024, 2, 1, 0, 0, 0)


def _rows(spark, times, amounts=None):
    rows = []
    for i, t in enumerate(times):
        rec = {c: None for c in schemas.TRANSACTIONS_COLUMNS}
        rec.update(id=i + 1, detected_at=t, Amount=(amounts[i] if amounts else 1.0), status="APPROVED",
                   risk_score=5, fraud_probability=0.05)
        rows.append(tuple(rec[c] for c in schemas.TRANSACTIONS_COLUMNS))
    return spark.createDataFrame(rows, schemas.TRANSACTIONS_SCHEMA)


def test_nine_distinct_times_take_the_synthetic_clock(spark):
    base = dt.datetime(2024, 1, 1)
    times = [base + dt.timedelta(minutes=i) for i in range(9)]
    got = M.count_series(_rows(spark, times), NOW).collect()
    # Nine rows re-spaced 25 ms apart just before NOW: one 30 s bucket, so nothing is dropped.
    assert [(r["time_bucket"], r["transaction_count"]) for r in got] == [(dt.datetime(2024, 1, 31, 23, 59, 30), 9)]


def test_ten_distinct_times_keep_the_real_clock(spark):
    base = dt.datetime(2024, 1, 1)
    times = [base + dt.timedelta(minutes=i) for i in range(10)]
    got = M.count_series(_rows(spark, times), NOW).collect()
    # Ten one-minute buckets; the newest is dropped as still open.
    assert [r["time_bucket"] for r in got] == times[:-1]
    assert all(r["transaction_count"] == 1 for r in got)


def test_three_buckets_keep_all_four_drop_the_newest(spark):
    base = dt.datetime(2024, 1, 1)
    many = [base + dt.timedelta(seconds=30 * (i % 3)) + dt.timedelta(milliseconds=i) for i in range(12)]
    got3 = M.count_series(_rows(spark, many), NOW).collect()
    assert len(got3) == 3
    four = [base + dt.timedelta(seconds=30 * (i % 4)) + dt.timedelta(milliseconds=i) for i in range(12)]
    got4 = M.count_series(_rows(spark, four), NOW).collect()
    assert len(got4) == 3 and got4[-1]["time_bucket"] == base + dt.timedelta(seconds=60)


def test_null_time_comes_first_and_becomes_now(spark):
    base = dt.datetime(2024, 1, 1)
    df = _rows(spark, [base, None, base + dt.timedelta(seconds=1)])
    latest = M.latest_rows(df, 2).collect()
    assert latest[0]["detected_at"] is None and latest[0]["id"] == 2
    norm = {r["id"]: r for r in M.normalize_rows(df, NOW).collect()}
    assert norm[2]["detected_at"] == NOW and norm[2]["time_str"] == "00:00:00"


def test_alert_rows_get_status_from_probability(spark):
    alerts = spark.createDataFrame(
        [(1, 0.7, None), (2, 0.69, 70), (3, None, None)],
        "id long, fraud_probability double, risk_score int",
    ).withColumn("detected_at", M.F.lit(None).cast("timestamp_ntz")).withColumn("Amount", M.F.lit(None).cast("double"))
    got = {r["id"]: r for r in M.normalize_rows(alerts, NOW).collect()}
    assert [got[i]["status"] for i in (1, 2, 3)] == ["REJECTED", "APPROVED", "APPROVED"]
    assert [got[i]["risk_score"] for i in (1, 2, 3)] == [0.0, 70.0, 0.0]


def test_missing_score_column_is_backfilled_untruncated(spark):
    df = spark.createDataFrame([(1, 0.125, "approved")], "id long, fraud_probability double, status string")
    df = df.withColumn("detected_at", M.F.lit(None).cast("timestamp_ntz"))
    row = M.normalize_rows(df, NOW).first()
    assert row["risk_score"] == 12.5 and row["status"] == "APPROVED"


def _stored(spark, schema, *rows):
    """Rows of a result table from dicts, with null in all other columns."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_recent_transactions_show_every_cell(spark):
    at = dt.datetime(2024, 1, 1, 9, 5, 7)
    table = _stored(
        spark, schemas.TRANSACTIONS_SCHEMA,
        dict(id=1, transaction_id="T1", Amount=1234.5, transaction_type="transfer", fraud_probability=0.98765,
             risk_score=98, status="rejected", detected_at=at),
        dict(id=2, transaction_id="T2", Amount=-5.5, fraud_probability=0.125, risk_score=12, status="APPROVED", detected_at=at),
        dict(id=3, transaction_id="T3", detected_at=at - dt.timedelta(days=1)),
        dict(id=4),
    )
    got = M.recent_transactions(table, NOW)
    assert got.columns == ["Transaction ID", "Amount", "Type", "Fraud Probability", "Risk Score", "Status", "Time"]
    assert [tuple(r) for r in got.collect()] == [
        (None, "$0.00", None, "0.00%", "0", "NONE", "00:00:00"),
        ("T2", "$-5.50", None, "12.50%", "12", "APPROVED", "09:05:07"),
        ("T1", "$1,234.50", "transfer", "98.77%", "98", "REJECTED", "09:05:07"),
        ("T3", "$0.00", None, "0.00%", "0", "NONE", "09:05:07"),
    ]
    assert [r["Transaction ID"] for r in M.recent_transactions(table, NOW, rows=2).collect()] == [None, "T2"]
    assert M.recent_transactions(table.drop("transaction_type", "Amount"), NOW).columns == [
        "Transaction ID", "Fraud Probability", "Risk Score", "Status", "Time"]


def test_recent_alerts_show_every_cell(spark):
    at = dt.datetime(2024, 1, 1, 23, 59, 59)
    table = _stored(
        spark, schemas.ALERTS_SCHEMA,
        dict(id=7, transaction_id="A", Amount=0.005, fraud_probability=1.0, risk_score=100, alert_level="CRITICAL", detected_at=at),
        dict(id=9, transaction_id="B", Amount=float("nan"), fraud_probability=0.7, alert_level="MEDIUM", detected_at=at),
    )
    got = M.recent_alerts(table, NOW)
    assert got.columns == ["Transaction ID", "Amount", "Fraud Probability", "Risk Score", "Severity", "Time"]
    assert [tuple(r) for r in got.collect()] == [
        ("B", "$0.00", "70.00%", "0", "MEDIUM", "23:59:59"),
        ("A", "$0.01", "100.00%", "100", "CRITICAL", "23:59:59"),
    ]


def test_scores_that_are_no_numbers_count_as_zero(spark):
    rows = [(1, "abc", "0.9x"), (2, "71", "0.71"), (3, None, None), (4, "NaN", "NaN")]
    table = spark.createDataFrame(rows, "id long, risk_score string, fraud_probability string").withColumn(
        "detected_at", F.lit(NOW).cast("timestamp_ntz"))
    got = {r["id"]: r for r in M.normalize_rows(table, NOW).collect()}
    assert [got[i]["risk_score"] for i in (1, 2, 3, 4)] == [0, 71, 0, 0]
    backfilled = {r["id"]: (r["risk_score"], r["status"]) for r in M.normalize_rows(table.drop("risk_score"), NOW).collect()}
    assert backfilled == {1: (0, "APPROVED"), 2: (71, "REJECTED"), 3: (0, "APPROVED"), 4: (0, "APPROVED")}
