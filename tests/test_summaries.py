"""Summaries, audits and approximate queries against DuckDB."""

from __future__ import annotations

import pytest

from ledgerwatch.operators import approximate as A
from ledgerwatch.operators import audit as U
from ledgerwatch.operators import summaries as S
from tests.conftest import data_dir
from tests.oracle import assert_same, duck_rows, spark_rows

SCALES = ["sf0.01", "odd", "sf0.1"]

CASES = [
    (S.run_merchant_risk_summary, S.MERCHANT_RISK_SUMMARY_SQL),
    (S.run_customer_risk_summary, S.CUSTOMER_RISK_SUMMARY_SQL),
    (S.run_transaction_type_summary, S.TRANSACTION_TYPE_SUMMARY_SQL),
    (S.run_hourly_status_counts, S.HOURLY_STATUS_COUNTS_SQL),
    (S.run_daily_outcome_counts, S.DAILY_OUTCOME_COUNTS_SQL),
    (S.run_risk_bins_by_day, S.RISK_BINS_BY_DAY_SQL),
    (S.run_top_merchants_by_rejections, S.TOP_MERCHANTS_BY_REJECTIONS_SQL),
    (S.run_repeated_transaction_ids, S.REPEATED_TRANSACTION_IDS_SQL),
    (S.run_alert_level_counts, S.ALERT_LEVEL_COUNTS_SQL),
    (S.run_full_count_series, S.FULL_COUNT_SERIES_SQL),
    (U.run_decision_rules, U.decision_rules_sql()),
    (U.run_decision_audit, U.DECISION_AUDIT_SQL),
    (U.run_batch_write_counts, U.BATCH_WRITE_COUNTS_SQL),
    (U.run_alert_reconciliation, U.ALERT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_duckdb(spark, duck, scale, job, sql):
    assert_same(job(spark, data_dir(scale)), duck(scale), sql)


def test_decision_edges(spark):
    from ledgerwatch.functions import decisions as D
    from pyspark.sql import functions as F

    probs = [0.0, 0.2, 0.29, 0.6999, 0.7, 0.8, 0.899, 0.9, 1.0]
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    score = D.risk_score("p")
    rows = df.select(score.alias("s"), D.status("p").alias("st"), D.alert_level(score).alias("lvl"),
                     D.risk_band(score).alias("band")).collect()
    assert [r["s"] for r in rows] == [0, 20, 28, 69, 70, 80, 89, 90, 100]
    assert [r["st"] for r in rows] == ["APPROVED"] * 4 + ["REJECTED"] * 5
    assert [r["lvl"] for r in rows] == ["LOW"] * 4 + ["MEDIUM", "HIGH", "HIGH", "CRITICAL", "CRITICAL"]
    assert [r["band"] for r in rows] == ["0-20", "20-40", "20-40", "60-80", "60-80", "80-90", "80-90",
                                         "90-100", "90-100"]
    assert df.select(D.risk_score(F.lit(float("nan")))).first()[0] is None


def _by_key(rows, width):
    return {r[:width]: r[width:] for r in rows}


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_customers(spark, duck, scale):
    got = _by_key(spark_rows(A.run_approx_distinct_customers_per_merchant(spark, data_dir(scale))), 1)
    want = _by_key(duck_rows(duck(scale), A.EXACT_DISTINCT_CUSTOMERS_PER_MERCHANT_SQL), 1)
    assert got.keys() == want.keys()
    for k, (n, est) in got.items():
        wn, exact = want[k]
        assert n == wn
        if exact < 100:
            assert est == exact
        assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_approx_daily_devices(spark, duck, scale):
    got = _by_key(spark_rows(A.run_approx_daily_distinct_devices(spark, data_dir(scale))), 1)
    want = _by_key(duck_rows(duck(scale), A.EXACT_DAILY_DISTINCT_DEVICES_SQL), 1)
    assert got.keys() == want.keys()
    for k, (n, dev, cus) in got.items():
        wn, wdev, wcus = want[k]
        assert n == wn
        assert abs(dev - wdev) <= 0.05 * wdev and abs(cus - wcus) <= 0.05 * wcus


def _rank_ok(values, v, q, tol):
    """The value's rank span lies within tol * n of q * n, plus one position
    for the integer ranks of small groups."""
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    slack = tol * n + 1 + 1e-9
    return lo <= hi and lo - slack <= q * n <= hi + slack


@pytest.mark.parametrize("scale", SCALES)
def test_approx_amount_quantiles(spark, duck, scale):
    con = duck(scale)
    got = spark_rows(A.run_approx_amount_quantiles_by_type(spark, data_dir(scale)))
    for t, n, p50, p90, p99 in got:
        vals = [r[0] for r in con.execute(
            "SELECT Amount FROM scored_transactions WHERE Amount IS NOT NULL AND NOT isnan(Amount) "
            "AND transaction_type IS NOT DISTINCT FROM ?", [t]).fetchall()]
        assert n == len(vals)
        assert p50 <= p90 <= p99
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert _rank_ok(vals, v, q, 0.01)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_risk_percentiles(spark, duck, scale):
    con = duck(scale)
    rows = spark_rows(A.run_approx_risk_percentiles(spark, data_dir(scale)))
    probs = [r[0] for r in con.execute(
        "SELECT fraud_probability FROM scored_transactions "
        "WHERE fraud_probability IS NOT NULL AND NOT isnan(fraud_probability)").fetchall()]
    scores = [r[0] for r in con.execute(
        "SELECT risk_score FROM scored_transactions WHERE risk_score IS NOT NULL").fetchall()]
    assert [r[0] for r in rows] == [0.5, 0.9, 0.99, 0.999]
    for q, p, s in rows:
        assert _rank_ok(probs, p, q, 0.001)
        assert _rank_ok(scores, s, q, 0.001)
    assert [r[1] for r in rows] == sorted(r[1] for r in rows)
    assert [r[2] for r in rows] == sorted(r[2] for r in rows)
