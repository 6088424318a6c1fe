"""Monitoring panels against DuckDB over the stored tables."""

from __future__ import annotations

import pytest

from ledgerwatch.operators import monitoring as M
from tests.conftest import data_dir
from tests.oracle import assert_same

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_kpi_summary(spark, duck, scale):
    assert_same(M.run_kpi_summary(spark, data_dir(scale)), duck(scale), M.KPI_SUMMARY_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_status_shares(spark, duck, scale):
    assert_same(M.run_status_shares(spark, data_dir(scale)), duck(scale), M.STATUS_SHARES_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_risk_distribution(spark, duck, scale):
    df = M.run_risk_distribution(spark, data_dir(scale))
    assert_same(df, duck(scale), M.RISK_DISTRIBUTION_SQL, ordered=True)


@pytest.mark.parametrize("scale", SCALES)
def test_latest_transactions(spark, duck, scale):
    df = M.run_latest_transactions(spark, data_dir(scale))
    assert_same(df, duck(scale), M.LATEST_TRANSACTIONS_SQL, ordered=True)


@pytest.mark.parametrize("scale", SCALES)
def test_normalize_monitoring_rows(spark, duck, scale):
    df = M.run_normalize_monitoring_rows(spark, data_dir(scale))
    assert_same(df, duck(scale), M.normalize_monitoring_rows_sql(M.STORED_TABLES_NOW))


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_count_series(spark, duck, scale):
    df = M.run_count_series(spark, data_dir(scale))
    assert_same(df, duck(scale), M.count_series_sql(M.STORED_TABLES_NOW), ordered=True)


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_volume_series(spark, duck, scale):
    df = M.run_volume_series(spark, data_dir(scale))
    assert_same(df, duck(scale), M.volume_series_sql(M.STORED_TABLES_NOW), ordered=True)


@pytest.mark.parametrize("scale", SCALES)
def test_series_peak(spark, duck, scale):
    assert_same(M.run_series_peak(spark, data_dir(scale)), duck(scale), M.series_peak_sql(M.STORED_TABLES_NOW))


def test_empty_tables_give_zeros(spark):
    from ledgerwatch import schemas

    empty_t = spark.createDataFrame([], schemas.TRANSACTIONS_SCHEMA)
    empty_a = spark.createDataFrame([], schemas.ALERTS_SCHEMA)
    row = M.kpi_summary(empty_t, empty_a).first()
    assert tuple(row) == (0, 0, 0, 0, 0.0, 0.0)
    bands = M.risk_distribution(empty_t).collect()
    assert [r["count"] for r in bands] == [0] * 6
    assert M.count_series(empty_t, M.STORED_TABLES_NOW).count() == 0
    assert M.volume_series(empty_t, M.STORED_TABLES_NOW).count() == 0
    assert M.series_peak(M.count_series(empty_t, M.STORED_TABLES_NOW)).first()["peak"] == 0
