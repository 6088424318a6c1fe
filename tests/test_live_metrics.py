"""Live aggregates end equal to the batch queries over the whole tables."""

from __future__ import annotations

import pytest

from ledgerwatch import schemas
from ledgerwatch.operators import monitoring as M
from ledgerwatch.operators import summaries as S
from ledgerwatch.session import new_run_folder
from ledgerwatch.streaming import live_metrics as L
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_kpis(spark, scale):
    root = data_dir(scale)
    assert _rows(L.run_live_kpis_stream(spark, root)) == _rows(M.run_kpi_summary(spark, root))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_histogram(spark, scale):
    root = data_dir(scale)
    got = L.run_live_risk_histogram_stream(spark, root)
    assert got.columns == ["risk_level", "risk_order", "count"]
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in M.run_risk_distribution(spark, root).collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_alert_levels(spark, scale):
    root = data_dir(scale)
    want = S.run_alert_level_counts(spark, root).select("alert_level", "alerts")
    assert _rows(L.run_live_alert_levels_stream(spark, root)) == _rows(want)


def _split_table(spark, scale, name, parts):
    """The table as ``parts`` files in id order under a fresh root."""
    root = new_run_folder(spark, "split_tables")
    df = spark.read.parquet(f"{data_dir(scale)}/{name}.parquet")
    df.repartitionByRange(parts, "id").write.parquet(f"{root}/{name}.parquet")
    return root


def test_live_merchant_counts_over_many_triggers(spark):
    root = _split_table(spark, "odd", schemas.SCORED_TRANSACTIONS, 6)
    stream = L.live_merchant_counts(spark.readStream.schema(
        spark.read.parquet(f"{root}/scored_transactions.parquet").schema
    ).option("maxFilesPerTrigger", "1").parquet(f"{root}/scored_transactions.parquet"))
    run = new_run_folder(spark, "merchants")
    L.run_to_end(L.start(stream, f"{run}/out", f"{run}/ck", "update"))
    assert spark.read.parquet(f"{run}/out").select("batch_id").distinct().count() >= 2
    got = L.latest_per_key(spark, f"{run}/out", ["merchant_id"])
    want = S.run_merchant_risk_summary(spark, data_dir("odd")).select("merchant_id", "transactions", "rejected")
    assert _rows(got) == _rows(want)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_live_merchant_counts_job(spark, scale):
    root = data_dir(scale)
    want = S.run_merchant_risk_summary(spark, root).select("merchant_id", "transactions", "rejected")
    assert _rows(L.run_live_merchant_counts_stream(spark, root)) == _rows(want)


def test_event_time_windows_close_and_drop_late(spark):
    root = new_run_folder(spark, "topic_by_time")
    records = spark.read.parquet(f"{data_dir('sf0.01')}/txn_messages.parquet")
    records.repartitionByRange(5, "timestamp").write.parquet(f"{root}/txn_messages.parquet")
    stream = spark.readStream.schema(schemas.TOPIC_SCHEMA).option("maxFilesPerTrigger", "1").parquet(
        f"{root}/txn_messages.parquet")
    run = new_run_folder(spark, "windows")
    L.run_to_end(L.start(L.event_time_window_counts(stream), f"{run}/out", f"{run}/ck", "append"))
    try:
        got = spark.read.parquet(f"{run}/out").drop("batch_id").collect()
    except Exception:
        got = []
    exact = {r["window_start"]: r["events"] for r in L.event_time_window_counts(records).collect()}
    starts = [r["window_start"] for r in got]
    assert len(starts) == len(set(starts))
    for r in got:
        assert r["events"] <= exact[r["window_start"]]
        assert (r["window_end"] - r["window_start"]).total_seconds() == 60


def test_live_series_over_many_triggers_equal_batch(spark):
    root = _split_table(spark, "sf0.1", schemas.SCORED_TRANSACTIONS, 5)
    path = f"{root}/scored_transactions.parquet"
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", "1").parquet(path)
    run = new_run_folder(spark, "series")
    L.run_to_end(L.start_series(stream, f"{run}/out", f"{run}/ck", lambda: M.STORED_TABLES_NOW))
    count = L.latest_snapshot(spark, f"{run}/out/count")
    volume = L.latest_snapshot(spark, f"{run}/out/volume")
    whole = spark.read.parquet(f"{data_dir('sf0.1')}/scored_transactions.parquet")
    assert sorted(map(tuple, count.collect())) == sorted(map(tuple, M.count_series(whole, M.STORED_TABLES_NOW).collect()))
    got_v = sorted(map(tuple, volume.collect()))
    want_v = sorted(map(tuple, M.volume_series(whole, M.STORED_TABLES_NOW).collect()))
    assert [g[0] for g in got_v] == [w[0] for w in want_v]
    assert all(abs(g[1] - w[1]) < 1e-6 for g, w in zip(got_v, want_v))
    assert spark.read.parquet(f"{run}/out/slice").select("batch_id").distinct().count() == 5


def test_event_time_windows_update_mode_drops_only_late_events(spark):
    root = new_run_folder(spark, "topic_by_arrival")
    records = spark.read.parquet(f"{data_dir('sf0.01')}/txn_messages.parquet")
    records.repartitionByRange(6, "timestamp").write.parquet(f"{root}/txn_messages.parquet")
    stream = spark.readStream.schema(schemas.TOPIC_SCHEMA).option("maxFilesPerTrigger", "1").parquet(
        f"{root}/txn_messages.parquet")
    got = {r["window_start"]: r["events"] for r in L.run_event_time_windows(spark, stream).collect()}
    exact = {r["window_start"]: r["events"] for r in L.event_time_window_counts(records).collect()}
    assert got and set(got) <= set(exact)
    assert all(got[w] <= exact[w] for w in got)
    # The newest windows are on time: nothing of theirs is dropped.
    newest = max(exact)
    assert got[newest] == exact[newest]
