"""Labelled-dataset jobs against DuckDB and a plain-Python reading."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

from ledgerwatch import schemas
from ledgerwatch.functions import producer as P
from ledgerwatch.operators import card_data as C
from ledgerwatch.operators.ordering import with_file_row_index
from tests.conftest import data_dir
from tests.oracle import assert_same

SCALES = ["sf0.01", "odd", "sf0.1"]


@pytest.mark.parametrize("scale", SCALES)
def test_profile(spark, duck, scale):
    assert_same(C.run_card_dataset_profile(spark, data_dir(scale)), duck(scale), C.CARD_DATASET_PROFILE_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_duplicates(spark, duck, scale):
    df = C.run_card_duplicate_rows(spark, data_dir(scale))
    assert_same(df, duck(scale), C.CARD_DUPLICATE_ROWS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_feature_profile(spark, duck, scale):
    df = C.run_feature_profile_by_class(spark, data_dir(scale))
    assert_same(df, duck(scale), C.feature_profile_by_class_sql(), rel=1e-7)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("scale", SCALES)
def test_row_numbers_follow_file_order(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/card_rows.parquet")
    got = sorted(C.card_row_numbers(rows).collect(), key=lambda r: r["row_index"])
    want = pq.read_table(f"{data_dir(scale)}/card_rows.parquet").to_pylist()
    assert [r["row_index"] for r in got] == list(range(len(want)))
    for g, w in zip(got, want):
        assert all(_same(g[c], w[c]) for c in C.CARD_COLUMNS)


def test_row_numbers_across_files(spark, tmp_path):
    # Several files: numbering continues across them in path order.
    folder = str(tmp_path / "multi")
    spark.range(0, 1000, numPartitions=7).selectExpr("id", "id * 2 AS twice").write.parquet(folder)
    numbered = with_file_row_index(spark.read.parquet(folder)).collect()
    import glob

    files = sorted(glob.glob(f"{folder}/*.parquet"))
    want = [r for f in files for r in pq.read_table(f).to_pylist()]
    got = sorted(numbered, key=lambda r: r["row_index"])
    assert [r["row_index"] for r in got] == list(range(len(want)))
    assert [r["id"] for r in got] == [w["id"] for w in want]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_events_table(spark, scale):
    got = sorted(C.run_card_events_table(spark, data_dir(scale)).collect(), key=lambda r: r["row_index"])
    again = sorted(C.run_card_events_table(spark, data_dir(scale)).collect(), key=lambda r: r["row_index"])
    assert len(got) == len(again)
    assert all(_same(a, b) for g, h in zip(got, again) for a, b in zip(g, h))
    for r in got:
        i = r["row_index"]
        assert r["transaction_id"] == f"TXN_{i:08d}"
        assert r["customer_id"] == f"CUS_{100000 + i % 5000}"
        assert r["account_id"] == f"ACC_{200000 + i % 5000}"
        assert r["device_id"] == f"DEV_{300000 + i % 3000}"
        assert r["channel"] == "mobile"
        assert r["transaction_type"] in P.TRANSACTION_TYPES
        assert 1000 <= int(r["merchant_id"][4:]) <= 9999 and r["merchant_id"].startswith("MER_")
        assert r["event_time"] == "2026-03-02T00:00:00.000000"


def test_ids_are_not_truncated(spark):
    df = spark.createDataFrame([(123456789,)], "i long")
    assert df.select(P.transaction_id("i")).first()[0] == "TXN_123456789"


@pytest.mark.parametrize("scale", ["odd"])
def test_published_values_round_trip(spark, scale):
    rows = pq.read_table(f"{data_dir(scale)}/card_rows.parquet").to_pylist()
    got = C.run_publish_card_events(spark, data_dir(scale)).collect()
    assert len(got) == len(rows)
    for r in got:
        src = rows[r["row_index"]]
        event = json.loads(r["value"])
        assert r["key"] == event["transaction_id"] == f"TXN_{r['row_index']:08d}"
        assert list(event) == [
            "transaction_id", "customer_id", "account_id", "device_id", "channel",
            "transaction_type", "merchant_id", "event_time", "Class"] + schemas.FEATURES
        assert event["Class"] == src["Class"]
        for name in schemas.FEATURES:
            assert _same(event[name], src[name]) or (event[name] is None and src[name] is None)
