"""Repaired result tables and the feature drift report."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.operators import drift, repair
from ledgerwatch.operators.messages import decode_event_messages
from ledgerwatch.session import new_run_folder
from ledgerwatch.sources import tables
from tests.conftest import data_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repaired_transactions(spark, duck, scale):
    assert_same(repair.run_repair_result_tables(spark, data_dir(scale)), duck(scale), repair.REPAIRED_TRANSACTIONS_SQL)


def test_retried_rows_are_merged_and_a_second_repair_removes_nothing(spark):
    # Made-up rows: a batch stored twice, an id reused by a later run, and rows that can't be identified.
    rows = [
        (1, "t1", 1.0, "2026-03-02T10:00:00.5"),
        (2, "t1", 1.0, "2026-03-02T10:00:00"),
        (3, "t1", 1.0, "2026-03-03T10:00:00"),
        (4, None, 1.0, "2026-03-02T10:00:00"),
        (5, None, 1.0, "2026-03-02T10:00:00"),
        (6, "t2", None, "2026-03-02T10:00:00"),
        (7, "t2", None, "2026-03-02T10:00:00"),
        (8, "t3", math.nan, None),
    ]
    known = spark.createDataFrame(rows, "id long, transaction_id string, Time double, event_time string")

    def table(schema):
        return known.select(
            *[F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
        )

    folder = new_run_folder(spark, "repair_test")
    repair.repair_result_tables(table(schemas.TRANSACTIONS_SCHEMA), table(schemas.ALERTS_SCHEMA).where("id > 1"), folder)
    kept = tables.read_scored(spark, folder)
    found = {r["id"]: (r["copies"], r["alert_id"]) for r in kept.collect()}
    assert found == {1: (2, 2), 3: (1, 3), 4: (1, None), 5: (1, None), 6: (2, 6), 8: (1, None)}
    alerts = tables.read_alerts(spark, folder)
    assert sorted(r["id"] for r in alerts.collect()) == [2, 3, 4, 5, 6, 8]
    again = repair.repaired_transactions(kept.select(schemas.TRANSACTIONS_COLUMNS), alerts)
    assert again.count() == kept.count() and again.where("copies > 1").isEmpty()


def _expected_drift(reference: list[float], live: list[float]) -> float:
    """The index read off sorted lists."""
    reference = sorted(reference)
    edges = [reference[-(-k * len(reference) // 10) - 1] for k in range(1, 10)]

    def shares(values):
        bins = [0] * 10
        for v in values:
            bins[sum(e < v for e in edges)] += 1
        return [max(n / len(values), 0.0001) for n in bins]

    return sum((l - r) * math.log(l / r) for r, l in zip(shares(reference), shares(live), strict=True))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_against_sorted_lists(spark, scale):
    root = data_dir(scale)
    report = {r["feature"]: r for r in drift.run_feature_drift_report(spark, root).collect()}
    assert list(sorted(report)) == sorted(schemas.FEATURES)
    cards = tables.read_card_rows(spark, root)
    events = decode_event_messages(tables.read_messages(spark, root))
    for name in ("Time", "V3", "V28", "Amount"):
        reference, live = (
            [r[0] for r in rows.select(name).collect() if r[0] is not None and math.isfinite(r[0])]
            for rows in (cards, events)
        )
        row = report[name]
        assert (row["reference_rows"], row["live_rows"]) == (len(reference), len(live))
        assert row["live_mean"] == pytest.approx(sum(live) / len(live))
        assert row["psi"] == pytest.approx(_expected_drift(reference, live), rel=1e-9, abs=1e-12)


def test_drift_does_not_depend_on_ranges_and_needs_both_sides(spark):
    cards = tables.read_card_rows(spark, data_dir("sf0.001"))
    shifted = cards.withColumn("V1", F.col("V1") + 5)
    whole = {r["feature"]: r["psi"] for r in drift.feature_drift(cards, shifted).collect()}
    cut = {r["feature"]: r["psi"] for r in drift.feature_drift(cards, shifted, rows_per_range=500).collect()}
    assert cut == pytest.approx(whole)
    assert whole["V1"] > 1 and whole["V2"] == pytest.approx(0)
    nothing = drift.feature_drift(cards, cards.limit(0)).collect()
    assert len(nothing) == 30 and all(r["psi"] is None and r["live_rows"] == 0 for r in nothing)
