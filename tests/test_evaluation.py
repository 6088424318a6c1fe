"""Evaluation metrics against DuckDB and against hand-computed cases."""

from __future__ import annotations

import pytest

from ledgerwatch.operators import evaluation as E
from tests.conftest import data_dir
from tests.oracle import assert_same

SCALES = ["sf0.01", "odd", "sf0.1"]


@pytest.mark.parametrize("scale", SCALES)
def test_confusion_matrix(spark, duck, scale):
    assert_same(E.run_confusion_matrix_at_cut(spark, data_dir(scale)), duck(scale), E.CONFUSION_MATRIX_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_classification_report(spark, duck, scale):
    df = E.run_classification_report_at_cut(spark, data_dir(scale))
    assert_same(df, duck(scale), E.CLASSIFICATION_REPORT_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_roc_auc(spark, duck, scale):
    assert_same(E.run_roc_auc_exact(spark, data_dir(scale)), duck(scale), E.ROC_AUC_EXACT_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_roc_curve(spark, duck, scale):
    assert_same(E.run_roc_curve_points(spark, data_dir(scale)), duck(scale), E.ROC_CURVE_POINTS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_choose_threshold(spark, duck, scale):
    df = E.run_choose_threshold_for_recall(spark, data_dir(scale))
    assert_same(df, duck(scale), E.CHOOSE_THRESHOLD_FOR_RECALL_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_threshold_sweep(spark, duck, scale):
    assert_same(E.run_threshold_sweep(spark, data_dir(scale)), duck(scale), E.THRESHOLD_SWEEP_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_calibration(spark, duck, scale):
    df = E.run_probability_calibration(spark, data_dir(scale))
    assert_same(df, duck(scale), E.PROBABILITY_CALIBRATION_SQL)


def _lp(spark, rows):
    return spark.createDataFrame(rows, "label int, p double")


def test_published_confusion_gives_published_report(spark):
    # TN 56,848; FP 16; FN 16; TP 82 at the 0.5 cut.
    rows = [(0, 0.1)] * 56848 + [(0, 0.9)] * 16 + [(1, 0.1)] * 16 + [(1, 0.9)] * 82
    report = {r["label"]: r for r in E.classification_report(_lp(spark, rows)).collect()}
    assert report["1"]["precision"] == pytest.approx(82 / 98)
    assert report["1"]["recall"] == pytest.approx(82 / 98)
    assert round(report["1"]["f1"], 4) == 0.8367
    assert round(report["accuracy"]["f1"], 4) == 0.9994
    assert report["accuracy"]["support"] == 56962


def test_auc_ties_and_edges(spark):
    assert E.roc_auc(_lp(spark, [(0, 0.3), (1, 0.3), (0, 0.3), (1, 0.3)])).first()["roc_auc"] == 0.5
    assert E.roc_auc(_lp(spark, [(0, 0.1), (1, 0.9)])).first()["roc_auc"] == 1.0
    assert E.roc_auc(_lp(spark, [(0, 0.1), (0, 0.9)])).first()["roc_auc"] is None
    assert E.roc_auc(_lp(spark, [(0, 0.9), (1, 0.1), (1, 0.95)])).first()["roc_auc"] == 0.5


def test_auc_many_ranges_matches_single_range(spark):
    # Forces the range-partitioned running totals through many ranges.
    import random

    rng = random.Random(7)
    rows = [(int(rng.random() < 0.2), round(rng.random(), 3)) for _ in range(3000)]
    lp = _lp(spark, rows)
    from ledgerwatch.operators import ordering

    dist = E._distinct_scores(lp)
    many = ordering.running_totals(dist, ["p"], sums=["neg"], rows_per_range=37).collect()
    one = ordering.running_totals(dist, ["p"], sums=["neg"]).collect()
    assert sorted((r["p"], r["neg_before"]) for r in many) == sorted((r["p"], r["neg_before"]) for r in one)
    pos = [p for l, p in rows if l == 1]
    neg = [p for l, p in rows if l == 0]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert E.roc_auc(lp).first()["roc_auc"] == pytest.approx(brute, abs=1e-12)


def test_no_predicted_positives_gives_zero_precision(spark):
    report = {r["label"]: r for r in E.classification_report(_lp(spark, [(0, 0.1), (1, 0.2)])).collect()}
    assert report["1"]["precision"] == 0.0
    assert report["1"]["recall"] == 0.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_auc_equals_pairwise_definition(spark, duck, scale):
    rows = duck(scale).execute(
        "SELECT Class, fraud_probability FROM scored_transactions WHERE Class IN (0, 1) "
        "AND fraud_probability IS NOT NULL AND NOT isnan(fraud_probability)").fetchall()
    pos = [p for c, p in rows if c == 1]
    neg = [p for c, p in rows if c == 0]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    got = E.run_roc_auc_exact(spark, data_dir(scale)).first()
    assert (got["positives"], got["negatives"]) == (len(pos), len(neg))
    assert got["roc_auc"] == pytest.approx(brute, abs=1e-12)
