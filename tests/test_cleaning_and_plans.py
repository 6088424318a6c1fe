"""Cleaning steps, plan shapes, and independence from partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.operators import audit as U
from ledgerwatch.operators import card_data as C
from ledgerwatch.operators import cleaning as CL
from ledgerwatch.operators import evaluation as E
from ledgerwatch.operators import monitoring as M
from ledgerwatch.operators import summaries as S
from ledgerwatch.session import new_run_folder
from ledgerwatch.streaming import scoring as SC
from tests.conftest import data_dir


def _features_row(values):
    return dict(zip(schemas.FEATURES, values))


def test_require_features_names_the_missing(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "Time double, V1 double")
    with pytest.raises(CL.MissingFeatures) as err:
        CL.require_features(df)
    assert "V2" in str(err.value) and "Amount" in str(err.value) and "Time," not in str(err.value)


def test_coerce_and_drop(spark):
    cols = ", ".join(f"{n} string" if n == "V7" else f"{n} double" for n in schemas.FEATURES)
    good = [1.0] * 30
    rows = []
    # Made-up feature text for the test, including a value that is not a number.
    for v7 in ("1.5", "abc", None):
        r = list(good)
        r[7] = v7
        rows.append(tuple(r))
    inf = list(good)
    inf[3] = float("inf")
    inf[7] = "2"
    rows.append(tuple(inf))
    nan = list(good)
    nan[4] = float("nan")
    nan[7] = "2"
    rows.append(tuple(nan))
    df = spark.createDataFrame(rows, cols)
    out = CL.model_ready(df).collect()
    assert [r["V7"] for r in out] == [1.5]


def test_project_existing_keeps_order(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "Amount int, transaction_id string, Time double")
    assert CL.project_existing(df, schemas.TRANSACTIONS_COLUMNS).columns == ["transaction_id", "Time", "Amount"]


def test_predicted_label(spark):
    df = spark.createDataFrame([(0.5,), (0.51,), (0.7,)], "p double")
    assert [r[0] for r in df.select(E.predicted_label("p")).collect()] == [0, 1, 1]
    assert [r[0] for r in df.select(E.predicted_label("p", 0.7, inclusive=True)).collect()] == [0, 0, 1]


def test_string_insert_times_are_parsed(spark):
    df = spark.createDataFrame([(1, "2026-03-02 10:00:00"), (2, "garbage"), (3, None)], "id long, detected_at string")
    df = df.withColumns({"risk_score": F.lit(1), "status": F.lit("approved"), "Amount": F.lit(1.0),
                         "fraud_probability": F.lit(0.1)})
    got = {r["id"]: str(r["detected_at"]) for r in M.normalize_rows(df, M.STORED_TABLES_NOW).collect()}
    assert got[1] == "2026-03-02 10:00:00"
    assert got[2] == got[3] == str(M.STORED_TABLES_NOW)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_path_has_no_shuffle_and_no_python(spark):
    records = spark.read.parquet(f"{data_dir('sf0.01')}/txn_messages.parquet")
    plan = _plan(SC.score_table(records))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_no_python_udfs_in_reports(spark):
    root = data_dir("sf0.01")
    for job in (M.run_kpi_summary, S.run_merchant_risk_summary, U.run_alert_reconciliation,
                E.run_roc_auc_exact, C.run_card_row_numbers):
        plan = _plan(job(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def _rows(df):
    def key(t):
        return repr([f"{x:.9g}" if isinstance(x, float) else x for x in t])

    return sorted((tuple(r) for r in df.collect()), key=key)


def _same_rows(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not (u == pytest.approx(v, rel=1e-12, abs=1e-12) or (u != u and v != v)):
                    return False
            elif u != v:
                return False
    return True


def test_results_do_not_depend_on_partitioning(spark):
    src = data_dir("odd")
    root = new_run_folder(spark, "reshuffled")
    for name in ("scored_transactions", "fraud_alerts", "card_rows"):
        spark.read.parquet(f"{src}/{name}.parquet").repartition(7).write.parquet(f"{root}/{name}.parquet")
    for job in (M.run_kpi_summary, S.run_merchant_risk_summary, S.run_customer_risk_summary,
                U.run_alert_reconciliation, E.run_roc_auc_exact, E.run_threshold_sweep,
                C.run_card_duplicate_rows, C.run_card_dataset_profile):
        assert _same_rows(_rows(job(spark, root)), _rows(job(spark, src))), job.__name__


def test_auc_agrees_with_mllib_exact_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import array_to_vector

    lp = E.labelled_probabilities(spark.read.parquet(f"{data_dir('sf0.1')}/scored_transactions.parquet"))
    ours = E.roc_auc(lp).first()["roc_auc"]
    scored = lp.select(F.col("label").cast("double").alias("label"),
                       array_to_vector(F.array(1 - F.col("p"), F.col("p"))).alias("rawPrediction"))
    theirs = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(scored)
    assert ours == pytest.approx(theirs, abs=1e-9)
