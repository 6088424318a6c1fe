"""The model jobs as users run them: one training, then evaluation, scoring and comparison."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from ledgerwatch.operators.cleaning import model_ready
from ledgerwatch.operators.messages import run_clean_event_table
from ledgerwatch.plans import comparison, explanation, retraining, scoring, training
from ledgerwatch.session import new_run_folder
from ledgerwatch.sources import tables
from ledgerwatch.streaming import scoring as stream_scoring
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def summary(spark, root):
    """Trained with logistic regression, which is quick; later jobs reuse the bundle."""
    folder = new_run_folder(spark, "model_queries_test")
    row = training.train_fraud_model(spark, tables.read_card_rows(spark, root), folder, LogisticRegression()).first()
    training.remember_bundle(spark, root, folder)
    return row


def test_training_summary(spark, root, summary):
    sizes = {r["Class"]: r for r in training.run_stratified_holdout_split(spark, root).collect()}
    assert summary["train_rows"] == sum(r["train_rows"] for r in sizes.values())
    assert summary["test_rows"] == sum(r["test_rows"] for r in sizes.values())
    assert (summary["train_positives"], summary["test_positives"]) == (sizes[1]["train_rows"], sizes[1]["test_rows"])
    assert summary["positive_weight"] == pytest.approx(sizes[0]["train_rows"] / sizes[1]["train_rows"])
    assert summary["test_auc"] > 0.5


def test_evaluation_agrees_with_the_summary(spark, root, summary):
    cuts = training.run_evaluate_fraud_model(spark, root).collect()
    assert [r["cut"] for r in cuts] == [0.5, 0.7]
    for r in cuts:
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == summary["test_rows"]
        assert r["fn"] + r["tp"] == summary["test_positives"]
        assert r["roc_auc"] == pytest.approx(summary["test_auc"])
    assert cuts[0]["tp"] + cuts[0]["fp"] >= cuts[1]["tp"] + cuts[1]["fp"]


def test_batch_scores_follow_the_live_rule(spark, root, summary):
    scored = scoring.run_batch_score_card_rows(spark, root).toPandas()
    numbered = training.card_row_numbers(tables.read_card_rows(spark, root))
    ready = model_ready(numbered).select("row_index", F.xxhash64(*training.schemas.FEATURES).alias("same")).toPandas()
    assert sorted(scored["row_index"]) == sorted(ready["row_index"])
    assert ((scored["status"] == "REJECTED") == (scored["fraud_probability"] >= 0.7)).all()
    assert scored["fraud_probability"].between(0, 1).all()
    assert (scored.merge(ready, on="row_index").groupby("same")["fraud_probability"].nunique() == 1).all()


def test_reloaded_bundle_scores_alike(spark, root, summary):
    rows = training.run_model_bundle_roundtrip(spark, root)
    assert rows.count() == summary["train_rows"] + summary["test_rows"]
    assert rows.where(~F.col("fraud_probability").eqNullSafe(F.col("reloaded_probability"))).isEmpty()


def test_comparison_chooses_and_saves_the_best(spark, root, summary):
    folder = new_run_folder(spark, "comparison_test")
    candidates = {
        "trees": training.boosted_trees(trees=3),
        "regression": LogisticRegression(),
        # Without any iteration every row gets the same probability.
        "constant": LogisticRegression(maxIter=0),
    }
    cards = tables.read_card_rows(spark, root)
    rows = {r["classifier"]: r for r in comparison.compare_fraud_classifiers(cards, folder, candidates).collect()}
    assert rows.keys() == candidates.keys()
    (chosen,) = [r for r in rows.values() if r["chosen"]]
    assert chosen["validation_auc"] == max(r["validation_auc"] for r in rows.values()) > 0.5
    assert chosen["test_auc"] is not None and [r["test_auc"] for r in rows.values()].count(None) == 2
    assert chosen["fit_rows"] + chosen["validation_rows"] == summary["train_rows"]
    assert chosen["test_rows"] == summary["test_rows"]
    assert training.load_bundle(spark, f"{folder}/{comparison.BUNDLE}")[2] == 0.7
    one_class = comparison.compare_fraud_classifiers(
        tables.read_card_rows(spark, root).where("Class = 0"), new_run_folder(spark, "comparison_test"), candidates
    )
    assert one_class.isEmpty()


def test_explanations_of_rejected_events(spark, root, summary):
    records = tables.read_messages(spark, root)
    bundle = training.ensure_bundle(spark, root)
    got = explanation.run_explain_rejected_events(spark, root).toPandas()
    scorer, threshold = stream_scoring.bundle_scorer(spark, bundle)
    scored = stream_scoring.score_table(records, scorer, threshold).where("status = 'REJECTED'").toPandas()
    assert len(got) == 30 * len(scored) > 0
    assert set(zip(got["partition"], got["offset"])) == set(zip(scored["partition"], scored["offset"]))
    got = got.merge(scored, on=["partition", "offset"], suffixes=("", "_scored"))
    assert (got["fraud_probability"] == got["fraud_probability_scored"]).all()
    assert (got["value"] == [row[row["feature"]] for _, row in got.iterrows()]).all()
    for _, record in got.groupby(["partition", "offset"]):
        place = record["feature"].map(training.schemas.FEATURES.index)
        ordered = record.assign(place=place).sort_values(["contribution", "place"], ascending=[False, True])
        assert ordered["rank"].tolist() == list(range(1, 31))
    # One contribution by hand: the record scored with that feature at its mean.
    top = got[got["rank"] == 1].iloc[0]
    scaler, classifier, _ = training.load_bundle(spark, bundle)
    train = spark.read.parquet(f"{bundle}/{training.SPLITS}").where("split = 'train'")
    mean = train.agg(F.avg(top["feature"])).first()[0]
    row = {n: float(top[n]) for n in training.schemas.FEATURES} | {top["feature"]: mean}
    changed = training.predict(spark.createDataFrame([row]), scaler, classifier).first()["fraud_probability"]
    assert top["contribution"] == pytest.approx(top["fraud_probability"] - changed, abs=1e-9)


def test_retraining_promotes_the_better_model(spark, root, summary):
    events, records = run_clean_event_table(spark, root), tables.read_messages(spark, root)
    live = retraining.newest_fifth(events, records, rows_per_range=3000)
    times = records.select("partition", "offset", "timestamp").toPandas()
    found = live.select("partition", "offset", "Class", "newest").toPandas().merge(times, on=["partition", "offset"])
    for _, rows in found.groupby("Class"):
        newest = rows.sort_values(["timestamp", "partition", "offset"], ascending=False)["newest"].tolist()
        quota = (2 * len(rows) + 5) // 10
        assert newest == [True] * quota + [False] * (len(rows) - quota)
    current = training.ensure_bundle(spark, root)
    for classifier, expected in ((LogisticRegression(maxIter=0), "current"), (LogisticRegression(), None)):
        folder = new_run_folder(spark, "retraining_test")
        report, promoted = retraining.retrain_on_live_events(live, current, folder, classifier)
        rows = {r["model"]: r for r in report.collect()}
        assert rows.keys() == {"current", "retrained"}
        better = "retrained" if rows["retrained"]["auc"] > rows["current"]["auc"] else "current"
        assert [m for m, r in rows.items() if r["promoted"]] == [expected or better]
        assert promoted == (current if rows["current"]["promoted"] else folder)
        assert rows["current"]["fit_rows"] == summary["train_rows"]
        assert rows["retrained"]["fit_rows"] == summary["train_rows"] + (~found["newest"]).sum()
        assert rows["current"]["test_rows"] == rows["retrained"]["test_rows"] == found["newest"].sum()
    assert training.evaluate_fraud_model(spark, folder).count() == 2


def test_records_are_dealt_to_all_cores_before_they_are_decoded(spark, root, summary):
    explained = explanation.run_explain_rejected_events(spark, root)
    plan = explained._jdf.queryExecution().executedPlan().toString()
    assert plan.index("from_json") < plan.index("Exchange hashpartitioning(partition")
    assert plan.count("Exchange") == 1


def test_held_out_rows_are_scored_by_several_tasks(spark, monkeypatch):
    tasks = []

    def predict(rows, scaler, model):
        tasks.append(rows.rdd.getNumPartitions())
        return rows.withColumn("fraud_probability", F.col("Class").cast("double"))

    monkeypatch.setattr(training, "predict", predict)
    rows = spark.range(0, 25_000, 1, 1).select((F.col("id") % 2).cast("int").alias("Class"))
    assert comparison._auc(rows, None, None) == 1.0
    assert tasks[0] > 1
