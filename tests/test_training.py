"""Split, scaler, class weight and model bundle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.operators.card_data import card_row_numbers
from ledgerwatch.plans import training as TR
from ledgerwatch.session import new_run_folder
from tests.conftest import data_dir
from tests.oracle import assert_same

SCALES = ["sf0.01", "odd", "sf0.1"]


@pytest.mark.parametrize("scale", SCALES)
def test_class_weight(spark, duck, scale):
    assert_same(TR.run_positive_class_weight(spark, data_dir(scale)), duck(scale), TR.POSITIVE_CLASS_WEIGHT_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_split_sizes(spark, duck, scale):
    df = TR.run_stratified_holdout_split(spark, data_dir(scale))
    assert_same(df, duck(scale), TR.STRATIFIED_SPLIT_SIZES_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_scaling_stats(spark, duck, scale):
    assert_same(TR.run_feature_scaling_stats(spark, data_dir(scale)), duck(scale), TR.FEATURE_SCALING_STATS_SQL,
                rel=1e-9)


def _usable(spark, scale):
    return TR.usable_rows(card_row_numbers(spark.read.parquet(f"{data_dir(scale)}/card_rows.parquet")))


def test_split_is_a_partition_and_reproducible(spark):
    usable = _usable(spark, "sf0.1")
    a = {(r["row_index"], r["split"]) for r in TR.stratified_split(usable).collect()}
    b = {(r["row_index"], r["split"]) for r in TR.stratified_split(usable).collect()}
    assert a == b
    ids = [i for i, _ in a]
    assert len(ids) == len(set(ids)) == usable.count()
    other = {(r["row_index"], r["split"]) for r in TR.stratified_split(usable, seed=7).collect()}
    assert other != a


def test_split_same_with_many_ranges(spark):
    usable = _usable(spark, "sf0.1")
    one = {(r["row_index"], r["split"]) for r in TR.stratified_split(usable).collect()}
    many = {(r["row_index"], r["split"]) for r in TR.stratified_split(usable, rows_per_range=97).collect()}
    assert many == one


def test_class_weight_published_counts(spark):
    # 227,451 + 56,863 negatives and 394 + 98 positives give the published 577.29.
    df = spark.range(227451 + 56863).select(F.lit(0).alias("Class")).unionByName(
        spark.range(394 + 98).select(F.lit(1).alias("Class"))
    )
    row = TR.class_weight(df).first()
    assert (row["train_negatives"], row["train_positives"]) == (227451, 394)
    assert round(row["positive_weight"], 2) == 577.29


def test_scaler_edges(spark):
    rows = [tuple([float(v)] * 30) for v in (1, 2, 3)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in schemas.FEATURES))
    const = df.withColumn("V5", F.lit(4.0))
    stats = {r["feature"]: r for r in TR.scaler_stats(const).collect()}
    assert stats["V1"]["mean"] == 2.0 and round(stats["V1"]["stddev_pop"], 4) == 0.8165
    assert stats["V5"]["stddev_pop"] == 0.0 and stats["V5"]["scale"] == 1.0
    z = TR.standardize(const, TR.fit_scaler(const)).select("z_V1", "z_V5").collect()
    assert [r["z_V5"] for r in z] == [0.0, 0.0, 0.0]
    assert sorted(round(r["z_V1"], 6) for r in z) == [-1.224745, 0.0, 1.224745]


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_standardized_features_have_unit_spread(spark, scale):
    df = TR.run_standardize_card_features(spark, data_dir(scale))
    assert df.count() == _usable(spark, scale).count()
    stats = df.agg(*[F.avg(n).alias(f"m_{n}") for n in schemas.FEATURES],
                   *[F.stddev_pop(n).alias(f"s_{n}") for n in schemas.FEATURES]).first()
    for n in schemas.FEATURES:
        assert abs(stats[f"m_{n}"]) < 1e-9
        assert abs(stats[f"s_{n}"] - 1.0) < 1e-9


def test_bundle_round_trip_and_missing_parts(spark):
    usable = _usable(spark, "sf0.01")
    scaler = TR.fit_scaler(usable)
    weighted = TR.standardize(usable, scaler).withColumn("_weight", F.lit(1.0))
    classifier = TR.classifier_pipeline(TR.boosted_trees(trees=3)).fit(weighted)
    folder = new_run_folder(spark, "bundle_test")
    TR.save_bundle(spark, folder, scaler, classifier, threshold=0.65)
    s2, c2, threshold = TR.load_bundle(spark, folder)
    assert threshold == 0.65
    before = {r["row_index"]: r["fraud_probability"] for r in TR.predict(usable, scaler, classifier).collect()}
    after = {r["row_index"]: r["fraud_probability"] for r in TR.predict(usable, s2, c2).collect()}
    assert before == after
    assert all(0.0 <= p <= 1.0 for p in before.values())
    no_sidecar = new_run_folder(spark, "bundle_test")
    TR.save_bundle(spark, no_sidecar, scaler, classifier, threshold=None)
    assert TR.load_bundle(spark, no_sidecar)[2] == 0.70
    partial = new_run_folder(spark, "bundle_test")
    scaler.write().save(f"{partial}/{TR.SCALER}")
    with pytest.raises(TR.MissingBundlePart):
        TR.load_bundle(spark, partial)


def test_class_is_never_a_feature(spark):
    usable = _usable(spark, "sf0.01")
    scaler = TR.fit_scaler(usable)
    classifier = TR.classifier_pipeline(TR.boosted_trees(trees=2)).fit(
        TR.standardize(usable, scaler).withColumn("_weight", F.lit(1.0)))
    assembler = classifier.stages[0]
    assert "Class" not in assembler.getInputCols() and "z_Class" not in assembler.getInputCols()
    flipped = usable.withColumn("Class", 1 - F.col("Class"))
    a = {r["row_index"]: r["fraud_probability"] for r in TR.predict(usable, scaler, classifier).collect()}
    b = {r["row_index"]: r["fraud_probability"] for r in TR.predict(flipped, scaler, classifier).collect()}
    assert a == b


def test_evaluation_can_run_twice_on_one_bundle(spark):
    root = data_dir("sf0.001")
    folder = new_run_folder(spark, "eval_twice")
    TR.train_fraud_model(spark, spark.read.parquet(f"{root}/card_rows.parquet"), folder, TR.boosted_trees(trees=3)).collect()
    first = TR.evaluate_fraud_model(spark, folder).collect()
    second = TR.evaluate_fraud_model(spark, folder).collect()
    assert first == second and [r["cut"] for r in first] == [0.5, 0.7]
    for r in first:
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] > 0


def test_a_fit_deals_its_rows_evenly_over_the_cores(spark, monkeypatch):
    sizes = []

    class Recorder:
        def fit(self, rows):
            sizes.extend(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())

    monkeypatch.setattr(TR, "classifier_pipeline", lambda classifier: Recorder())
    features = [(F.col("id") % (k + 2)).cast("double").alias(n) for k, n in enumerate(schemas.FEATURES)]
    rows = spark.range(40_000, numPartitions=1).select((F.col("id") % 2).cast("int").alias("Class"), *features)
    TR.fit_model(rows, None, 1.0)
    assert len(sizes) == 4 and sum(sizes) == 40_000 and max(sizes) < 11_000
