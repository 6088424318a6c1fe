"""Training the fraud model: split, scale, weight, fit, evaluate, save.

The job runs on any labelled table with the 30 features and ``Class``:

1. Usable rows: label 0 or 1 and all 30 features present and finite.
2. Stratified split with exact quotas: per class, the ``round(0.2 n)`` rows
   with the smallest seeded hash of their row index are the test split.
   Ranks within a class come from range-partitioned running totals, so the
   large legitimate class is never ranked in one task.
3. Scaler: mean and population standard deviation of each feature on the
   training split (a deviation of 0 scales by 1), applied as plain column
   arithmetic in a saved ``SQLTransformer``.
4. Classifier: any Spark ML classifier with a probability column; by default
   gradient-boosted trees, each leaf holding at least 5% of the training
   weight. Positive rows are weighted by training negatives over training
   positives.
5. Evaluation: exact ROC-AUC on the test split.
6. Bundle: scaler and classifier saved as two pipeline models, with an
   optional threshold sidecar; the input's row and class profile, the
   splits and a one-row summary are written beside them.

The splits are written out before fitting, which fixes their membership and
cuts the lineage the boosting iterations would otherwise recompute.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import Classifier, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions import decisions as D
from ledgerwatch.functions import json_codec as J
from ledgerwatch.operators import evaluation as E
from ledgerwatch.operators.card_data import card_dataset_profile, card_row_numbers
from ledgerwatch.operators.ordering import ROWS_PER_RANGE, running_totals
from ledgerwatch.session import new_run_folder, shared_root
from ledgerwatch.sources import sinks
from ledgerwatch.sources import tables as T

TEST_SHARE = 0.2
SEED = 42
TREES = 200
DEPTH = 5
LEARNING_RATE = 0.1
MAX_BINS = 256
# Each leaf must carry at least this share of the (class-weighted) training
# weight. With positives weighted by hundreds, unconstrained first-order
# boosting grows leaves around one or two fraud rows and overfits; this is
# the counterpart of second-order boosting's minimum child weight and leaf
# regularization.
MIN_LEAF_WEIGHT_FRACTION = 0.05
# Rows a task of fitting or scoring works on: fewer aren't worth a task, more need too much memory.
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 1_000_000

SCALER = "scaler"
CLASSIFIER = "classifier"
THRESHOLD_FILE = "threshold.json"
SPLITS = "splits"
SUMMARY = "summary"
PROFILE = "profile"

_HASH_SPAN = 2**53


# --------------------------------------------------------------------------
# Rows, split and class weight


def usable_rows(numbered: DataFrame) -> DataFrame:
    """Rows with label 0 or 1 and all 30 features present and finite."""
    return numbered.where(F.col("Class").isin(0, 1) & J.complete_features())


def _test_quota(n):
    """round(0.2 n), halves away from zero, in integer arithmetic."""
    return F.floor((F.lit(2) * n + F.lit(5)) / F.lit(10))


def stratified_split(usable: DataFrame, seed: int = SEED, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``split`` ('test' or 'train') with exact per-class quotas.

    Each row's draw is a seeded hash of its row index; per class, the
    ``round(0.2 n)`` smallest draws go to test. The same seed and input give
    the same split.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("row_index")), F.lit(_HASH_SPAN)) / F.lit(float(_HASH_SPAN))
    keyed = usable.withColumns({"_draw": draw, "_one": F.lit(1)})
    ranked = running_totals(
        keyed, ["_draw", "row_index"], sums=["_one"], partition_by=["Class"], with_totals=True,
        rows_per_range=rows_per_range, uniform_key=True, materialize=False,
    )
    split = F.when(F.col("_one_before") < _test_quota(F.col("_one_total")), F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_draw", "_one", "_one_before", "_one_total")


def split_sizes(split: DataFrame) -> DataFrame:
    """Per class: rows, test rows, train rows."""
    return split.groupBy("Class").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
    )


def class_weight(usable: DataFrame) -> DataFrame:
    """One row: training negatives, positives and their ratio (null without positives).

    Depends only on the class counts: each class keeps n - round(0.2 n) rows.
    """
    counts = usable.agg(
        F.count_if(F.col("Class") == 0).alias("_n0"), F.count_if(F.col("Class") == 1).alias("_n1")
    )
    neg = (F.col("_n0") - _test_quota(F.col("_n0"))).cast("long")
    pos = (F.col("_n1") - _test_quota(F.col("_n1"))).cast("long")
    return counts.select(
        neg.alias("train_negatives"),
        pos.alias("train_positives"),
        F.when(pos > 0, neg / pos).alias("positive_weight"),
    )


POSITIVE_CLASS_WEIGHT_SQL = """
WITH u AS (
  SELECT Class FROM card_rows
  WHERE Class IN (0, 1) AND {complete}),
c AS (SELECT count(*) FILTER (WHERE Class = 0) AS n0, count(*) FILTER (WHERE Class = 1) AS n1 FROM u),
t AS (SELECT n0 - round(0.2 * n0) AS neg, n1 - round(0.2 * n1) AS pos FROM c)
SELECT neg::BIGINT AS train_negatives, pos::BIGINT AS train_positives,
       CASE WHEN pos > 0 THEN neg / pos END AS positive_weight
FROM t
""".format(complete=" AND ".join(f"isfinite({n})" for n in schemas.FEATURES))


STRATIFIED_SPLIT_SIZES_SQL = """
WITH u AS (
  SELECT Class FROM card_rows
  WHERE Class IN (0, 1) AND {complete})
SELECT Class, count(*) AS rows, round(0.2 * count(*))::BIGINT AS test_rows,
       (count(*) - round(0.2 * count(*)))::BIGINT AS train_rows
FROM u GROUP BY Class
""".format(complete=" AND ".join(f"isfinite({n})" for n in schemas.FEATURES))


# --------------------------------------------------------------------------
# Scaler


def scaler_stats(rows: DataFrame) -> DataFrame:
    """Per feature (position 1..30): mean, population deviation, and the scale used."""
    aggs = []
    for i, name in enumerate(schemas.FEATURES):
        aggs += [F.avg(name).alias(f"m{i}"), F.stddev_pop(name).alias(f"s{i}")]
    wide = rows.agg(*aggs)
    entries = ", ".join(f"{i + 1}, '{name}', m{i}, s{i}" for i, name in enumerate(schemas.FEATURES))
    long = wide.select(F.expr(f"stack({len(schemas.FEATURES)}, {entries}) AS (position, feature, mean, stddev_pop)"))
    return long.select(
        F.col("position").cast("int"),
        "feature",
        "mean",
        "stddev_pop",
        F.when(F.col("stddev_pop") == 0, F.lit(1.0)).otherwise(F.col("stddev_pop")).alias("scale"),
    )


FEATURE_SCALING_STATS_SQL = """
WITH u AS (
  SELECT * FROM card_rows WHERE Class IN (0, 1) AND {complete})
{parts}
""".format(
    complete=" AND ".join(f"isfinite({n})" for n in schemas.FEATURES),
    parts="\nUNION ALL\n".join(
        f"SELECT {i + 1} AS position, '{n}' AS feature, avg({n}) AS mean, stddev_pop({n}) AS stddev_pop, "
        f"CASE WHEN stddev_pop({n}) = 0 THEN 1.0 ELSE stddev_pop({n}) END AS scale FROM u"
        for i, n in enumerate(schemas.FEATURES)
    ),
)


def fit_scaler(rows: DataFrame) -> PipelineModel:
    """Fit the standard scaler: ``z_<feature> = (x - mean) / scale``.

    Only the 60 fitted numbers reach the driver; they become literals of a
    saved ``SQLTransformer`` statement, so scoring stays a projection.
    """
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in scaler_stats(rows).collect()}
    exprs = []
    for name in schemas.FEATURES:
        mean, scale = stats[name]
        mean = 0.0 if mean is None else mean
        scale = 1.0 if scale is None else scale
        exprs.append(f"(`{name}` - CAST({mean!r} AS DOUBLE)) / CAST({scale!r} AS DOUBLE) AS `z_{name}`")
    statement = f"SELECT *, {', '.join(exprs)} FROM __THIS__"
    return PipelineModel(stages=[SQLTransformer(statement=statement)])


def standardize(rows: DataFrame, scaler: PipelineModel) -> DataFrame:
    """Apply a fitted scaler, adding ``z_<feature>`` columns."""
    return scaler.transform(rows)


# --------------------------------------------------------------------------
# Classifier


def boosted_trees(
    trees: int = TREES, depth: int = DEPTH, learning_rate: float = LEARNING_RATE, seed: int = SEED
) -> GBTClassifier:
    return GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        maxBins=MAX_BINS,
        minWeightFractionPerNode=MIN_LEAF_WEIGHT_FRACTION,
        seed=seed,
    )


def classifier_pipeline(classifier: Classifier) -> Pipeline:
    """The 30 standardized features into ``classifier``, which is set to read this job's columns."""
    assembler = VectorAssembler(inputCols=[f"z_{n}" for n in schemas.FEATURES], outputCol="features")
    columns = {"labelCol": "Class", "featuresCol": "features", "weightCol": "_weight"}
    known = {classifier.getParam(param): name for param, name in columns.items() if classifier.hasParam(param)}
    return Pipeline(stages=[assembler, classifier.copy(known)])


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` dealt evenly over all cores, however the files they come from are laid out.

    A stored file of up to 128 MB is read by one task, which would then do the work of all.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n = rows.count()
    return rows.repartition(max(1, min(cores, math.ceil(n / MIN_TASK_ROWS)), math.ceil(n / MAX_TASK_ROWS)))


def fit_model(rows: DataFrame, classifier: Classifier, weight: float | None) -> tuple[PipelineModel, PipelineModel]:
    """Fit the scaler and the classifier on ``rows``, positives weighted by ``weight``."""
    scaler = fit_scaler(rows)
    weighted = standardize(rows, scaler).select(
        "Class",
        *[f"z_{n}" for n in schemas.FEATURES],
        F.when(F.col("Class") == 1, F.lit(float(weight or 1.0))).otherwise(F.lit(1.0)).alias("_weight"),
    )
    # Every boosting round passes over the rows several times.
    kept = spread(weighted).persist()
    try:
        return scaler, classifier_pipeline(classifier).fit(kept)
    finally:
        kept.unpersist()


def fraud_probability(scored: DataFrame) -> DataFrame:
    """Probability of class 1 from the classifier's probability vector."""
    return scored.withColumn("fraud_probability", vector_to_array("probability")[1])


def predict(rows: DataFrame, scaler: PipelineModel, classifier: PipelineModel) -> DataFrame:
    """Add ``fraud_probability`` to rows with the 30 features (Class is never read)."""
    scored = classifier.transform(standardize(rows, scaler))
    keep = [c for c in rows.columns] + ["fraud_probability"]
    return fraud_probability(scored).select(*keep)


# --------------------------------------------------------------------------
# Bundle


def save_bundle(spark: SparkSession, folder: str, scaler: PipelineModel, classifier: PipelineModel,
                threshold: float | None = D.DEFAULT_THRESHOLD) -> None:
    """Save scaler and classifier side by side, with the threshold sidecar.

    ``folder`` must not hold a bundle already; nothing is overwritten.
    """
    scaler.write().save(f"{folder}/{SCALER}")
    classifier.write().save(f"{folder}/{CLASSIFIER}")
    if threshold is not None:
        sidecar = spark.createDataFrame([(float(threshold),)], "threshold double")
        sidecar.coalesce(1).write.mode("errorifexists").json(f"{folder}/{THRESHOLD_FILE}")


class MissingBundlePart(FileNotFoundError):
    """A model bundle lacks its scaler or its classifier."""


def load_bundle(spark: SparkSession, folder: str) -> tuple[PipelineModel, PipelineModel, float]:
    """Load (scaler, classifier, threshold); a missing scaler or classifier raises.

    The threshold comes from the optional sidecar; 0.70 when the file or its
    key is absent.
    """
    parts = []
    for part in (SCALER, CLASSIFIER):
        path = f"{folder}/{part}"
        if not sinks.exists(spark, path):
            raise MissingBundlePart(f"model bundle {folder} has no {part}")
        parts.append(PipelineModel.load(path))
    threshold = D.DEFAULT_THRESHOLD
    sidecar_path = f"{folder}/{THRESHOLD_FILE}"
    if sinks.exists(spark, sidecar_path):
        sidecar = spark.read.json(sidecar_path)
        if "threshold" in sidecar.columns:
            value = sidecar.select("threshold").first()
            if value is not None and value[0] is not None:
                threshold = float(value[0])
    return parts[0], parts[1], threshold


# --------------------------------------------------------------------------
# The training job


def train_fraud_model(
    spark: SparkSession,
    card_rows: DataFrame,
    folder: str,
    classifier: Classifier | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Split, scale, weight, fit, evaluate and save under ``folder``; returns one summary row.

    ``classifier`` is any Spark ML classifier with a probability column,
    boosted trees by default.
    """
    numbered = card_row_numbers(card_rows)
    card_dataset_profile(card_rows).write.mode("errorifexists").json(f"{folder}/{PROFILE}")
    usable = usable_rows(numbered)
    split = stratified_split(usable, seed)
    split.write.mode("errorifexists").partitionBy("split").parquet(f"{folder}/{SPLITS}")
    stored = spark.read.schema(split.schema).parquet(f"{folder}/{SPLITS}")
    if stored.isEmpty():
        raise ValueError("the labelled dataset has no usable row to train on")
    train = stored.where(F.col("split") == "train")
    test = stored.where(F.col("split") == "test")

    counts = stored.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_if((F.col("split") == "train") & (F.col("Class") == 1)).alias("train_positives"),
        F.count_if((F.col("split") == "test") & (F.col("Class") == 1)).alias("test_positives"),
    ).first()
    negatives = counts["train_rows"] - counts["train_positives"]
    weight = negatives / counts["train_positives"] if counts["train_positives"] else None

    scaler, model = fit_model(train, classifier or boosted_trees(seed=seed), weight)
    save_bundle(spark, folder, scaler, model)
    # Some fitted models hold on to their training data and session, which tasks can't take along; stored ones don't.
    scaler, model, _ = load_bundle(spark, folder)

    scored = predict(spread(test), scaler, model)
    auc = E.roc_auc(E.labelled_probabilities(scored)).first()["roc_auc"]
    summary = spark.createDataFrame(
        [(counts["train_rows"], counts["test_rows"], counts["train_positives"], counts["test_positives"],
          weight, auc)],
        "train_rows long, test_rows long, train_positives long, test_positives long, "
        "positive_weight double, test_auc double",
    )
    summary.coalesce(1).write.mode("errorifexists").json(f"{folder}/{SUMMARY}")
    return spark.read.schema(summary.schema).json(f"{folder}/{SUMMARY}")


def test_split(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{SPLITS}").where(F.col("split") == "test")


def evaluate_fraud_model(spark: SparkSession, folder: str) -> DataFrame:
    """Test-split metrics at the evaluation cut (p > 0.5) and the live cut (p >= threshold)."""
    scaler, classifier, threshold = load_bundle(spark, folder)
    scored = predict(spread(test_split(spark, folder)), scaler, classifier)
    scores = new_run_folder(spark, "test_scores")
    scored.write.parquet(scores)
    lp = E.labelled_probabilities(spark.read.parquet(scores))
    auc = E.roc_auc(lp).first()["roc_auc"]
    rows = []
    for cut, inclusive in ((E.EVAL_CUT, False), (threshold, True)):
        c = E.confusion_counts(lp, cut, inclusive)
        tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
        precision, recall = E._ratio(tp, tp + fp), E._ratio(tp, tp + fn)
        rows.append(
            c.select(
                F.lit(float(cut)).alias("cut"), "tn", "fp", "fn", "tp",
                precision.alias("precision"), recall.alias("recall"), E._f1(precision, recall).alias("f1"),
                E._ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
                F.lit(auc).cast("double").alias("roc_auc"),
            )
        )
    return rows[0].unionByName(rows[1])


# --------------------------------------------------------------------------
# Bundles for a data root

_TRAINED: dict[tuple[str, str], str] = {}


def ensure_bundle(spark: SparkSession, root: str) -> str:
    """The bundle trained on ``root``'s labelled table in this session's shared root.

    Trains one when this process has none yet for the root.
    """
    key = (shared_root(spark), root.rstrip("/"))
    if key not in _TRAINED:
        folder = new_run_folder(spark, "models")
        train_fraud_model(spark, T.read_card_rows(spark, root), folder).collect()
        _TRAINED[key] = folder
    return _TRAINED[key]


def remember_bundle(spark: SparkSession, root: str, folder: str) -> None:
    _TRAINED[(shared_root(spark), root.rstrip("/"))] = folder


# --------------------------------------------------------------------------
# Jobs over a data root


def _usable(spark, root: str, numbered: bool = True) -> DataFrame:
    """Usable labelled rows; numbered in file order only when a job needs row indexes."""
    rows = T.read_card_rows(spark, root)
    return usable_rows(card_row_numbers(rows) if numbered else rows)


def run_stratified_holdout_split(spark, root: str) -> DataFrame:
    """Write the train and test splits under the shared root; report their sizes."""
    folder = new_run_folder(spark, "holdout_split")
    split = stratified_split(_usable(spark, root))
    split.write.partitionBy("split").parquet(folder)
    # A table without usable rows leaves no file to take the schema from.
    return split_sizes(spark.read.schema(split.schema).parquet(folder))


def run_positive_class_weight(spark, root: str) -> DataFrame:
    return class_weight(_usable(spark, root, numbered=False))


def run_feature_scaling_stats(spark, root: str) -> DataFrame:
    return scaler_stats(_usable(spark, root, numbered=False))


def run_standardize_card_features(spark, root: str) -> DataFrame:
    """Every usable row with its features standardized by the statistics of all usable rows."""
    usable = _usable(spark, root)
    z = standardize(usable, fit_scaler(usable))
    return z.select("row_index", "Class", *[F.col(f"z_{n}").alias(n) for n in schemas.FEATURES])


def run_train_fraud_model(spark, root: str) -> DataFrame:
    folder = new_run_folder(spark, "models")
    summary = train_fraud_model(spark, T.read_card_rows(spark, root), folder)
    remember_bundle(spark, root, folder)
    return summary


def run_evaluate_fraud_model(spark, root: str) -> DataFrame:
    return evaluate_fraud_model(spark, ensure_bundle(spark, root))


def run_model_bundle_roundtrip(spark, root: str) -> DataFrame:
    """Save the trained bundle again, reload it, and compare scores on every usable row.

    Also saves a copy without its classifier and one without its scaler and
    checks that loading either fails. Returns per row the probability from
    the original bundle and from the reloaded copy.
    """
    source = ensure_bundle(spark, root)
    scaler, classifier, threshold = load_bundle(spark, source)
    copy = new_run_folder(spark, "bundle_roundtrip")
    save_bundle(spark, copy, scaler, classifier, threshold)
    for kept, name in ((scaler, "no_classifier"), (classifier, "no_scaler")):
        partial = f"{copy}-{name}"
        kept.write().save(f"{partial}/{SCALER if kept is scaler else CLASSIFIER}")
        try:
            load_bundle(spark, partial)
        except MissingBundlePart:
            continue
        raise AssertionError(f"a bundle missing its {'classifier' if kept is scaler else 'scaler'} loaded")
    r_scaler, r_classifier, r_threshold = load_bundle(spark, copy)
    if r_threshold != threshold:
        raise AssertionError("threshold changed across save and load")
    before = predict(_usable(spark, root), scaler, classifier).withColumnRenamed("fraud_probability", "_before")
    return predict(before, r_scaler, r_classifier).select(
        "row_index", "Class", F.col("_before").alias("fraud_probability"),
        F.col("fraud_probability").alias("reloaded_probability"),
    )
