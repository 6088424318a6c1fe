"""Retraining on labelled live events, and promotion of the better model.

Live events are divided by time: the newest fifth of each class tests both
models, the older ones join the training rows of the new model. The better
model's scaler and classifier lie in one bundle, which scoring loads from then
on.
"""

from __future__ import annotations

from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions import timecols as TC
from ledgerwatch.operators.messages import run_clean_event_table
from ledgerwatch.operators.ordering import ROWS_PER_RANGE, running_totals
from ledgerwatch.plans import comparison as C
from ledgerwatch.plans import training as TR
from ledgerwatch.session import new_run_folder
from ledgerwatch.sources import tables as T

_SCHEMA = (
    "model string, fit_rows long, fit_positives long, test_rows long, test_positives long, auc double, promoted boolean"
)


def newest_fifth(events: DataFrame, records: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Labelled events with ``newest``: whether they are in the newest fifth of their class.

    ``records`` has the broker's timestamp of each (partition, offset).
    """
    at = ["partition", "offset"]
    times = records.select(*at, TC.instant_micros("timestamp").alias("_us"))
    labelled = events.where(F.col("Class").isin(0, 1)).select(*at, "Class", *schemas.FEATURES)
    age = {"_age": -F.col("_us"), "_partition": -F.col("partition"), "_offset": -F.col("offset"), "_one": F.lit(1)}
    ranked = running_totals(
        labelled.join(times, at).withColumns(age), ["_age", "_partition", "_offset"], sums=["_one"],
        partition_by=["Class"], with_totals=True, rows_per_range=rows_per_range,
    )
    newest = F.col("_one_before") < TR._test_quota(F.col("_one_total"))
    return ranked.select(*at, "Class", *schemas.FEATURES, newest.alias("newest"))


def retrain_on_live_events(
    live: DataFrame, current: str, folder: str, classifier: Classifier | None = None, seed: int = TR.SEED
) -> tuple[DataFrame, str]:
    """Compare the bundle ``current`` with one retrained on ``live`` events too.

    ``live`` comes from ``newest_fifth``, ``current`` is a folder that the
    training job wrote. Returns one row per model, and the folder of the
    better bundle: the new one under ``folder`` only if its area under the ROC
    curve is larger.
    """
    spark = live.sparkSession
    columns = ["Class", *schemas.FEATURES]
    live = T.written(live, "live_events")
    test = live.where("newest").select(*columns)
    splits = spark.read.parquet(f"{current}/{TR.SPLITS}").select("split", *columns)
    fitting = live.where("NOT newest").select(F.lit("train").alias("split"), *columns)
    # Later evaluations of the new bundle find its training rows and the same test split beside it.
    splits.unionByName(fitting).write.partitionBy("split").parquet(f"{folder}/{TR.SPLITS}")
    rows = spark.read.parquet(f"{folder}/{TR.SPLITS}").where("split = 'train'").select(*columns)

    sizes = {"current": C._sizes(splits.where("split = 'train'")), "retrained": C._sizes(rows)}
    models = {
        "current": TR.load_bundle(spark, current)[:2],
        "retrained": C._fitted(rows, classifier or TR.boosted_trees(seed=seed), C._weight(sizes["retrained"]), folder),
    }
    areas = {name: C._auc(test, *model) for name, model in models.items()}
    better = None not in areas.values() and areas["retrained"] > areas["current"]
    promoted = "retrained" if better else "current"
    found = [(name, *sizes[name], *C._sizes(test), areas[name], name == promoted) for name in models]
    return spark.createDataFrame(found, _SCHEMA), folder if better else current


def run_retrain_on_live_events(spark: SparkSession, root: str) -> DataFrame:
    """Retrain with the clean events on the topic; later scoring of these tables uses the promoted bundle.

    No rows when the labelled dataset lacks a class to train on.
    """
    counts = TR.run_positive_class_weight(spark, root).first()
    if not (counts["train_negatives"] and counts["train_positives"]):
        return spark.createDataFrame([], _SCHEMA)
    live = newest_fifth(run_clean_event_table(spark, root), T.read_messages(spark, root))
    report, promoted = retrain_on_live_events(
        live, TR.ensure_bundle(spark, root), new_run_folder(spark, "retrained_models")
    )
    TR.remember_bundle(spark, root, promoted)
    return report
