"""Choosing a fraud classifier: fit candidates, compare them, save the best.

The training split is divided once more, by the same exact quotas, into rows to
fit on and rows to validate on. The candidate with the highest area under the
ROC curve on the validation rows is fitted again on the whole training split,
saved as a bundle, and measured on the test split with the reloaded bundle.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import Classifier, LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import evaluation as E
from ledgerwatch.operators.card_data import card_row_numbers
from ledgerwatch.plans import training as TR
from ledgerwatch.session import new_run_folder
from ledgerwatch.sources import tables as T

BUNDLE = "bundle"
_SCHEMA = (
    "classifier string, fit_rows long, fit_positives long, validation_rows long, validation_positives long, "
    "test_rows long, test_positives long, validation_auc double, test_auc double, chosen boolean"
)


def default_candidates(seed: int = TR.SEED) -> dict[str, Classifier]:
    return {"boosted_trees": TR.boosted_trees(seed=seed), "logistic_regression": LogisticRegression()}


def _divided(rows: DataFrame, folder: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """(larger part, held-out fifth) of ``rows``, written so that every fit sees the same ones."""
    split = TR.stratified_split(rows, seed)
    split.write.parquet(folder)
    stored = rows.sparkSession.read.schema(split.schema).parquet(folder)
    return tuple(stored.where(F.col("split") == part).drop("split") for part in ("train", "test"))


def _sizes(rows: DataFrame) -> tuple[int, int]:
    """(rows, positives)"""
    return tuple(rows.agg(F.count(F.lit(1)), F.count_if(F.col("Class") == 1)).first())


def _weight(sizes: tuple[int, int]) -> float:
    rows, positives = sizes
    return (rows - positives) / positives


def _fitted(rows: DataFrame, classifier: Classifier, weight: float, folder: str) -> tuple[PipelineModel, PipelineModel]:
    """Scaler and model fitted on ``rows``, saved as a bundle and reloaded from it."""
    TR.save_bundle(rows.sparkSession, folder, *TR.fit_model(rows, classifier, weight))
    return TR.load_bundle(rows.sparkSession, folder)[:2]


def _auc(rows: DataFrame, scaler, model) -> float | None:
    return E.roc_auc(E.labelled_probabilities(TR.predict(TR.spread(rows), scaler, model))).first()["roc_auc"]


def compare_fraud_classifiers(
    card_rows: DataFrame, folder: str, candidates: dict[str, Classifier] | None = None, seed: int = TR.SEED
) -> DataFrame:
    """One row per candidate with its sizes and areas; the best one is saved under ``folder``.

    ``candidates`` are Spark ML classifiers with a probability column, by
    name; boosted trees and logistic regression by default. Ties go to the
    first name. Without both classes among the rows to fit on there is
    nothing to compare and no row.
    """
    spark = card_rows.sparkSession
    candidates = candidates or default_candidates(seed)
    usable = TR.usable_rows(card_row_numbers(card_rows))
    train, test = _divided(usable, f"{folder}/{TR.SPLITS}", seed)
    fit, validation = _divided(train, f"{folder}/validation", seed)
    fit_sizes = _sizes(fit)
    if fit_sizes[1] in (0, fit_sizes[0]):
        return spark.createDataFrame([], _SCHEMA)

    areas = {
        name: _auc(validation, *_fitted(fit, classifier, _weight(fit_sizes), f"{folder}/candidates/{number}"))
        for number, (name, classifier) in enumerate(sorted(candidates.items()))
    }
    best = max(areas, key=lambda name: -1.0 if areas[name] is None else areas[name])
    test_auc = _auc(test, *_fitted(train, candidates[best], _weight(_sizes(train)), f"{folder}/{BUNDLE}"))

    sizes = (*fit_sizes, *_sizes(validation), *_sizes(test))
    rows = [(name, *sizes, area, test_auc if name == best else None, name == best) for name, area in areas.items()]
    return spark.createDataFrame(rows, _SCHEMA)


def run_compare_fraud_classifiers(spark: SparkSession, root: str) -> DataFrame:
    return compare_fraud_classifiers(T.read_card_rows(spark, root), new_run_folder(spark, "model_comparison"))
