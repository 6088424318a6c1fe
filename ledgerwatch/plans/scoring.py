"""Offline scoring of the labelled dataset with a saved model bundle.

Used to back-test the live rule: every row whose features are complete gets
the bundle's probability and the live decision. Scoring is a projection and
a tree-ensemble evaluation per row, all inside Spark's JVM; no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions import decisions as D
from ledgerwatch.operators.card_data import card_row_numbers
from ledgerwatch.operators.cleaning import model_ready
from ledgerwatch.plans import training
from ledgerwatch.sources import tables as T


def batch_score(spark: SparkSession, numbered: DataFrame, bundle: str) -> DataFrame:
    """(row_index, Class, probability, score, status, alert level) for complete rows."""
    scaler, classifier, threshold = training.load_bundle(spark, bundle)
    complete = model_ready(numbered)
    scored = training.predict(complete, scaler, classifier)
    p = F.col("fraud_probability")
    score = D.risk_score(p)
    return scored.select(
        "row_index",
        "Class",
        "fraud_probability",
        score.alias("risk_score"),
        D.status(p, threshold).alias("status"),
        D.alert_level(score).alias("alert_level"),
    )


def run_batch_score_card_rows(spark, root: str) -> DataFrame:
    numbered = card_row_numbers(T.read_card_rows(spark, root))
    return batch_score(spark, numbered, training.ensure_bundle(spark, root))
