"""Reasons for rejections: how much each feature raised an event's fraud probability.

A rejected event is scored again once per feature, with that feature alone put
back to its mean. What the probability loses is the feature's contribution.
Only rejected events, few of all, are scored again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions import decisions as D
from ledgerwatch.plans import training
from ledgerwatch.sources import tables as T
from ledgerwatch.streaming import scoring


def explain_rejected_events(records: DataFrame, bundle: str) -> DataFrame:
    """30 rows per topic record that the model bundle rejects, one per feature.

    ``value`` is the record's own value of the feature, ``rank`` orders a
    record's features by contribution, ties in feature order. Repeated
    deliveries are records of their own; unreadable and incomplete records
    have no probability and no rows.
    """
    scaler, classifier, threshold = training.load_bundle(records.sparkSession, bundle)
    # A stored file is often read by one task, which would then decode and score every record in it.
    dealt = records.repartition("partition", "offset")
    scored = scoring.score_table(dealt, lambda events: training.predict(events, scaler, classifier), threshold)
    rejected = scored.where(F.col("status") == D.REJECTED).select(
        "partition", "offset", F.col("fraud_probability").alias("before"), *schemas.FEATURES
    )
    standard = training.standardize(rejected, scaler)
    values = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("value")) for n in schemas.FEATURES])
    each = standard.select("*", F.posexplode(values).alias("place", "changed"))
    # The mean of a standardized feature is 0.
    mean_for_one = {
        f"z_{n}": F.when(F.col("changed.feature") == n, F.lit(0.0)).otherwise(F.col(f"z_{n}")) for n in schemas.FEATURES
    }
    again = training.fraud_probability(classifier.transform(each.withColumns(mean_for_one)))
    contribution = F.col("before") - F.col("fraud_probability")
    by_size = Window.partitionBy("partition", "offset").orderBy(F.desc("contribution"), "place")
    return again.withColumn("contribution", contribution).select(
        "partition",
        "offset",
        "changed.feature",
        F.col("before").alias("fraud_probability"),
        "changed.value",
        "contribution",
        F.row_number().over(by_size).alias("rank"),
    )


def run_explain_rejected_events(spark, root: str) -> DataFrame:
    """Explain every record on the topic that the trained model rejects."""
    return explain_rejected_events(T.read_messages(spark, root), training.ensure_bundle(spark, root))
