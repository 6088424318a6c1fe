"""Unusual events: how far live events lie from legitimate labelled transactions.

A classifier only knows the kinds of fraud it was shown. The distance from
ordinary transactions also notices new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions import json_codec as J
from ledgerwatch.operators.messages import run_clean_event_table
from ledgerwatch.operators.ordering import ROWS_PER_RANGE, running_totals
from ledgerwatch.plans.training import scaler_stats
from ledgerwatch.sources import tables as T


def _terms(stats: dict[str, tuple[float, float]]) -> Column:
    """Each feature's squared distance from its mean, in squared deviations."""
    return F.array(*[F.pow((F.col(n) - F.lit(m)) / F.lit(s), F.lit(2.0)) for n, (m, s) in stats.items()])


def _total(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def unusual_events(events: DataFrame, card_rows: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Per event of (partition, offset, transaction_id, features): distance, rarity and main feature.

    ``distance`` sums the squared deviations of all features from the
    legitimate rows of ``card_rows``, ``main_feature`` has the largest share
    in it, and ``rarity`` is the share of legitimate rows that lie at least
    as far out. Without legitimate rows all three are null. Events need
    complete features.
    """
    ids = ["partition", "offset", "transaction_id"]
    legitimate = card_rows.where((F.col("Class") == 0) & J.complete_features()).select(*schemas.FEATURES)
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in scaler_stats(legitimate).collect()}
    if any(mean is None for mean, _ in stats.values()):
        unknown = {"distance": "double", "rarity": "double", "main_feature": "string"}
        return events.select(*ids, *[F.lit(None).cast(kind).alias(name) for name, kind in unknown.items()])

    names = F.array(*[F.lit(n) for n in schemas.FEATURES])
    measured = events.select(*ids, _terms(stats).alias("terms")).select(
        *ids,
        _total(F.col("terms")).alias("distance"),
        F.get(names, (F.array_position("terms", F.array_max("terms")) - 1).cast("int")).alias("main_feature"),
    )
    measured = T.written(measured, "event_distances")
    # Legitimate rows at each distance that occurs on either side, then those below it.
    ordinary = legitimate.select(_total(_terms(stats)).alias("distance"), F.lit(1).alias("rows"))
    counted = ordinary.union(measured.select("distance", F.lit(0))).groupBy("distance").agg(F.sum("rows").alias("rows"))
    placed = running_totals(counted, ["distance"], sums=["rows"], with_totals=True, rows_per_range=rows_per_range)
    rarity = (F.col("rows_total") - F.col("rows_before")) / F.col("rows_total")
    return measured.join(placed.select("distance", rarity.alias("rarity")), "distance").select(
        *ids, "distance", "rarity", "main_feature"
    )


def run_unusual_live_events(spark, root: str) -> DataFrame:
    """Every clean event on the topic against the legitimate rows of the labelled dataset."""
    return unusual_events(run_clean_event_table(spark, root), T.read_card_rows(spark, root))
