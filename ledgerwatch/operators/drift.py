"""Feature drift: how far live events have moved from the labelled dataset.

Per model feature the labelled values are cut into ten bins of equal count,
and the population stability index compares the share of live values in each
bin with the labelled share. Values around 0.1 mean some drift, above 0.25 a
model that should be trained again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions import json_codec as J
from ledgerwatch.operators.ordering import ROWS_PER_RANGE, running_totals
from ledgerwatch.sources import tables as T

BINS = 10
LEAST_SHARE = 0.0001


def feature_values(rows: DataFrame) -> DataFrame:
    """(feature, value) for every finite model feature of ``rows``."""
    values = rows.select(*schemas.FEATURES).unpivot([], schemas.FEATURES, "feature", "value")
    return values.where(J.finite("value"))


def bin_edges(values: DataFrame, bins: int = BINS, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """(feature, edges): the values at positions ceil(k n / bins), k from 1 to bins - 1, in ascending order.

    Exact at any size: positions come from running totals over the distinct
    values, which are accumulated range by range.
    """
    distinct = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    placed = running_totals(
        distinct, ["value"], sums=["n"], partition_by=["feature"], inclusive=True, suffix="_upto",
        with_totals=True, rows_per_range=rows_per_range,
    )
    edges = [F.min(F.when(F.col("n_upto") * bins >= F.col("n_total") * k, F.col("value"))) for k in range(1, bins)]
    return placed.groupBy("feature").agg(F.array(*edges).alias("edges"))


def _share(count: Column, total: Column) -> Column:
    return F.greatest(count / total, F.lit(LEAST_SHARE))


def feature_drift(reference: DataFrame, live: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """One row per model feature: values used, means, and the stability index ``psi``.

    Both inputs hold the 30 features; nulls and non-finite values are left
    out. Means are null without values, ``psi`` when either side has none.
    """
    known = feature_values(reference)
    values = known.withColumn("live", F.lit(False)).unionByName(feature_values(live).withColumn("live", F.lit(True)))
    # One row per feature, whatever the size of the data.
    edges = F.broadcast(bin_edges(known, rows_per_range=rows_per_range))
    binned = values.join(edges, "feature", "left").withColumn(
        "bin", F.size(F.filter("edges", lambda edge: edge < F.col("value")))
    )
    sides = {"reference": ~F.col("live"), "live": F.col("live")}
    counts = binned.groupBy("feature").agg(
        *[F.count_if(side).alias(f"{name}_rows") for name, side in sides.items()],
        *[F.avg(F.when(side, F.col("value"))).alias(f"{name}_mean") for name, side in sides.items()],
        *[F.count_if(side & (F.col("bin") == b)).alias(f"{name}_{b}") for name, side in sides.items() for b in range(BINS)],
    )
    psi = F.lit(0.0)
    for b in range(BINS):
        r = _share(F.col(f"reference_{b}"), F.col("reference_rows"))
        l = _share(F.col(f"live_{b}"), F.col("live_rows"))
        psi = psi + (l - r) * F.log(l / r)
    both = (F.col("reference_rows") > 0) & (F.col("live_rows") > 0)
    names = reference.sparkSession.createDataFrame([(name,) for name in schemas.FEATURES], "feature string")
    return names.join(counts, "feature", "left").select(
        "feature",
        *[F.coalesce(f"{name}_rows", F.lit(0)).cast("long").alias(f"{name}_rows") for name in sides],
        "reference_mean",
        "live_mean",
        F.when(both, psi).alias("psi"),
    )


def run_feature_drift_report(spark, root: str) -> DataFrame:
    """Drift of the events on the topic against the labelled dataset."""
    decoded = J.decoded_once(J.with_decoded_event(T.read_messages(spark, root)))
    return feature_drift(T.read_card_rows(spark, root), decoded.select(*J.event_fields()))
