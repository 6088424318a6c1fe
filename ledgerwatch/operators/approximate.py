"""Approximate distinct counts and quantiles with stated error bounds.

Sketches (HyperLogLog for distinct counts, Greenwald-Khanna for quantiles)
are mergeable partial aggregates: each task summarizes its rows into a
bounded sketch, so a hot merchant costs one sketch per task in the shuffle,
never its raw rows. Distinct counts use the DataSketches HLL aggregate,
which keeps small groups as short coupon lists and only grows to its full
register array for large ones; with many small merchants this shuffles far
less than a dense sketch per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources import tables as T

# log2 of the HLL register count: relative standard error about
# 1.04 / sqrt(2^14) = 0.8%, so a 5% bound sits six standard errors out.
LG_K = 14
# Groups estimated below this are recounted exactly, which makes every
# count under 100 exact (a sketch can merge two values by a hash collision).
EXACT_BELOW = 110
QUANTILES = [0.5, 0.9, 0.99]
RISK_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_per_group(
    df: DataFrame,
    group: str,
    values: dict[str, str],
    lg_k: int = LG_K,
    exact_below: int = EXACT_BELOW,
) -> DataFrame:
    """Rows and estimated distinct non-null counts per ``group``.

    ``values`` maps each counted column to its output name. Groups where any
    estimate is under ``exact_below`` are recounted exactly (small groups are
    cheap to count), so small counts come out exact and large ones within
    the sketch's error. The recount touches only the small groups' rows.
    """
    estimates = {out: F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)) for col, out in values.items()}
    sketch = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("transactions"),
        *[e.alias(f"_est_{out}") for out, e in estimates.items()],
    )
    is_small = None
    for out in estimates:
        cond = F.col(f"_est_{out}") < exact_below
        is_small = cond if is_small is None else (is_small | cond)
    small = sketch.where(is_small).select(F.col(group).alias("_g"))
    exact = (
        df.join(small, df[group].eqNullSafe(small["_g"]), "left_semi")
        .groupBy(F.col(group).alias("_g"))
        .agg(*[F.count_distinct(col).alias(f"_exact_{out}") for col, out in values.items()])
    )
    joined = sketch.join(exact, sketch[group].eqNullSafe(exact["_g"]), "left")
    return joined.select(
        group,
        "transactions",
        *[
            F.coalesce(F.col(f"_exact_{out}"), F.col(f"_est_{out}")).cast("double").alias(out)
            for out in estimates
        ],
    )


def approx_distinct_customers_per_merchant(transactions: DataFrame) -> DataFrame:
    """Per merchant: rows and estimated distinct customers."""
    return approx_distinct_per_group(transactions, "merchant_id", {"customer_id": "distinct_customers"})


# Exact counts: the estimate must lie within 5% of these.
EXACT_DISTINCT_CUSTOMERS_PER_MERCHANT_SQL = """
SELECT merchant_id, count(*) AS transactions, count(DISTINCT customer_id)::DOUBLE AS distinct_customers
FROM scored_transactions GROUP BY merchant_id
"""


def approx_daily_distinct_devices(transactions: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per insert day: rows, estimated distinct devices and customers."""
    timed = transactions.where(F.col("detected_at").isNotNull()).withColumn(
        "day", F.to_date("detected_at")
    )
    return approx_distinct_per_group(
        timed, "day", {"device_id": "distinct_devices", "customer_id": "distinct_customers"}, lg_k
    )


EXACT_DAILY_DISTINCT_DEVICES_SQL = """
SELECT CAST(detected_at AS DATE) AS day, count(*) AS transactions,
       count(DISTINCT device_id)::DOUBLE AS distinct_devices,
       count(DISTINCT customer_id)::DOUBLE AS distinct_customers
FROM scored_transactions WHERE detected_at IS NOT NULL GROUP BY 1
"""


def approx_amount_quantiles_by_type(transactions: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Per transaction type: rows and approximate p50, p90, p99 of Amount."""
    amount = F.col("Amount")
    rows = transactions.where(amount.isNotNull() & ~F.isnan(amount))
    accuracy = int(round(10 / rank_error))  # sketch rank error rank_error / 10
    q = F.percentile_approx("Amount", QUANTILES, accuracy)
    agg = rows.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "transaction_type",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_risk_percentiles(transactions: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate percentiles of stored probability and risk score, one row per q."""
    p = F.col("fraud_probability")
    accuracy = int(round(10 / rank_error))
    agg = transactions.agg(
        F.percentile_approx(F.when(~F.isnan(p), p), RISK_QUANTILES, accuracy).alias("_p"),
        F.percentile_approx("risk_score", RISK_QUANTILES, accuracy).alias("_s"),
    )
    entries = ", ".join(
        f"CAST({q!r} AS DOUBLE), _p[{i}], _s[{i}]" for i, q in enumerate(RISK_QUANTILES)
    )
    return agg.select(F.expr(f"stack({len(RISK_QUANTILES)}, {entries}) AS (q, prob, score)")).select(
        "q", F.col("prob").cast("double"), F.col("score").cast("int")
    )


# --------------------------------------------------------------------------
# Jobs over a data root


def run_approx_distinct_customers_per_merchant(spark, root: str) -> DataFrame:
    return approx_distinct_customers_per_merchant(T.read_scored(spark, root))


def run_approx_daily_distinct_devices(spark, root: str) -> DataFrame:
    return approx_daily_distinct_devices(T.read_scored(spark, root))


def run_approx_amount_quantiles_by_type(spark, root: str) -> DataFrame:
    return approx_amount_quantiles_by_type(T.read_scored(spark, root))


def run_approx_risk_percentiles(spark, root: str) -> DataFrame:
    return approx_risk_percentiles(T.read_scored(spark, root))
