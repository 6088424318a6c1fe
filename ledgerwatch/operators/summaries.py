"""Grouped summaries of the stored transactions and alerts.

All are single hash aggregations. Spark aggregates partially inside each
map task before the shuffle, so a hot merchant (one merchant may hold a
large share of all rows) reaches the shuffle as one partial row per task,
not as its raw rows. Exact distinct counts use Spark's two-level distinct
aggregation, which first shuffles on (group, value) pairs and so spreads a
hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import decisions as D
from ledgerwatch.functions import timecols as TC
from ledgerwatch.operators.monitoring import band_counts, stack_bands
from ledgerwatch.sources import tables as T

TOP_MERCHANTS = 10


def _rejected() -> Column:
    return D.normalized_status(F.col("status")) == D.REJECTED


def _clean_sum(c: str) -> Column:
    """Sum of present, non-NaN values; 0 when there are none."""
    x = F.col(c)
    return F.coalesce(F.sum(F.when(~F.isnan(x), x)), F.lit(0.0))


def _clean_mean(c: str) -> Column:
    x = F.col(c)
    return F.avg(F.when(~F.isnan(x), x))


def merchant_risk_summary(transactions: DataFrame) -> DataFrame:
    """Per merchant: volume, rejections and rate, mean risk, amount, labelled fraud."""
    return transactions.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(_rejected()).alias("rejected"),
        (F.count_if(_rejected()) / F.count(F.lit(1))).alias("rejection_rate"),
        F.avg(F.col("risk_score").cast("double")).alias("avg_risk"),
        _clean_sum("Amount").alias("total_amount"),
        F.count_if(F.col("Class") == 1).alias("labelled_fraud"),
    )


MERCHANT_RISK_SUMMARY_SQL = """
SELECT merchant_id, count(*) AS transactions,
       count(*) FILTER (WHERE upper(status) = 'REJECTED') AS rejected,
       count(*) FILTER (WHERE upper(status) = 'REJECTED') / count(*) AS rejection_rate,
       avg(risk_score) AS avg_risk,
       coalesce(sum(Amount) FILTER (WHERE NOT isnan(Amount)), 0) AS total_amount,
       count(*) FILTER (WHERE Class = 1) AS labelled_fraud
FROM scored_transactions GROUP BY merchant_id
"""


def customer_risk_summary(transactions: DataFrame) -> DataFrame:
    """Per customer: volume, rejections, top probability, distinct devices/accounts/merchants."""
    p = F.col("fraud_probability")
    return transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(_rejected()).alias("rejected"),
        F.max(F.when(~F.isnan(p), p)).alias("max_probability"),
        F.count_distinct("device_id").alias("distinct_devices"),
        F.count_distinct("account_id").alias("distinct_accounts"),
        F.count_distinct("merchant_id").alias("distinct_merchants"),
    )


CUSTOMER_RISK_SUMMARY_SQL = """
SELECT customer_id, count(*) AS transactions,
       count(*) FILTER (WHERE upper(status) = 'REJECTED') AS rejected,
       max(fraud_probability) FILTER (WHERE NOT isnan(fraud_probability)) AS max_probability,
       count(DISTINCT device_id) AS distinct_devices,
       count(DISTINCT account_id) AS distinct_accounts,
       count(DISTINCT merchant_id) AS distinct_merchants
FROM scored_transactions GROUP BY customer_id
"""


def transaction_type_summary(transactions: DataFrame) -> DataFrame:
    """Per transaction type (exact text): volume, rejections, mean probability, labelled fraud."""
    return transactions.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(_rejected()).alias("rejected"),
        (F.count_if(_rejected()) / F.count(F.lit(1))).alias("rejection_rate"),
        _clean_mean("fraud_probability").alias("avg_probability"),
        F.count_if(F.col("Class") == 1).alias("labelled_fraud"),
    )


TRANSACTION_TYPE_SUMMARY_SQL = """
SELECT transaction_type, count(*) AS transactions,
       count(*) FILTER (WHERE upper(status) = 'REJECTED') AS rejected,
       count(*) FILTER (WHERE upper(status) = 'REJECTED') / count(*) AS rejection_rate,
       avg(fraud_probability) FILTER (WHERE NOT isnan(fraud_probability)) AS avg_probability,
       count(*) FILTER (WHERE Class = 1) AS labelled_fraud
FROM scored_transactions GROUP BY transaction_type
"""


def hourly_status_counts(transactions: DataFrame) -> DataFrame:
    """Rows and amount per insert hour and normalized status ('NONE' for null)."""
    timed = transactions.where(F.col("detected_at").isNotNull())
    return timed.groupBy(
        TC.floor_ntz("detected_at", 3600).alias("hour"),
        F.coalesce(D.normalized_status(F.col("status")), F.lit("NONE")).alias("status"),
    ).agg(F.count(F.lit(1)).alias("transactions"), _clean_sum("Amount").alias("amount"))


HOURLY_STATUS_COUNTS_SQL = """
SELECT date_trunc('hour', detected_at) AS hour, coalesce(upper(status), 'NONE') AS status,
       count(*) AS transactions,
       coalesce(sum(Amount) FILTER (WHERE NOT isnan(Amount)), 0) AS amount
FROM scored_transactions WHERE detected_at IS NOT NULL GROUP BY 1, 2
"""


def daily_outcome_counts(transactions: DataFrame) -> DataFrame:
    """Per insert day: live decisions against the ground-truth label, with money caught and missed."""
    rows = transactions.where(F.col("detected_at").isNotNull() & F.col("Class").isin(0, 1))
    fraud = F.col("Class") == 1
    rejected = F.coalesce(_rejected(), F.lit(False))
    amount = F.col("Amount")
    return rows.groupBy(F.to_date("detected_at").alias("day")).agg(
        F.count_if(fraud & rejected).alias("tp"),
        F.count_if(~fraud & rejected).alias("fp"),
        F.count_if(fraud & ~rejected).alias("fn"),
        F.count_if(~fraud & ~rejected).alias("tn"),
        F.coalesce(F.sum(F.when(fraud & rejected, amount)), F.lit(0.0)).alias("caught_amount"),
        F.coalesce(F.sum(F.when(fraud & ~rejected, amount)), F.lit(0.0)).alias("missed_amount"),
    )


DAILY_OUTCOME_COUNTS_SQL = """
WITH d AS (
  SELECT CAST(detected_at AS DATE) AS day, Class = 1 AS fraud,
         coalesce(upper(status) = 'REJECTED', false) AS rej, Amount
  FROM scored_transactions WHERE detected_at IS NOT NULL AND Class IN (0, 1))
SELECT day,
       count(*) FILTER (WHERE fraud AND rej) AS tp,
       count(*) FILTER (WHERE NOT fraud AND rej) AS fp,
       count(*) FILTER (WHERE fraud AND NOT rej) AS fn,
       count(*) FILTER (WHERE NOT fraud AND NOT rej) AS tn,
       coalesce(sum(Amount) FILTER (WHERE fraud AND rej), 0) AS caught_amount,
       coalesce(sum(Amount) FILTER (WHERE fraud AND NOT rej), 0) AS missed_amount
FROM d GROUP BY day
"""


def risk_bins_by_day(transactions: DataFrame) -> DataFrame:
    """Per insert day, all six risk bands with count and share of the day's scored rows."""
    rows = transactions.where(F.col("detected_at").isNotNull() & F.col("risk_score").isNotNull())
    daily = rows.groupBy(F.to_date("detected_at").alias("day")).agg(
        F.count(F.lit(1)).alias("_day_rows"), *band_counts(F.col("risk_score"))
    )
    long = stack_bands(daily, keep=["day", "_day_rows"])
    return long.select(
        "day", "risk_level", "count", (F.col("count") / F.col("_day_rows")).alias("share")
    )


RISK_BINS_BY_DAY_SQL = """
WITH bands(risk_level, risk_order) AS (
  VALUES ('0-20', 1), ('20-40', 2), ('40-60', 3), ('60-80', 4), ('80-90', 5), ('90-100', 6)),
r AS (
  SELECT CAST(detected_at AS DATE) AS day,
         CASE WHEN risk_score < 20 THEN 1 WHEN risk_score < 40 THEN 2
              WHEN risk_score < 60 THEN 3 WHEN risk_score < 80 THEN 4
              WHEN risk_score < 90 THEN 5 ELSE 6 END AS risk_order
  FROM scored_transactions WHERE detected_at IS NOT NULL AND risk_score IS NOT NULL),
days AS (SELECT day, count(*) AS n FROM r GROUP BY day),
c AS (SELECT day, risk_order, count(*) AS k FROM r GROUP BY 1, 2)
SELECT d.day, b.risk_level, coalesce(c.k, 0) AS count, coalesce(c.k, 0) / d.n AS share
FROM days d CROSS JOIN bands b LEFT JOIN c ON c.day = d.day AND c.risk_order = b.risk_order
"""


def top_merchants_by_rejections(transactions: DataFrame, k: int = TOP_MERCHANTS) -> DataFrame:
    """The ``k`` merchants with the most rejections; ties by merchant id (code points).

    Aggregate, then a top-k (each task keeps its own k best, one task merges
    them), then rank the k rows.
    """
    per = transactions.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count_if(_rejected()).alias("rejected"), F.count(F.lit(1)).alias("transactions")
    )
    top = per.where(F.col("rejected") > 0).orderBy(F.desc("rejected"), F.asc("merchant_id")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("rejected"), F.asc("merchant_id")))
    )
    return ranked.select(F.col("rank").cast("int"), "merchant_id", "rejected", "transactions")


TOP_MERCHANTS_BY_REJECTIONS_SQL = """
WITH m AS (
  SELECT merchant_id, count(*) FILTER (WHERE upper(status) = 'REJECTED') AS rejected,
         count(*) AS transactions
  FROM scored_transactions WHERE merchant_id IS NOT NULL GROUP BY merchant_id)
SELECT CAST(row_number() OVER (ORDER BY rejected DESC, merchant_id COLLATE C ASC) AS INTEGER) AS rank,
       merchant_id, rejected, transactions
FROM m WHERE rejected > 0
ORDER BY rejected DESC, merchant_id COLLATE C ASC LIMIT 10
"""


def repeated_transaction_ids(transactions: DataFrame) -> DataFrame:
    """Ids stored in 2+ rows: rows, distinct batches and distinct events.

    A retried batch adds rows but no new (Time, Amount, event_time) event; an
    id reused by a later producer run adds distinct events.
    """
    event = F.struct("Time", "Amount", "event_time")
    grouped = transactions.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("detected_at").alias("batches"),
        F.count_distinct(event).alias("distinct_events"),
    )
    return grouped.where(F.col("rows") >= 2)


REPEATED_TRANSACTION_IDS_SQL = """
SELECT transaction_id, count(*) AS rows, count(DISTINCT detected_at) AS batches,
       count(DISTINCT (Time, Amount, event_time)) AS distinct_events
FROM scored_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) >= 2
"""


def alert_level_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per severity text, with mean probability and total amount."""
    return alerts.groupBy("alert_level").agg(
        F.count(F.lit(1)).alias("alerts"),
        _clean_mean("fraud_probability").alias("mean_probability"),
        F.coalesce(F.sum("Amount"), F.lit(0.0)).alias("total_amount"),
    )


ALERT_LEVEL_COUNTS_SQL = """
SELECT alert_level, count(*) AS alerts,
       avg(fraud_probability) FILTER (WHERE NOT isnan(fraud_probability)) AS mean_probability,
       coalesce(sum(Amount), 0) AS total_amount
FROM fraud_alerts GROUP BY alert_level
"""


def full_count_series(transactions: DataFrame) -> DataFrame:
    """Rows per 30 s insert-time bucket over the whole table, true times, no cap."""
    timed = transactions.where(F.col("detected_at").isNotNull())
    return timed.groupBy(TC.floor_ntz("detected_at", 30).alias("time_bucket")).agg(
        F.count(F.lit(1)).alias("transaction_count")
    )


FULL_COUNT_SERIES_SQL = """
SELECT make_timestamp(epoch_us(detected_at) - epoch_us(detected_at) % 30000000) AS time_bucket,
       count(*) AS transaction_count
FROM scored_transactions WHERE detected_at IS NOT NULL GROUP BY 1
"""


# --------------------------------------------------------------------------
# Jobs over a data root


def run_merchant_risk_summary(spark, root: str) -> DataFrame:
    return merchant_risk_summary(T.read_scored(spark, root))


def run_customer_risk_summary(spark, root: str) -> DataFrame:
    return customer_risk_summary(T.read_scored(spark, root))


def run_transaction_type_summary(spark, root: str) -> DataFrame:
    return transaction_type_summary(T.read_scored(spark, root))


def run_hourly_status_counts(spark, root: str) -> DataFrame:
    return hourly_status_counts(T.read_scored(spark, root))


def run_daily_outcome_counts(spark, root: str) -> DataFrame:
    return daily_outcome_counts(T.read_scored(spark, root))


def run_risk_bins_by_day(spark, root: str) -> DataFrame:
    return risk_bins_by_day(T.read_scored(spark, root))


def run_top_merchants_by_rejections(spark, root: str) -> DataFrame:
    return top_merchants_by_rejections(T.read_scored(spark, root))


def run_repeated_transaction_ids(spark, root: str) -> DataFrame:
    return repeated_transaction_ids(T.read_scored(spark, root))


def run_alert_level_counts(spark, root: str) -> DataFrame:
    return alert_level_counts(T.read_alerts(spark, root))


def run_full_count_series(spark, root: str) -> DataFrame:
    return full_count_series(T.read_scored(spark, root))
