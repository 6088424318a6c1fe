"""Monitoring panels over the two result tables.

KPIs, status shares and the risk histogram read the whole tables; the
series and recent lists read the newest slice by insert time, as the
monitoring page does. Every panel is a lazy DataFrame; aggregates run
partially on each partition before any shuffle, and the slice is a top-k
(``TakeOrderedAndProject``), so no step gathers a whole table in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import decisions as D
from ledgerwatch.functions import formats
from ledgerwatch.functions import timecols as TC
from ledgerwatch.sources import tables as T

# Clock for jobs over stored tables that cover two days: their end, so that
# every stored insert time lies before it. Live callers pass their own clock.
STORED_TABLES_NOW = dt.datetime(2026, 3, 4, 0, 0, 0)

SLICE_ROWS = 5000  # newest scored rows the page fetches
ALERT_SLICE_ROWS = 500  # newest alerts the page fetches
COUNT_STEP_MS = 25  # synthetic spacing of the count series
COUNT_BUCKET_S = 30
VOLUME_ROWS = 1200
VOLUME_STEP_MS = 1000
VOLUME_BUCKET_S = 10
SERIES_POINTS = 30
MIN_DISTINCT_TIMES = 10  # fewer distinct insert times switch on the synthetic clock
RECENT_ROWS = 12


# --------------------------------------------------------------------------
# KPIs


def kpi_summary(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Headline KPIs over both whole tables, one row (zeros when empty).

    Both tables feed one aggregate through a tagged union, so the plan has a
    single partial/final aggregation and no join.
    """
    t = transactions.select(
        F.lit(True).alias("_scored"),
        F.col("status").alias("_status"),
        F.col("risk_score").cast("double").alias("_risk"),
    )
    a = alerts.select(
        F.lit(False).alias("_scored"),
        F.lit(None).cast("string").alias("_status"),
        F.lit(None).cast("double").alias("_risk"),
    )
    agg = t.unionByName(a).agg(
        F.count_if(F.col("_scored")).alias("total_transactions"),
        F.count_if(F.col("_status") == D.APPROVED).alias("approved_count"),
        F.count_if(F.col("_status") == D.REJECTED).alias("rejected_count"),
        F.count_if(~F.col("_scored")).alias("fraud_alert_count"),
        F.avg("_risk").alias("_avg_risk"),
    )
    return agg.select(
        "total_transactions",
        "approved_count",
        "rejected_count",
        "fraud_alert_count",
        _percent(F.col("rejected_count"), F.col("total_transactions")).alias("fraud_rate"),
        F.coalesce(F.col("_avg_risk"), F.lit(0.0)).alias("avg_risk"),
    )


KPI_SUMMARY_SQL = """
WITH t AS (
  SELECT count(*) AS total_transactions,
         count(*) FILTER (WHERE status = 'APPROVED') AS approved_count,
         count(*) FILTER (WHERE status = 'REJECTED') AS rejected_count,
         coalesce(avg(risk_score), 0) AS avg_risk
  FROM scored_transactions),
a AS (SELECT count(*) AS fraud_alert_count FROM fraud_alerts)
SELECT total_transactions, approved_count, rejected_count, fraud_alert_count,
       CASE WHEN total_transactions = 0 THEN 0.0
            ELSE 100.0 * rejected_count / total_transactions END AS fraud_rate,
       avg_risk
FROM t, a
"""


def _percent(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part * F.lit(100.0), whole), F.lit(0.0))


def status_shares(transactions: DataFrame) -> DataFrame:
    """Approved and rejected as percentages of all rows and of decided rows."""
    agg = transactions.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == D.APPROVED).alias("approved"),
        F.count_if(F.col("status") == D.REJECTED).alias("rejected"),
    )
    decided = F.col("approved") + F.col("rejected")
    return agg.select(
        _percent(F.col("approved"), F.col("total")).alias("approved_pct"),
        _percent(F.col("rejected"), F.col("total")).alias("rejected_pct"),
        _percent(F.col("approved"), decided).alias("approved_share"),
        _percent(F.col("rejected"), decided).alias("rejected_share"),
    )


STATUS_SHARES_SQL = """
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE status = 'APPROVED') AS approved,
         count(*) FILTER (WHERE status = 'REJECTED') AS rejected
  FROM scored_transactions)
SELECT CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * approved / total END AS approved_pct,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * rejected / total END AS rejected_pct,
       CASE WHEN approved + rejected = 0 THEN 0.0 ELSE 100.0 * approved / (approved + rejected) END AS approved_share,
       CASE WHEN approved + rejected = 0 THEN 0.0 ELSE 100.0 * rejected / (approved + rejected) END AS rejected_share
FROM c
"""


# --------------------------------------------------------------------------
# Risk histogram


def band_counts(score: Column) -> list[Column]:
    """Six conditional counts, one per risk band, for use inside ``agg``."""
    order = D.risk_order(score)
    return [
        F.count_if(score.isNotNull() & (order == o)).alias(f"_band{o}")
        for _, o, _ in D.RISK_BANDS
    ]


def stack_bands(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Unpivot the six ``_band<o>`` counts into (risk_level, risk_order, count)."""
    keep = keep or []
    pairs = ", ".join(f"'{name}', {o}, _band{o}" for name, o, _ in D.RISK_BANDS)
    return df.select(
        *keep,
        F.expr(f"stack({len(D.RISK_BANDS)}, {pairs}) AS (risk_level, risk_order, count)"),
    )


def risk_distribution(transactions: DataFrame) -> DataFrame:
    """Non-null risk scores counted in six fixed bands, always six rows in order.

    One global aggregate of six conditional counts, then an unpivot: empty
    bands come out as 0 without a join against a band table.
    """
    agg = transactions.agg(*band_counts(F.col("risk_score")))
    return stack_bands(agg).orderBy("risk_order")


RISK_DISTRIBUTION_SQL = """
WITH bands(risk_level, risk_order) AS (
  VALUES ('0-20', 1), ('20-40', 2), ('40-60', 3), ('60-80', 4), ('80-90', 5), ('90-100', 6)),
hist AS (
  SELECT CASE WHEN risk_score < 20 THEN 1 WHEN risk_score < 40 THEN 2
              WHEN risk_score < 60 THEN 3 WHEN risk_score < 80 THEN 4
              WHEN risk_score < 90 THEN 5 ELSE 6 END AS risk_order,
         count(*) AS n
  FROM scored_transactions WHERE risk_score IS NOT NULL GROUP BY 1)
SELECT b.risk_level, b.risk_order, coalesce(h.n, 0) AS count
FROM bands b LEFT JOIN hist h USING (risk_order)
ORDER BY b.risk_order
"""


# --------------------------------------------------------------------------
# Newest rows and normalization


def latest_rows(df: DataFrame, limit: int = SLICE_ROWS) -> DataFrame:
    """Newest ``limit`` rows by insert time, null times first, ties by id."""
    return df.orderBy(F.desc_nulls_first("detected_at"), F.desc("id")).limit(limit)


LATEST_TRANSACTIONS_SQL = """
SELECT * FROM scored_transactions
ORDER BY detected_at DESC NULLS FIRST, id DESC
LIMIT 5000
"""


def normalize_rows(
    df: DataFrame,
    now: dt.datetime,
    threshold: float = D.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Clean stored rows for display.

    ``detected_at`` null becomes ``now`` and ``time_str`` is its HH:MM:SS;
    a missing ``risk_score`` column is backfilled from the probability
    times 100 (untruncated), and null scores become 0; a missing ``status``
    column is derived from the probability at ``threshold`` (alerts carry
    none), then upper-cased with null as 'NONE'; ``Amount`` and
    ``fraud_probability`` null or NaN become 0.
    """
    cols = set(df.columns)
    stamped = F.col("detected_at")
    if df.schema["detected_at"].dataType.typeName() == "string":
        stamped = F.try_to_timestamp(stamped).cast("timestamp_ntz")
    out = df.withColumn("detected_at", F.coalesce(stamped, TC.clock_literal(now)))
    out = out.withColumn("time_str", F.date_format("detected_at", "HH:mm:ss"))
    if "risk_score" in cols:
        score = F.col("risk_score").try_cast("double")
    else:
        score = F.col("fraud_probability").try_cast("double") * F.lit(100.0)
    out = out.withColumn("risk_score", F.coalesce(F.nanvl(score, F.lit(None)), F.lit(0.0)))
    if "status" in cols:
        raw_status = F.col("status")
    else:
        # Spark orders NaN above every number.
        reached = F.nanvl(F.col("fraud_probability").try_cast("double"), F.lit(None)) >= F.lit(float(threshold))
        raw_status = F.when(reached, F.lit(D.REJECTED)).otherwise(F.lit(D.APPROVED))
    out = out.withColumn("status", F.coalesce(F.upper(raw_status), F.lit("NONE")))
    for name in ("Amount", "fraud_probability"):
        if name in cols:
            out = out.withColumn(name, _zero_if_missing(F.col(name)))
    return out


def _zero_if_missing(c: Column) -> Column:
    c = c.try_cast("double")
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def normalize_monitoring_rows(transactions: DataFrame, now: dt.datetime) -> DataFrame:
    """Newest 5,000 scored rows, cleaned for display."""
    return normalize_rows(latest_rows(transactions), now).select(
        "id", "detected_at", "time_str", "risk_score", "status", "Amount", "fraud_probability"
    )


def normalize_alert_rows(alerts: DataFrame, now: dt.datetime, limit: int | None = None) -> DataFrame:
    """Stored alerts, cleaned for display; with ``limit`` only the newest ones."""
    rows = alerts if limit is None else latest_rows(alerts, limit)
    return normalize_rows(rows.drop("status"), now).select(
        "id", "transaction_id", "detected_at", "time_str", "Amount", "fraud_probability", "risk_score", "status",
        "alert_level",
    )


NORMALIZE_ALERT_ROWS_SQL = """
SELECT id, transaction_id,
       coalesce(detected_at, TIMESTAMP '2026-03-04 00:00:00') AS detected_at,
       strftime(coalesce(detected_at, TIMESTAMP '2026-03-04 00:00:00'), '%H:%M:%S') AS time_str,
       CASE WHEN Amount IS NULL OR isnan(Amount) THEN 0.0 ELSE Amount END AS Amount,
       CASE WHEN fraud_probability IS NULL OR isnan(fraud_probability) THEN 0.0
            ELSE fraud_probability END AS fraud_probability,
       coalesce(risk_score, 0)::DOUBLE AS risk_score,
       CASE WHEN fraud_probability >= 0.7 AND NOT isnan(fraud_probability) THEN 'REJECTED'
            ELSE 'APPROVED' END AS status,
       alert_level
FROM fraud_alerts
"""


def normalize_monitoring_rows_sql(now: dt.datetime) -> str:
    ts = now.strftime("%Y-%m-%d %H:%M:%S")
    return f"""
WITH s AS (
  SELECT * FROM scored_transactions
  ORDER BY detected_at DESC NULLS FIRST, id DESC LIMIT 5000)
SELECT id,
       coalesce(detected_at, TIMESTAMP '{ts}') AS detected_at,
       strftime(coalesce(detected_at, TIMESTAMP '{ts}'), '%H:%M:%S') AS time_str,
       coalesce(risk_score, 0)::DOUBLE AS risk_score,
       coalesce(upper(status), 'NONE') AS status,
       CASE WHEN Amount IS NULL OR isnan(Amount) THEN 0.0 ELSE Amount END AS Amount,
       CASE WHEN fraud_probability IS NULL OR isnan(fraud_probability) THEN 0.0
            ELSE fraud_probability END AS fraud_probability
FROM s
"""


# --------------------------------------------------------------------------
# Time series


def _plot_times(slice_df: DataFrame, now: dt.datetime, step_ms: int, value: Column | None) -> DataFrame:
    """Give each row of a bounded slice its plotting time.

    With fewer than 10 distinct insert times, row i of n (oldest first) is
    re-spaced to ``now - (n - i) * step``; otherwise the insert time is kept.
    The slice is capped, so unpartitioned windows here touch at most a few
    thousand rows.
    """
    whole = Window.partitionBy()
    ordered = Window.orderBy(F.col("_t"), F.col("id"))
    df = slice_df.select(
        F.col("_t"),
        F.col("id"),
        (value if value is not None else F.lit(1.0)).alias("_v"),
    )
    df = df.withColumns(
        {
            "_distinct": F.size(F.collect_set("_t").over(whole)),
            "_n": F.count(F.lit(1)).over(whole),
            "_i": F.row_number().over(ordered) - 1,
        }
    )
    synthetic = TC.minus_micros(now, (F.col("_n") - F.col("_i")) * F.lit(step_ms * 1000))
    return df.withColumn(
        "_plot",
        F.when(F.col("_distinct") < MIN_DISTINCT_TIMES, synthetic).otherwise(F.col("_t")),
    )


def _newest_slice(transactions: DataFrame, now: dt.datetime, rows: int) -> DataFrame:
    return latest_rows(transactions, rows).select(
        "id", "Amount", F.coalesce(F.col("detected_at"), TC.clock_literal(now)).alias("_t")
    )


def count_series(
    transactions: DataFrame,
    now: dt.datetime,
    slice_rows: int = SLICE_ROWS,
    points: int = SERIES_POINTS,
) -> DataFrame:
    """Transactions per 30 s bucket over the newest slice.

    When there are more than 3 buckets the newest (still open) one is
    dropped; then the newest ``points`` buckets are kept, in time order.
    """
    plotted = _plot_times(_newest_slice(transactions, now, slice_rows), now, COUNT_STEP_MS, None)
    buckets = plotted.groupBy(TC.floor_ntz("_plot", COUNT_BUCKET_S).alias("time_bucket")).agg(
        F.count(F.lit(1)).alias("transaction_count")
    )
    whole = Window.partitionBy()
    newest_first = Window.orderBy(F.desc("time_bucket"))
    ranked = buckets.withColumns(
        {"_buckets": F.count(F.lit(1)).over(whole), "_rank": F.row_number().over(newest_first)}
    )
    drop_open = F.when(F.col("_buckets") > 3, F.lit(1)).otherwise(F.lit(0))
    kept = ranked.where((F.col("_rank") > drop_open) & (F.col("_rank") <= drop_open + points))
    return kept.select("time_bucket", "transaction_count").orderBy("time_bucket")


def count_series_sql(now: dt.datetime) -> str:
    ts = now.strftime("%Y-%m-%d %H:%M:%S")
    return f"""
WITH s AS (
  SELECT id, coalesce(detected_at, TIMESTAMP '{ts}') AS t FROM scored_transactions
  ORDER BY detected_at DESC NULLS FIRST, id DESC LIMIT 5000),
p AS (
  SELECT CASE WHEN (SELECT count(DISTINCT t) FROM s) < 10
              THEN make_timestamp(epoch_us(TIMESTAMP '{ts}')
                   - ((SELECT count(*) FROM s) - (row_number() OVER (ORDER BY t, id) - 1)) * 25000)
              ELSE t END AS plot
  FROM s),
b AS (
  SELECT make_timestamp(epoch_us(plot) - epoch_us(plot) % 30000000) AS time_bucket,
         count(*) AS transaction_count
  FROM p GROUP BY 1),
r AS (
  SELECT *, count(*) OVER () AS nb, row_number() OVER (ORDER BY time_bucket DESC) AS rk FROM b)
SELECT time_bucket, transaction_count FROM r
WHERE rk > (CASE WHEN nb > 3 THEN 1 ELSE 0 END)
  AND rk <= (CASE WHEN nb > 3 THEN 1 ELSE 0 END) + 30
ORDER BY time_bucket
"""


def volume_series(
    transactions: DataFrame,
    now: dt.datetime,
    slice_rows: int = SLICE_ROWS,
    rows: int = VOLUME_ROWS,
    points: int = SERIES_POINTS,
) -> DataFrame:
    """Amount per 10 s bucket over the newest 1,200 rows, open bucket kept."""
    newest = _newest_slice(transactions, now, slice_rows)
    newest = newest.orderBy(F.desc("_t"), F.desc("id")).limit(rows)
    plotted = _plot_times(newest, now, VOLUME_STEP_MS, _zero_if_missing(F.col("Amount")))
    buckets = plotted.groupBy(TC.floor_ntz("_plot", VOLUME_BUCKET_S).alias("time_bucket")).agg(
        F.sum("_v").alias("transaction_volume")
    )
    return buckets.orderBy(F.desc("time_bucket")).limit(points).orderBy("time_bucket")


def volume_series_sql(now: dt.datetime) -> str:
    ts = now.strftime("%Y-%m-%d %H:%M:%S")
    return f"""
WITH s AS (
  SELECT id, Amount, coalesce(detected_at, TIMESTAMP '{ts}') AS t FROM scored_transactions
  ORDER BY detected_at DESC NULLS FIRST, id DESC LIMIT 5000),
v AS (
  SELECT id, t, CASE WHEN Amount IS NULL OR isnan(Amount) THEN 0.0 ELSE Amount END AS amount
  FROM s ORDER BY t DESC, id DESC LIMIT 1200),
p AS (
  SELECT amount,
         CASE WHEN (SELECT count(DISTINCT t) FROM v) < 10
              THEN make_timestamp(epoch_us(TIMESTAMP '{ts}')
                   - ((SELECT count(*) FROM v) - (row_number() OVER (ORDER BY t, id) - 1)) * 1000000)
              ELSE t END AS plot
  FROM v),
b AS (
  SELECT make_timestamp(epoch_us(plot) - epoch_us(plot) % 10000000) AS time_bucket,
         sum(amount) AS transaction_volume
  FROM p GROUP BY 1)
SELECT * FROM (SELECT * FROM b ORDER BY time_bucket DESC LIMIT 30) ORDER BY time_bucket
"""


def series_peak(series: DataFrame) -> DataFrame:
    """Largest bucket count of a count series, 0 when it is empty."""
    return series.agg(F.coalesce(F.max("transaction_count"), F.lit(0)).cast("long").alias("peak"))


def series_peak_sql(now: dt.datetime) -> str:
    return f"SELECT coalesce(max(transaction_count), 0) AS peak FROM ({count_series_sql(now)})"


# --------------------------------------------------------------------------
# Recent lists for the page


def recent_transactions(transactions: DataFrame, now: dt.datetime,
                        rows: int = RECENT_ROWS) -> DataFrame:
    """Newest rows, renamed and formatted for display; absent columns skipped."""
    cleaned = normalize_rows(latest_rows(transactions, rows), now)
    wanted = [
        ("transaction_id", "Transaction ID", F.col("transaction_id")),
        ("Amount", "Amount", formats.money("Amount")),
        ("transaction_type", "Type", F.col("transaction_type")),
        ("fraud_probability", "Fraud Probability", formats.probability("fraud_probability")),
        ("risk_score", "Risk Score", F.col("risk_score").cast("long").cast("string")),
        ("status", "Status", F.col("status")),
        ("detected_at", "Time", F.col("time_str")),
    ]
    return _display(cleaned, wanted, set(transactions.columns))


def recent_alerts(alerts: DataFrame, now: dt.datetime,
                  rows: int = RECENT_ROWS) -> DataFrame:
    """Newest alerts, renamed and formatted for display."""
    cleaned = normalize_rows(latest_rows(alerts, rows), now)
    wanted = [
        ("transaction_id", "Transaction ID", F.col("transaction_id")),
        ("Amount", "Amount", formats.money("Amount")),
        ("fraud_probability", "Fraud Probability", formats.probability("fraud_probability")),
        ("risk_score", "Risk Score", F.col("risk_score").cast("long").cast("string")),
        ("alert_level", "Severity", F.col("alert_level")),
        ("detected_at", "Time", F.col("time_str")),
    ]
    return _display(cleaned, wanted, set(alerts.columns))


def _display(df: DataFrame, wanted, present: set[str]) -> DataFrame:
    order = F.desc("_sort_t"), F.desc("_sort_id")
    cols = [expr.alias(label) for source, label, expr in wanted if source in present]
    return df.select(
        *cols, F.col("detected_at").alias("_sort_t"), F.col("id").alias("_sort_id")
    ).orderBy(*order).drop("_sort_t", "_sort_id")


# --------------------------------------------------------------------------
# Jobs over a data root


def run_kpi_summary(spark, root: str) -> DataFrame:
    return kpi_summary(T.read_scored(spark, root), T.read_alerts(spark, root))


def run_status_shares(spark, root: str) -> DataFrame:
    return status_shares(T.read_scored(spark, root))


def run_risk_distribution(spark, root: str) -> DataFrame:
    return risk_distribution(T.read_scored(spark, root))


def run_latest_transactions(spark, root: str) -> DataFrame:
    return latest_rows(T.read_scored(spark, root))


def run_normalize_monitoring_rows(spark, root: str) -> DataFrame:
    return normalize_monitoring_rows(T.read_scored(spark, root), STORED_TABLES_NOW)


def run_normalize_alert_rows(spark, root: str) -> DataFrame:
    return normalize_alert_rows(T.read_alerts(spark, root), STORED_TABLES_NOW)


def run_count_series(spark, root: str) -> DataFrame:
    return count_series(T.read_scored(spark, root), STORED_TABLES_NOW)


def run_volume_series(spark, root: str) -> DataFrame:
    return volume_series(T.read_scored(spark, root), STORED_TABLES_NOW)


def run_series_peak(spark, root: str) -> DataFrame:
    return series_peak(count_series(T.read_scored(spark, root), STORED_TABLES_NOW))


def run_recent_transactions(spark, root: str) -> DataFrame:
    return recent_transactions(T.read_scored(spark, root), STORED_TABLES_NOW)


def run_recent_alerts(spark, root: str) -> DataFrame:
    return recent_alerts(T.read_alerts(spark, root), STORED_TABLES_NOW)
