"""Audits of what the scoring job stored.

Recompute decisions from stored probabilities, find rows that disagree with
the rules, count rows per scoring batch, and match alert inserts to the
batch they followed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import decisions as D
from ledgerwatch.operators.ordering import running_totals
from ledgerwatch.sources import tables as T


def decision_rules(transactions: DataFrame, threshold: float = D.DEFAULT_THRESHOLD) -> DataFrame:
    """Score, decision, reason, alert level and risk band from each stored probability."""
    p = F.col("fraud_probability")
    usable = transactions.where(D.usable_probability(p))
    score = D.risk_score(p)
    return usable.select(
        "id",
        score.alias("risk_score"),
        D.status(p, threshold).alias("status"),
        D.reason(p, threshold).alias("reason"),
        D.alert_level(score).alias("alert_level"),
        D.risk_band(score).alias("risk_band"),
    )


def decision_rules_sql(threshold: float = D.DEFAULT_THRESHOLD) -> str:
    return f"""
WITH s AS (
  SELECT id, fraud_probability AS p, CAST(floor(fraud_probability * 100) AS INTEGER) AS score
  FROM scored_transactions
  WHERE fraud_probability IS NOT NULL AND NOT isnan(fraud_probability))
SELECT id, score AS risk_score,
       CASE WHEN p >= {threshold!r} THEN 'REJECTED' ELSE 'APPROVED' END AS status,
       CASE WHEN p >= {threshold!r} THEN 'HIGH_FRAUD_PROBABILITY' ELSE 'LOW_RISK' END AS reason,
       CASE WHEN score >= 90 THEN 'CRITICAL' WHEN score >= 80 THEN 'HIGH'
            WHEN score >= 70 THEN 'MEDIUM' ELSE 'LOW' END AS alert_level,
       CASE WHEN score < 20 THEN '0-20' WHEN score < 40 THEN '20-40' WHEN score < 60 THEN '40-60'
            WHEN score < 80 THEN '60-80' WHEN score < 90 THEN '80-90' ELSE '90-100' END AS risk_band
FROM s
"""


def decision_audit(transactions: DataFrame, threshold: float = D.DEFAULT_THRESHOLD) -> DataFrame:
    """Stored rows whose score, status or reason differ from the rules.

    Comparison is exact: a null stored value or a status in another case is
    a mismatch. ``mismatch`` names the differing fields in the order
    risk_score, status, reason.
    """
    p = F.col("fraud_probability")
    rows = transactions.where(D.usable_probability(p)).select(
        "id",
        F.col("risk_score").alias("stored_risk_score"),
        D.risk_score(p).alias("expected_risk_score"),
        F.col("status").alias("stored_status"),
        D.status(p, threshold).alias("expected_status"),
        F.col("reason").alias("_stored_reason"),
        D.reason(p, threshold).alias("_expected_reason"),
    )

    def differs(a: str, b: str):
        return ~F.col(a).eqNullSafe(F.col(b))

    mismatch = F.concat_ws(
        ",",
        F.when(differs("stored_risk_score", "expected_risk_score"), F.lit("risk_score")),
        F.when(differs("stored_status", "expected_status"), F.lit("status")),
        F.when(differs("_stored_reason", "_expected_reason"), F.lit("reason")),
    )
    return rows.withColumn("mismatch", mismatch).where(F.col("mismatch") != "").drop(
        "_stored_reason", "_expected_reason"
    )


DECISION_AUDIT_SQL = """
WITH s AS (
  SELECT id, risk_score, status, reason,
         CAST(floor(fraud_probability * 100) AS INTEGER) AS e_score,
         CASE WHEN fraud_probability >= 0.7 THEN 'REJECTED' ELSE 'APPROVED' END AS e_status,
         CASE WHEN fraud_probability >= 0.7 THEN 'HIGH_FRAUD_PROBABILITY' ELSE 'LOW_RISK' END AS e_reason
  FROM scored_transactions
  WHERE fraud_probability IS NOT NULL AND NOT isnan(fraud_probability)),
m AS (
  SELECT *, concat_ws(',',
           CASE WHEN risk_score IS DISTINCT FROM e_score THEN 'risk_score' END,
           CASE WHEN status IS DISTINCT FROM e_status THEN 'status' END,
           CASE WHEN reason IS DISTINCT FROM e_reason THEN 'reason' END) AS mismatch
  FROM s)
SELECT id, risk_score AS stored_risk_score, e_score AS expected_risk_score,
       status AS stored_status, e_status AS expected_status, mismatch
FROM m WHERE mismatch <> ''
"""


def batch_write_counts(transactions: DataFrame) -> DataFrame:
    """Per scoring batch (shared insert time): rows, rejected rows, id range."""
    timed = transactions.where(F.col("detected_at").isNotNull())
    return timed.groupBy("detected_at").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(D.normalized_status(F.col("status")) == D.REJECTED).alias("rejected"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


BATCH_WRITE_COUNTS_SQL = """
SELECT detected_at, count(*) AS transactions,
       count(*) FILTER (WHERE upper(status) = 'REJECTED') AS rejected,
       min(id) AS min_id, max(id) AS max_id
FROM scored_transactions WHERE detected_at IS NOT NULL GROUP BY detected_at
"""


def alert_reconciliation(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Match alert inserts to the scoring batch they followed.

    Each alert belongs to the latest batch time at or before its own insert
    time (an as-of match). Both sides are first reduced to distinct times
    (batches with their rejected counts, alert times with their counts), so
    many alerts sharing a time become one row; the match is then a running
    maximum over the merged, time-ordered rows, computed with
    range-partitioned running totals instead of one global window.
    """
    batches = transactions.where(F.col("detected_at").isNotNull()).groupBy("detected_at").agg(
        F.count_if(D.normalized_status(F.col("status")) == D.REJECTED).alias("rejected")
    )
    alert_times = alerts.where(F.col("detected_at").isNotNull()).groupBy("detected_at").agg(
        F.count(F.lit(1)).alias("alerts")
    )
    events = batches.select(
        F.col("detected_at").alias("t"),
        F.lit(0).alias("kind"),
        F.col("detected_at").alias("batch_t"),
        F.lit(0).cast("long").alias("alerts"),
    ).unionByName(
        alert_times.select(
            F.col("detected_at").alias("t"),
            F.lit(1).alias("kind"),
            F.lit(None).cast("timestamp_ntz").alias("batch_t"),
            "alerts",
        )
    )
    # Batches sort before alerts at the same time: "at or before".
    matched = running_totals(events, ["t", "kind"], maxes=["batch_t"], inclusive=True, suffix="_latest")
    alert_counts = matched.where(F.col("kind") == 1).select(
        F.col("batch_t_latest").alias("batch_time"), F.lit(0).cast("long").alias("rejected"), "alerts"
    )
    rejected_counts = batches.select(
        F.col("detected_at").alias("batch_time"), "rejected", F.lit(0).cast("long").alias("alerts")
    )
    combined = rejected_counts.unionByName(alert_counts).groupBy("batch_time").agg(
        F.sum("rejected").cast("long").alias("rejected"), F.sum("alerts").cast("long").alias("alerts")
    )
    kept = combined.where((F.col("rejected") > 0) | (F.col("alerts") > 0))
    return kept.withColumn("difference", F.col("alerts") - F.col("rejected"))


ALERT_RECONCILIATION_SQL = """
WITH b AS (
  SELECT detected_at AS batch_time, count(*) FILTER (WHERE upper(status) = 'REJECTED') AS rejected
  FROM scored_transactions WHERE detected_at IS NOT NULL GROUP BY detected_at),
a AS (
  SELECT (SELECT max(batch_time) FROM b WHERE b.batch_time <= fa.detected_at) AS batch_time
  FROM fraud_alerts fa WHERE fa.detected_at IS NOT NULL),
ac AS (SELECT batch_time, count(*) AS alerts FROM a GROUP BY batch_time),
j AS (
  SELECT coalesce(b.batch_time, ac.batch_time) AS batch_time,
         coalesce(b.rejected, 0) AS rejected, coalesce(ac.alerts, 0) AS alerts
  FROM b FULL OUTER JOIN ac ON b.batch_time IS NOT DISTINCT FROM ac.batch_time)
SELECT batch_time, rejected, alerts, alerts - rejected AS difference
FROM j WHERE rejected > 0 OR alerts > 0
"""


# --------------------------------------------------------------------------
# Jobs over a data root


def run_decision_rules(spark, root: str) -> DataFrame:
    return decision_rules(T.read_scored(spark, root))


def run_decision_audit(spark, root: str) -> DataFrame:
    return decision_audit(T.read_scored(spark, root))


def run_batch_write_counts(spark, root: str) -> DataFrame:
    return batch_write_counts(T.read_scored(spark, root))


def run_alert_reconciliation(spark, root: str) -> DataFrame:
    return alert_reconciliation(T.read_scored(spark, root), T.read_alerts(spark, root))
