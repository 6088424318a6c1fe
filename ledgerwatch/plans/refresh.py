"""One refresh of the monitoring page as a single long table.

Every panel the page shows (KPIs, status shares, risk distribution, count
and volume series, peak, newest transactions and alerts) becomes rows of
(panel, position, label, value), with values formatted for display.

The refresh reads each table at most twice, however large it grows: one
aggregate over both tables yields every KPI, share and band count (one
row), and one top-k yields the newest 5,000 scored rows, from which both
series and the recent list are cut. Both small results are checkpointed, so
the panels built on them never rescan the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import formats
from ledgerwatch.operators import monitoring as M
from ledgerwatch.session import new_run_folder, shared_root
from ledgerwatch.sources import tables as T
from ledgerwatch.sources import topic
from ledgerwatch.streaming import scoring


def _panel(name: str, df: DataFrame, label: Column, value: Column, order: list[Column]) -> DataFrame:
    # Every panel is bounded (one row, six bands, 30 buckets or 12 rows).
    pos = F.row_number().over(Window.orderBy(*order))
    return df.select(
        F.lit(name).alias("panel"), pos.cast("int").alias("position"),
        label.cast("string").alias("label"), value.cast("string").alias("value"),
    )


def _stacked(name: str, one_row: DataFrame, items: list[tuple[str, Column]]) -> DataFrame:
    pairs = ", ".join(f"{i + 1}, '{label}', _v{i}" for i, (label, _) in enumerate(items))
    values = one_row.select(*[expr.cast("string").alias(f"_v{i}") for i, (_, expr) in enumerate(items)])
    return values.select(
        F.lit(name).alias("panel"),
        F.expr(f"stack({len(items)}, {pairs}) AS (position, label, value)"),
    )


def _saved(df: DataFrame) -> DataFrame:
    """Checkpoint a small result, computing it once (cached while it is written)."""
    df.persist()
    try:
        return df.checkpoint()
    finally:
        df.unpersist()


def _totals(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row: every count the KPI, share and band panels need."""
    t = transactions.select(
        F.lit(True).alias("_scored"), F.col("status").alias("_status"),
        F.col("risk_score").cast("double").alias("_risk"),
    )
    a = alerts.select(
        F.lit(False).alias("_scored"), F.lit(None).cast("string").alias("_status"),
        F.lit(None).cast("double").alias("_risk"),
    )
    return t.unionByName(a).agg(
        F.count_if(F.col("_scored")).alias("total_transactions"),
        F.count_if(F.col("_status") == "APPROVED").alias("approved_count"),
        F.count_if(F.col("_status") == "REJECTED").alias("rejected_count"),
        F.count_if(~F.col("_scored")).alias("fraud_alert_count"),
        F.coalesce(F.avg("_risk"), F.lit(0.0)).alias("avg_risk"),
        *M.band_counts(F.col("_risk")),
    )


def monitoring_refresh(transactions: DataFrame, alerts: DataFrame, now: dt.datetime) -> DataFrame:
    totals = _saved(_totals(transactions, alerts))
    newest = _saved(M.latest_rows(transactions))

    total, approved, rejected = (F.col(c) for c in ("total_transactions", "approved_count", "rejected_count"))
    kpis = _stacked("kpi", totals, [
        ("Total transactions", formats.count(total)),
        ("Approved", formats.count(approved)),
        ("Rejected", formats.count(rejected)),
        ("Fraud alerts", formats.count("fraud_alert_count")),
        ("Fraud rate", formats.rate(M._percent(rejected, total), 2)),
        ("Average risk", F.format_number("avg_risk", 1)),
    ])
    shares = _stacked("status_shares", totals, [
        ("Approved", formats.rate(M._percent(approved, total), 1)),
        ("Rejected", formats.rate(M._percent(rejected, total), 1)),
        ("Approved of decided", formats.rate(M._percent(approved, approved + rejected), 1)),
        ("Rejected of decided", formats.rate(M._percent(rejected, approved + rejected), 1)),
    ])
    bands = M.stack_bands(totals)
    risk = _panel("risk_distribution", bands, F.col("risk_level"), formats.count("count"), [F.col("risk_order")])
    counts = M.count_series(newest, now)
    count_panel = _panel("count_series", counts, F.col("time_bucket"), formats.count("transaction_count"),
                         [F.col("time_bucket")])
    volumes = M.volume_series(newest, now)
    volume_panel = _panel("volume_series", volumes, F.col("time_bucket"), formats.money("transaction_volume"),
                          [F.col("time_bucket")])
    peak = _stacked("series_peak", M.series_peak(counts), [("Peak", formats.count("peak"))])
    recent_t = M.recent_transactions(newest, now)
    recent_a = M.recent_alerts(M.latest_rows(alerts, M.ALERT_SLICE_ROWS), now)
    recent = [
        _panel(name, df.withColumn("_i", F.monotonically_increasing_id()), F.col(df.columns[0]),
               F.to_json(F.struct(*df.columns)), [F.col("_i")])
        for name, df in (("recent_transactions", recent_t), ("recent_alerts", recent_a))
    ]
    out = kpis
    for panel in [shares, risk, count_panel, volume_panel, peak, *recent]:
        out = out.unionByName(panel)
    return out


def run_monitoring_refresh(spark, root: str) -> DataFrame:
    shared_root(spark)
    return monitoring_refresh(T.read_scored(spark, root), T.read_alerts(spark, root), M.STORED_TABLES_NOW)


def whole_table_figures(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """The page's 16 whole-table figures as (panel, item, value): KPIs, status shares and risk bands."""

    def rows(panel: str, one_row: DataFrame) -> DataFrame:
        items = F.map_entries(F.create_map(*[x for c in one_row.columns for x in (F.lit(c), F.col(c).cast("double"))]))
        return one_row.select(F.lit(panel).alias("panel"), F.inline(items).alias("item", "value"))

    risk = M.risk_distribution(transactions).select(
        F.lit("risk").alias("panel"), F.col("risk_level").alias("item"), F.col("count").cast("double").alias("value")
    )
    return rows("kpi", M.kpi_summary(transactions, alerts)).union(
        rows("status", M.status_shares(transactions))
    ).union(risk)


def run_monitor_scored_events(spark, root: str) -> DataFrame:
    """Score the stored topic as a stream, then refresh the page from the tables that the scorer wrote."""
    run = new_run_folder(spark, "monitor_scored_events")
    records = topic.stream_records(spark, root=root)
    scoring.run_to_end(
        scoring.start_scoring(records, scoring.fixed_rule_scorer, f"{run}/tables", f"{run}/checkpoint")
    )
    transactions = scoring.read_transactions(spark, f"{run}/tables")
    alerts = scoring.read_alerts(spark, f"{run}/tables")
    monitoring_refresh(transactions, alerts, M.STORED_TABLES_NOW).write.parquet(f"{run}/page")
    return whole_table_figures(transactions, alerts)
