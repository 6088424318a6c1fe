"""Live monitoring aggregates over the result tables as they grow.

Each aggregate is an ordinary streaming aggregation with its state in the
checkpoint. Small, fixed-size results (the KPI row, the six risk bands, the
alert levels) run in complete mode and every trigger writes the whole
result as a snapshot. Per-merchant counts, whose key set grows with the
data, run in update mode: each trigger writes only the merchants that
changed, readers take each merchant's latest row, and now and then the older
ones are merged into one row per merchant. Streaming
aggregation combines partially inside each task before the shuffle, so a
hot merchant arrives at its state store as one row per task.

Every trigger's output goes to its own ``batch_id=N`` folder, written once
(a retried trigger recomputes the same rows from the checkpointed state), so
a restart never duplicates output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions import decisions as D
from ledgerwatch.functions import json_codec as J
from ledgerwatch.functions import timecols as TC
from ledgerwatch.operators import monitoring as M
from ledgerwatch.session import new_run_folder
from ledgerwatch.sources import batch_folders, sinks
from ledgerwatch.sources import tables as T

LATENESS = "10 minutes"
WINDOW = "1 minute"
MERGE_EVERY = 100


class SnapshotWriter:
    """``foreachBatch`` sink: each trigger's rows to ``<folder>/batch_id=N``.

    With ``keys`` a later row replaces earlier ones of its key, and every
    ``merge_every`` triggers the output so far is merged to each key's latest row.
    """

    def __init__(self, folder: str, keys: list[str] | None = None, merge_every: int = MERGE_EVERY):
        self.folder = folder.rstrip("/")
        self.keys = keys
        self.merge_every = merge_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sinks.write_once(batch, f"{self.folder}/batch_id={batch_id}")
        if self.keys and (batch_id + 1) % self.merge_every == 0:
            batch_folders.merge(batch.sparkSession, self.folder, lambda rows: _latest(rows, self.keys))


def start(aggregate: DataFrame, folder: str, checkpoint: str, mode: str, available_now: bool = True,
          trigger: str = "3 seconds", keys: list[str] | None = None):
    """Write ``aggregate`` to ``folder`` at every trigger; ``keys`` as in ``SnapshotWriter``."""
    writer = aggregate.writeStream.outputMode(mode).foreachBatch(SnapshotWriter(folder, keys)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest complete-mode snapshot (None before the first trigger)."""
    return batch_folders.newest(spark, folder)


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's newest row, with its ``batch_id`` (null keys are a key too)."""
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in [*values, "batch_id"]])


def latest_per_key(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame | None:
    """Each key's newest row across update-mode triggers (None before the first trigger)."""
    batches = batch_folders.read(spark, folder)
    return _latest(batches, keys).drop("batch_id") if batches is not None else None


# --------------------------------------------------------------------------
# Aggregates (streaming or static input)


def live_kpis(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """The KPI record over both growing tables (complete mode)."""
    return M.kpi_summary(transactions, alerts)


def live_risk_histogram(transactions: DataFrame) -> DataFrame:
    """Six-band histogram of non-null risk scores (complete mode)."""
    return M.stack_bands(transactions.agg(*M.band_counts(F.col("risk_score"))))


def live_alert_levels(alerts: DataFrame) -> DataFrame:
    """Alerts per severity text, null its own row (complete mode)."""
    return alerts.groupBy("alert_level").agg(F.count(F.lit(1)).alias("alerts"))


def live_merchant_counts(transactions: DataFrame) -> DataFrame:
    """Per merchant: rows and rejected rows (update mode, keyed state)."""
    rejected = D.normalized_status(F.col("status")) == D.REJECTED
    return transactions.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(rejected).alias("rejected")
    )


def event_time_window_counts(records: DataFrame, lateness: str = LATENESS, window: str = WINDOW) -> DataFrame:
    """Complete decoded events per event-time window, with a lateness bound.

    The watermark is the latest event time seen minus ``lateness``; a
    window's state is dropped once the watermark passes its end, and events
    arriving for such a window are dropped. In append mode a window is
    written once, when it closes; in update mode it is written whenever its
    count changes (readers keep each window's latest row), so windows still
    open when the input ends are reported too. Records with an unparsable
    event time cannot be placed and are left out.
    """
    decoded = J.with_decoded_event(records).select(*J.event_fields())
    events = J.decoded_once(decoded).where(J.complete_features()).select(
        TC.parse_event_time(F.col("event_time")).alias("event_ts")
    ).where(F.col("event_ts").isNotNull())
    counted = events.withWatermark("event_ts", lateness).groupBy(F.window("event_ts", window)).agg(
        F.count(F.lit(1)).alias("events")
    )
    return counted.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "events"
    )


def run_event_time_windows(spark, records: DataFrame, mode: str = "update") -> DataFrame:
    """Run the window counts over a record stream to its end; each window's final count."""
    run = new_run_folder(spark, "event_time_windows")
    keys = ["window_start", "window_end"]
    updated = keys if mode == "update" else None
    run_to_end(start(event_time_window_counts(records), f"{run}/out", f"{run}/checkpoint", mode, keys=updated))
    if updated:
        out = latest_per_key(spark, f"{run}/out", keys)
    else:
        batches = batch_folders.read(spark, f"{run}/out")
        out = batches.drop("batch_id") if batches is not None else None
    if out is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, events long")
    return out


# --------------------------------------------------------------------------
# Jobs over a data root: stream the stored tables to the end, return the result


def _run(spark, name: str, aggregate: DataFrame, mode: str, keys: list[str] | None = None) -> str:
    run = new_run_folder(spark, name)
    run_to_end(start(aggregate, f"{run}/out", f"{run}/checkpoint", mode, keys=keys))
    return f"{run}/out"


def run_live_kpis_stream(spark, root: str) -> DataFrame:
    agg = live_kpis(T.stream_table(spark, root, schemas.SCORED_TRANSACTIONS),
                    T.stream_table(spark, root, schemas.FRAUD_ALERTS))
    out = latest_snapshot(spark, _run(spark, "live_kpis", agg, "complete"))
    if out is None:
        return M.kpi_summary(T.read_scored(spark, root).limit(0), T.read_alerts(spark, root).limit(0))
    return out


def run_live_risk_histogram_stream(spark, root: str) -> DataFrame:
    agg = live_risk_histogram(T.stream_table(spark, root, schemas.SCORED_TRANSACTIONS))
    out = latest_snapshot(spark, _run(spark, "live_risk_histogram", agg, "complete"))
    if out is None:
        return M.risk_distribution(T.read_scored(spark, root).limit(0))
    return out.orderBy("risk_order")


def run_live_alert_levels_stream(spark, root: str) -> DataFrame:
    agg = live_alert_levels(T.stream_table(spark, root, schemas.FRAUD_ALERTS))
    out = latest_snapshot(spark, _run(spark, "live_alert_levels", agg, "complete"))
    return out if out is not None else live_alert_levels(T.read_alerts(spark, root).limit(0))


def run_live_merchant_counts_stream(spark, root: str) -> DataFrame:
    agg = live_merchant_counts(T.stream_table(spark, root, schemas.SCORED_TRANSACTIONS))
    keys = ["merchant_id"]
    out = latest_per_key(spark, _run(spark, "live_merchant_counts", agg, "update", keys), keys)
    return out if out is not None else live_merchant_counts(T.read_scored(spark, root).limit(0))


def run_event_time_window_counts_stream(spark, root: str) -> DataFrame:
    return run_event_time_windows(spark, T.stream_table(spark, root, schemas.TXN_MESSAGES))


class SeriesRefresher:
    """``foreachBatch`` sink keeping the monitoring series current.

    The page's series read only the newest 5,000 rows, so that slice is the
    state: each trigger merges its batch into the previous slice, keeps the
    newest 5,000 (``slice/batch_id=N``) and rewrites both series from it
    (``count/batch_id=N``, ``volume/batch_id=N``). A trigger therefore costs
    its own rows plus 5,000, however large the table has grown. The slice is
    written on every trigger, so trigger N always finds trigger N-1's.
    """

    def __init__(self, folder: str, clock: Callable[[], dt.datetime]):
        self.folder = folder.rstrip("/")
        self.clock = clock

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, now = batch.sparkSession, self.clock()
        rows = batch.select(*schemas.TRANSACTIONS_COLUMNS)
        if batch_id > 0:
            rows = rows.unionByName(spark.read.parquet(f"{self.folder}/slice/batch_id={batch_id - 1}"))
        sinks.write_once(M.latest_rows(rows), f"{self.folder}/slice/batch_id={batch_id}")
        newest = spark.read.parquet(f"{self.folder}/slice/batch_id={batch_id}")
        sinks.write_once(M.count_series(newest, now), f"{self.folder}/count/batch_id={batch_id}")
        sinks.write_once(M.volume_series(newest, now), f"{self.folder}/volume/batch_id={batch_id}")


def start_series(transactions: DataFrame, folder: str, checkpoint: str, clock: Callable[[], dt.datetime],
                 available_now: bool = True, trigger: str = "3 seconds"):
    """Keep the count and volume series current as scored rows arrive; ``clock`` is read at each trigger."""
    writer = transactions.writeStream.foreachBatch(SeriesRefresher(folder, clock)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def run_live_count_series_stream(spark, root: str) -> DataFrame:
    """The 30 s count series after streaming every stored scored row."""
    run = new_run_folder(spark, "live_series")
    run_to_end(start_series(T.stream_table(spark, root, schemas.SCORED_TRANSACTIONS), f"{run}/out",
                            f"{run}/checkpoint", lambda: M.STORED_TABLES_NOW))
    out = latest_snapshot(spark, f"{run}/out/count")
    if out is None:
        return M.count_series(T.read_scored(spark, root).limit(0), M.STORED_TABLES_NOW)
    return out.orderBy("time_bucket")
