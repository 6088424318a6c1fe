"""Streaming scoring: topic records in, transactions and alerts tables out.

The whole per-record path runs inside one streaming plan with no shuffle:
decode the JSON value with the fixed schema, drop records whose 30 features
are not all present and finite, attach the fraud probability (a fitted
model bundle, or the closed-form rule), derive score, decision and reason,
and stamp the batch's insert time. ``foreachBatch`` only writes.

Delivery guarantees:

- Offsets are checkpointed, so a restart resumes where the last committed
  batch ended.
- Every write is idempotent per batch id: a batch's rows go to their own
  ``batch_id=N`` folder, written once. A retried batch reads the same
  offsets and the same batch timestamp from the offset log, so it would
  write identical rows (same ids, same ``detected_at``); a folder that
  already committed is kept, and one that did not is written. This holds
  even when the batch failed between the two writes.
- Ids come from the record's (partition, offset): unique per delivery and
  stable across retries.
- A batch with no rows, before or after cleaning, writes nothing.

Every hundredth batch also merges the small folders of the batches before it,
so that readers open few files however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions import decisions as D
from ledgerwatch.functions import json_codec as J
from ledgerwatch.operators.cleaning import project_existing
from ledgerwatch.operators.messages import validate_event_messages
from ledgerwatch.plans import training
from ledgerwatch.session import new_run_folder
from ledgerwatch.sources import tables as T
from ledgerwatch.sources import batch_folders, sinks, topic

TRANSACTIONS = "transactions"
ALERTS = "fraud_alerts"
BATCH_LOG = "batch_log"
TRIGGER = "3 seconds"
MERGE_EVERY = 100

_OFFSET_BITS = 40  # ids are partition * 2^40 + offset

Scorer = Callable[[DataFrame], DataFrame]


def fixed_rule_scorer(events: DataFrame) -> DataFrame:
    """Closed-form probability from V1..V3; needs no model."""
    return events.withColumn("fraud_probability", D.fixed_rule_probability())


def bundle_scorer(spark: SparkSession, bundle: str) -> tuple[Scorer, float]:
    """A scorer backed by a saved bundle, and the bundle's threshold.

    A bundle without its scaler or classifier raises before the stream starts.
    """
    scaler, classifier, threshold = training.load_bundle(spark, bundle)

    def score(events: DataFrame) -> DataFrame:
        return training.predict(events, scaler, classifier)

    return score, threshold


def scored_events(records: DataFrame, scorer: Scorer, threshold: float = D.DEFAULT_THRESHOLD) -> DataFrame:
    """Decode, clean, score and decide; works on a stream or a static table."""
    decoded = J.with_decoded_event(records).select("partition", "offset", *J.event_fields())
    complete = J.decoded_once(decoded).where(J.complete_features())
    scored = scorer(complete)
    p = F.col("fraud_probability")
    score = D.risk_score(p)
    return scored.select(
        *[c for c in scored.columns if c != "fraud_probability"],
        p.alias("fraud_probability"),
        score.alias("risk_score"),
        D.status(p, threshold).alias("status"),
        D.reason(p, threshold).alias("reason"),
        D.alert_level(score).alias("alert_level"),
        F.current_timestamp().cast("timestamp_ntz").alias("detected_at"),
        (F.col("partition").cast("long") * F.lit(2**_OFFSET_BITS) + F.col("offset")).alias("id"),
    )


class BatchWriter:
    """``foreachBatch`` sink writing both result tables under ``folder``.

    ``after_transactions`` is called with the batch id between the two
    writes (used to inject a failure there). With ``jdbc_url`` the two
    tables are appended to database tables instead (the database assigns
    ``id``); that delivery is at least once, as any append is. Every
    ``merge_every`` batches the stored folders are merged.
    """

    def __init__(self, folder: str, after_transactions: Callable[[int], None] | None = None,
                 jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None,
                 merge_every: int = MERGE_EVERY):
        self.merge_every = merge_every
        self.folder = folder.rstrip("/")
        self.after_transactions = after_transactions
        self.jdbc_url = jdbc_url
        self.jdbc_properties = jdbc_properties

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        if self.jdbc_url and table != BATCH_LOG:
            sinks.append_jdbc(df.drop("id"), self.jdbc_url, table, self.jdbc_properties)
            return
        sinks.write_once(df, f"{self.folder}/{table}/batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            counts = batch.agg(
                F.count(F.lit(1)).alias("transactions"),
                F.count_if(F.col("status") == D.REJECTED).alias("alerts"),
            ).first()
            if counts["transactions"] == 0:
                return
            self._write(project_existing(batch, schemas.TRANSACTIONS_COLUMNS), TRANSACTIONS, batch_id)
            if self.after_transactions is not None:
                self.after_transactions(batch_id)
            if counts["alerts"] > 0:
                alerts = project_existing(batch.where(F.col("status") == D.REJECTED), schemas.ALERTS_COLUMNS)
                self._write(alerts, ALERTS, batch_id)
            log = batch.sparkSession.createDataFrame(
                [(batch_id, counts["transactions"], counts["alerts"])],
                "batch_id long, transactions long, alerts long",
            )
            self._write(log.coalesce(1), BATCH_LOG, batch_id)
        finally:
            batch.unpersist()
        if (batch_id + 1) % self.merge_every == 0:
            for table in (TRANSACTIONS, ALERTS, BATCH_LOG):
                batch_folders.merge(batch.sparkSession, f"{self.folder}/{table}")


def start_scoring(
    records: DataFrame,
    scorer: Scorer,
    folder: str,
    checkpoint: str,
    threshold: float = D.DEFAULT_THRESHOLD,
    available_now: bool = True,
    trigger: str = TRIGGER,
    after_transactions: Callable[[int], None] | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
):
    """Start the scoring stream over ``records`` (a streaming DataFrame)."""
    scored = scored_events(records, scorer, threshold)
    sink = BatchWriter(folder, after_transactions, jdbc_url, jdbc_properties)
    writer = scored.writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_quarantine(
    records: DataFrame,
    folder: str,
    checkpoint: str,
    available_now: bool = True,
    trigger: str = TRIGGER,
):
    """Keep the records the scorer drops, raw and with their reason, under ``folder``.

    Runs beside the scorer on the same topic with its own checkpoint. It
    writes through Spark's file sink, whose commit log makes each micro-batch
    appear exactly once, partitioned by reason ('unreadable' or
    'bad_feature').
    """
    validated = validate_event_messages(records)
    rejected = validated.where(~F.col("accepted")).drop("accepted")
    writer = (
        rejected.writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .partitionBy("reason")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The stored transactions, in detector output order (id last)."""
    return _read(spark, folder, TRANSACTIONS, schemas.TRANSACTIONS_SCHEMA).select(*schemas.SCORED_OUTPUT_COLUMNS)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, ALERTS, schemas.ALERTS_SCHEMA).select(*schemas.ALERTS_COLUMNS)


def read_batch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: transactions and alerts written (the detector's log line, as a table)."""
    schema = "transactions long, alerts long, batch_id long"
    return _read(spark, folder, BATCH_LOG, schema)


def _read(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    """A stored table, or an empty one when no batch has written to it yet."""
    stored = batch_folders.read(spark, f"{folder.rstrip('/')}/{table}")
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored if table == BATCH_LOG else stored.drop("batch_id")


def run_to_end(query) -> None:
    """Wait for an available-now stream to consume everything, surfacing its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------------------
# Jobs over a data root


def run_score_events_fixed_rule(spark, root: str) -> DataFrame:
    """Stream the stored topic records through the closed-form rule; return the transactions table."""
    run = new_run_folder(spark, "score_events_fixed_rule")
    records = topic.stream_records(spark, root=root)
    run_to_end(start_scoring(records, fixed_rule_scorer, f"{run}/tables", f"{run}/checkpoint"))
    return read_transactions(spark, f"{run}/tables")


def run_score_event_stream(spark, root: str) -> DataFrame:
    """Stream the stored topic records through the trained bundle; return the transactions table."""
    scorer, threshold = bundle_scorer(spark, training.ensure_bundle(spark, root))
    run = new_run_folder(spark, "score_event_stream")
    records = topic.stream_records(spark, root=root)
    run_to_end(start_scoring(records, scorer, f"{run}/tables", f"{run}/checkpoint", threshold))
    return read_transactions(spark, f"{run}/tables")


def score_table(records: DataFrame, scorer: Scorer = fixed_rule_scorer,
                threshold: float = D.DEFAULT_THRESHOLD) -> DataFrame:
    """The same scoring as a batch job over a static record table."""
    return scored_events(records, scorer, threshold)


def run_batch_counts(spark, root: str) -> DataFrame:
    """Score the stored records with the closed-form rule; per batch written counts."""
    run = new_run_folder(spark, "batch_counts")
    records = T.stream_table(spark, root, schemas.TXN_MESSAGES)
    run_to_end(start_scoring(records, fixed_rule_scorer, f"{run}/tables", f"{run}/checkpoint"))
    return read_batch_log(spark, f"{run}/tables")
