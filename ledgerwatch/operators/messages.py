"""Checks and reports over the raw records of the transaction topic.

Every report reads records as a topic source yields them (key, value,
topic, partition, offset, timestamp). Decoding stays inside Spark's JSON
reader; no record is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions import json_codec as J
from ledgerwatch.functions import timecols as TC
from ledgerwatch.session import new_run_folder
from ledgerwatch.sources import tables as T

LATE_AFTER_S = 300.0

UNREADABLE = "unreadable"
BAD_FEATURE = "bad_feature"


def decode_event_messages(records: DataFrame) -> DataFrame:
    """Every record as (partition, offset) and the 40 event fields.

    Nothing is dropped or merged; unreadable values give all-null fields.
    """
    decoded = J.with_decoded_event(records)
    return decoded.select("partition", "offset", *J.event_fields())


def validate_event_messages(records: DataFrame) -> DataFrame:
    """(partition, offset, accepted, reason) for every record.

    'unreadable' when the value is null or not a JSON object; otherwise
    'bad_feature' when a model feature is absent, mistyped or non-finite;
    otherwise accepted.
    """
    decoded = J.with_decoded_event(records)
    reason = (
        F.when(~F.col("_is_object"), F.lit(UNREADABLE))
        .when(~F.coalesce(J.complete_features("_event"), F.lit(False)), F.lit(BAD_FEATURE))
    )
    return decoded.select("partition", "offset", reason.alias("reason"), *records.columns).select(
        "partition",
        "offset",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        *[c for c in records.columns if c not in ("partition", "offset")],
    )


def write_outcomes(validated: DataFrame, folder: str) -> None:
    """Write every record's outcome under ``folder`` in one pass.

    ``accepted=true`` holds (partition, offset) of records that go on to
    scoring; ``accepted=false`` is the quarantine: the raw record with its
    reason. Read the quarantine alone with :func:`read_quarantine`.
    """
    raw = [c for c in validated.columns if c not in ("partition", "offset", "accepted", "reason")]
    rejected = ~F.col("accepted")
    out = validated.select(
        "partition", "offset", "reason", *[F.when(rejected, F.col(c)).alias(c) for c in raw], "accepted"
    )
    out.write.mode("errorifexists").partitionBy("accepted").parquet(folder)


def _outcomes(spark, folder: str) -> DataFrame:
    # Partition values are read back as text.
    return spark.read.parquet(folder).withColumn("accepted", F.col("accepted").cast("boolean"))


def read_outcomes(spark, folder: str) -> DataFrame:
    # An empty topic leaves no file to take the schema from.
    schema = "partition int, offset long, accepted boolean, reason string"
    return spark.read.schema(schema).parquet(folder).select("partition", "offset", "accepted", "reason")


def read_quarantine(spark, folder: str) -> DataFrame:
    return _outcomes(spark, folder).where(~F.col("accepted")).drop("accepted")


def missing_feature_report(records: DataFrame) -> DataFrame:
    """Per model feature: JSON-object records, and how many lack it or hold a non-finite value.

    One pass of conditional counts, unpivoted into 30 rows (always, zero-filled).
    """
    decoded = J.decoded_once(J.with_decoded_event(records)).where(F.col("_is_object"))
    counts = [F.count(F.lit(1)).alias("records")]
    for i, name in enumerate(schemas.FEATURES):
        c = F.col("_event")[name]
        counts.append(F.count_if(c.isNull()).alias(f"m{i}"))
        counts.append(F.count_if(c.isNotNull() & (F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))).alias(f"n{i}"))
    agg = decoded.agg(*counts)
    entries = ", ".join(f"'{name}', m{i}, n{i}" for i, name in enumerate(schemas.FEATURES))
    return agg.select(
        F.expr(f"stack({len(schemas.FEATURES)}, {entries}) AS (feature, missing, nonfinite)"), "records"
    ).select("feature", "records", "missing", "nonfinite")


def redelivered_messages(records: DataFrame) -> DataFrame:
    """Groups of byte-identical (key, value) records delivered two or more times.

    Values are grouped by their SHA-256 digest, so the aggregation shuffles
    only keys, digests, offsets and timestamps; the body of each repeated
    group is then fetched from its first delivery, which (partition, offset)
    names, so that no group of copies meets in one task.
    """
    spark = records.sparkSession
    keyed = records.where(F.col("key").isNotNull() & F.col("value").isNotNull()).withColumn(
        "_digest", F.sha2(F.col("value"), 256)
    )
    groups = keyed.groupBy("key", "_digest").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.min(F.struct("partition", "offset")).alias("_first"),
    ).where(F.col("deliveries") >= 2)
    folder = new_run_folder(spark, "redelivered_groups")
    groups.select("_first.*", "deliveries", "first_offset", "last_offset", "first_timestamp", "last_timestamp").write.parquet(
        folder
    )
    bodies = records.select("partition", "offset", "key", "value")
    return bodies.join(spark.read.parquet(folder), ["partition", "offset"]).select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "deliveries",
        "first_offset",
        "last_offset",
        "first_timestamp",
        "last_timestamp",
    )


REDELIVERED_MESSAGES_SQL = """
SELECT decode(key) AS key, decode(value) AS value, count(*) AS deliveries,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM txn_messages WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key, value HAVING count(*) >= 2
"""


def event_lag_by_hour(records: DataFrame, late_after_s: float = LATE_AFTER_S) -> DataFrame:
    """Per broker hour: records, parsed event times, late events and the largest lag."""
    decoded = J.with_decoded_event(records)
    event_ts = TC.parse_event_time(F.col("_event")["event_time"])
    lag = (TC.instant_micros("timestamp") - TC.instant_micros(event_ts)) / F.lit(1e6)
    rows = decoded.select(TC.floor_instant_hour("timestamp").alias("hour"), lag.alias("lag"))
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("lag").alias("parsed"),
        F.count_if(F.col("lag") > F.lit(float(late_after_s))).alias("late"),
        F.max("lag").alias("max_lag"),
    )


def clean_event_table(records: DataFrame, folder: str) -> dict[str, int]:
    """Write decoded, complete events with byte-identical redeliveries removed.

    Records with equal non-null key and equal value are one event; the one
    with the smallest (partition, offset) is kept. Records sharing only a
    transaction id stay. Values are compared by their SHA-256 digest, so
    finding the copies shuffles only (key, digest, partition, offset), never
    the record bodies. The later copies found (few, in practice) are marked
    with a join while the records are decoded and written, and the same pass
    counts the records read, dropped as incomplete and merged into an earlier
    copy, which are returned.
    """
    spark = records.sparkSession
    ids = records.where(F.col("key").isNotNull()).select(
        "partition", "offset", "key", F.sha2(F.col("value"), 256).alias("_digest")
    )
    groups = ids.groupBy("key", "_digest").agg(
        F.min(F.struct("partition", "offset")).alias("_first"), F.count(F.lit(1)).alias("_copies")
    ).where(F.col("_copies") >= 2)
    copies = ids.join(groups, ["key", "_digest"]).where(
        F.struct("partition", "offset") != F.col("_first")
    ).select("partition", "offset")
    copies_folder = new_run_folder(spark, "redelivered_copies")
    copies.write.parquet(copies_folder)
    later = spark.read.parquet(copies_folder).withColumn("_copy", F.lit(True))
    marked = records.select("partition", "offset", "value").join(later, ["partition", "offset"], "left")

    decoded = J.with_decoded_event(marked).select("partition", "offset", "_copy", *J.event_fields())
    complete = F.coalesce(J.complete_features(), F.lit(False))
    counts = Observation()
    observed = decoded.observe(
        counts,
        F.count(F.lit(1)).alias("records"),
        F.count_if(~complete).alias("dropped"),
        F.count_if(complete & F.col("_copy")).alias("merged"),
    )
    observed.where(complete & F.col("_copy").isNull()).drop("_copy").write.mode("errorifexists").parquet(folder)
    return {name: int(n or 0) for name, n in counts.get.items()}


# --------------------------------------------------------------------------
# Jobs over a data root


def run_decode_event_messages(spark, root: str) -> DataFrame:
    return decode_event_messages(T.read_messages(spark, root))


def run_validate_event_messages(spark, root: str) -> DataFrame:
    """Classify every record, writing outcomes and the quarantine in one pass; read the outcomes back."""
    folder = new_run_folder(spark, "validated_records")
    write_outcomes(validate_event_messages(T.read_messages(spark, root)), folder)
    return read_outcomes(spark, folder)


def run_missing_feature_report(spark, root: str) -> DataFrame:
    return missing_feature_report(T.read_messages(spark, root))


def run_redelivered_messages(spark, root: str) -> DataFrame:
    return redelivered_messages(T.read_messages(spark, root))


def run_event_lag_by_hour(spark, root: str) -> DataFrame:
    return event_lag_by_hour(T.read_messages(spark, root))


def run_clean_event_table(spark, root: str) -> DataFrame:
    """Write the clean event table (and its record counts beside it) under the shared root; read it back."""
    run = new_run_folder(spark, "clean_events")
    counts = clean_event_table(T.read_messages(spark, root), f"{run}/events")
    spark.createDataFrame([counts], "records long, dropped long, merged long").coalesce(1).write.json(
        f"{run}/counts"
    )
    return spark.read.parquet(f"{run}/events")
