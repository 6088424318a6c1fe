"""The transaction topic: a Kafka topic, or a folder of records shaped like one.

With ``bootstrap_servers`` set, records go to and come from Kafka through
Spark's Kafka source and sink (the connector must be on the classpath).
Without it, a folder of Parquet files with the same columns stands in for
the topic, read as a file stream; that twin runs anywhere and is what the
tests use.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.sources import tables as T

DEFAULT_TOPIC = "banking.transactions.raw"
SEND_RETRIES = 5
LINGER_MS = 10
MAX_RECORDS_PER_TRIGGER = 500

_PUBLISHED = "published"  # names the subfolder of each call


def publish(
    records: DataFrame,
    topic: str = DEFAULT_TOPIC,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
    retries: int = SEND_RETRIES,
) -> None:
    """Publish (key, value) records, keyed by transaction id.

    Kafka: the producer retries each failed send ``retries`` times and
    lingers 10 ms to batch sends. Folder: each call adds a subfolder of its
    own, and earlier ones are never touched. A failed write is tried again up
    to ``retries`` times, replacing only what this call wrote. Read the folder
    with ``read_records``.
    """
    out = records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        *[c for c in records.columns if c not in ("key", "value")],
    )
    if bootstrap_servers:
        (
            out.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("kafka.retries", str(retries))
            .option("kafka.linger.ms", str(LINGER_MS))
            .save()
        )
        return
    if folder is None:
        raise ValueError("give bootstrap_servers or a folder")
    with_topic = out.withColumn("topic", F.lit(topic))
    own = f"{folder.rstrip('/')}/{_PUBLISHED}={uuid.uuid4().hex}"
    for attempt in range(retries + 1):
        try:
            with_topic.write.mode("overwrite").parquet(own)
            return
        except (Py4JJavaError, PySparkException):
            if attempt == retries:
                raise


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records published to a folder so far."""
    return spark.read.parquet(folder).drop(_PUBLISHED)


def stream_records(
    spark: SparkSession,
    topic: str = DEFAULT_TOPIC,
    bootstrap_servers: str | None = None,
    root: str | None = None,
    table: str = schemas.TXN_MESSAGES,
    starting_offsets: str = "latest",
    max_records_per_trigger: int = MAX_RECORDS_PER_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Topic records as a stream: from Kafka, or from the stored record table."""
    if bootstrap_servers:
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("maxOffsetsPerTrigger", str(max_records_per_trigger))
            .load()
        )
    if root is None:
        raise ValueError("give bootstrap_servers or a root folder")
    return T.stream_table(spark, root, table, max_files_per_trigger)
