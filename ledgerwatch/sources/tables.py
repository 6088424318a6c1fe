"""Readers for the stored tables, in batch and as streams.

A data root is a folder holding one ``<name>.parquet`` entry per table,
either a single Parquet file or a folder of Parquet files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import schemas
from ledgerwatch.session import new_run_folder


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; missing tables raise."""
    return spark.read.parquet(table_path(root, name))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Later steps then start from files that outlive any executor, and an
    expensive input is computed once however often it is read.
    """
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_scored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, schemas.SCORED_TRANSACTIONS)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, schemas.FRAUD_ALERTS)


def read_card_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, schemas.CARD_ROWS)


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, schemas.TXN_MESSAGES)


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a stored table as a stream of files.

    A table stored as a single file is read through its parent folder with a
    file-name filter, since a stream source must be a folder.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_local_file(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in local and os.path.isfile(local)
