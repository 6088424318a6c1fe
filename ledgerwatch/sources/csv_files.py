"""The labelled dataset as a CSV file, and landing it in the raw storage zone.

A landed dataset is a folder of versions. Each landing writes a version of its
own, and readers take the newest one whose write has committed. A landing that
fails half-way, on a malformed row for instance, leaves the earlier copy in use.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import schemas
from ledgerwatch.sources import sinks

RAW_DATASET = "creditcard"


def read_card_csv(spark: SparkSession, path: str, infer_schema: bool = False) -> DataFrame:
    """Read the labelled CSV (header line, 31 columns); a missing file raises.

    The fixed schema reads blank cells as null and NaN or Infinity as those
    doubles; ``infer_schema`` asks Spark to guess types instead.
    """
    reader = spark.read.option("header", "true").option("mode", "FAILFAST")
    if infer_schema:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schemas.CARD_SCHEMA)
    return reader.csv(path)


def land_card_dataset(spark: SparkSession, csv_path: str, raw_zone: str, name: str = RAW_DATASET) -> str:
    """Copy the labelled CSV into ``<raw_zone>/<name>``, in place of the earlier copy.

    Returns the dataset's folder, for ``read_landed``. Earlier versions stay
    on storage, so readers that are under way aren't disturbed.
    """
    rows = read_card_csv(spark, csv_path)
    target = f"{raw_zone.rstrip('/')}/{name}"
    rows.write.option("header", "true").csv(f"{target}/v{time.time_ns():020d}")
    return target


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete copy in ``folder``; raises when there is none."""
    for version in sorted(sinks.children(spark, folder), reverse=True):
        if sinks.committed(spark, version):
            return read_card_csv(spark, version)
    raise FileNotFoundError(f"no complete copy of the dataset in {folder}")
