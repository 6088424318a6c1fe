"""Jobs over the labelled card dataset: numbering, profiles, duplicates, events.

The dataset is numbered in file order the way the producer walks it, from
Parquet's per-file row positions (no single-task window). Profiles are
single aggregations, with wide conditional aggregates unpivoted afterwards
instead of exploding every row into 30.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions import json_codec as J
from ledgerwatch.functions import producer as P
from ledgerwatch.operators.ordering import with_file_row_index
from ledgerwatch.session import new_run_folder
from ledgerwatch.sources import tables as T
from ledgerwatch.sources.topic import publish, read_records

CARD_COLUMNS = [f.name for f in schemas.CARD_SCHEMA.fields]


def card_row_numbers(card_rows: DataFrame) -> DataFrame:
    """Every row with ``row_index`` 0..n-1 in file order (Parquet input)."""
    return with_file_row_index(card_rows).select("row_index", *CARD_COLUMNS)


def card_dataset_profile(card_rows: DataFrame) -> DataFrame:
    """Rows and share per Class value (null its own row), total rows and column count."""
    per = card_rows.groupBy("Class").agg(F.count(F.lit(1)).alias("rows"))
    # One row per distinct label: a handful of rows.
    total = F.sum("rows").over(Window.partitionBy())
    return per.select(
        "Class",
        "rows",
        (F.col("rows") / total).alias("share"),
        total.cast("long").alias("total_rows"),
        F.lit(len(card_rows.columns)).cast("int").alias("column_count"),
    )


CARD_DATASET_PROFILE_SQL = """
SELECT Class, count(*) AS rows, count(*) / (SELECT count(*) FROM card_rows) AS share,
       (SELECT count(*) FROM card_rows) AS total_rows, 31 AS column_count
FROM card_rows GROUP BY Class
"""


def card_duplicate_rows(card_rows: DataFrame) -> DataFrame:
    """Groups of rows equal in all 31 columns (null = null, NaN = NaN), with their size."""
    groups = card_rows.groupBy(*CARD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2)


CARD_DUPLICATE_ROWS_SQL = f"""
SELECT {", ".join(CARD_COLUMNS)}, count(*) AS copies
FROM card_rows GROUP BY ALL HAVING count(*) >= 2
"""


def feature_profile_by_class(card_rows: DataFrame) -> DataFrame:
    """Per class and feature: count, mean, population deviation, min, max of finite values."""
    labelled = card_rows.where(F.col("Class").isin(0, 1))
    aggs = []
    for i, name in enumerate(schemas.FEATURES):
        x = F.when(J.finite(name), F.col(name))
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"a{i}"),
            F.stddev_pop(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    wide = labelled.groupBy("Class").agg(*aggs)
    entries = ", ".join(f"'{name}', n{i}, a{i}, s{i}, lo{i}, hi{i}" for i, name in enumerate(schemas.FEATURES))
    return wide.select(
        "Class",
        F.expr(f"stack({len(schemas.FEATURES)}, {entries}) AS (feature, n, mean, stddev_pop, min, max)"),
    )


def feature_profile_by_class_sql() -> str:
    parts = []
    for name in schemas.FEATURES:
        x = f"CASE WHEN isfinite({name}) THEN {name} END"
        parts.append(
            f"SELECT Class, '{name}' AS feature, count({x}) AS n, avg({x}) AS mean, "
            f"stddev_pop({x}) AS stddev_pop, min({x}) AS min, max({x}) AS max "
            f"FROM card_rows WHERE Class IN (0, 1) GROUP BY Class"
        )
    return "\nUNION ALL\n".join(parts)


def card_events_table(numbered: DataFrame, clock: dt.datetime, seed: int = P.DEFAULT_SEED) -> DataFrame:
    """Each numbered row enriched with the producer's identifiers and attributes."""
    made = P.event_columns(F.col("row_index"), clock, seed)
    return numbered.select(
        "row_index",
        *[made[name].alias(name) for name in made],
        *schemas.FEATURES,
        "Class",
    )


def card_event_records(numbered: DataFrame, clock: dt.datetime, seed: int = P.DEFAULT_SEED) -> DataFrame:
    """(row_index, key, value): each row as a keyed JSON transaction event."""
    events = card_events_table(numbered, clock, seed)
    return events.select(
        "row_index",
        F.col("transaction_id").alias("key"),
        J.encode_event().alias("value"),
    )


# Clock of event runs over the stored labelled dataset: the start of the two
# days the tables cover.
EVENT_CLOCK = dt.datetime(2026, 3, 2, 0, 0, 0)


# --------------------------------------------------------------------------
# Jobs over a data root


def _numbered(spark, root: str) -> DataFrame:
    return card_row_numbers(T.read_card_rows(spark, root))


def run_card_row_numbers(spark, root: str) -> DataFrame:
    return _numbered(spark, root)


def run_card_dataset_profile(spark, root: str) -> DataFrame:
    return card_dataset_profile(T.read_card_rows(spark, root))


def run_card_duplicate_rows(spark, root: str) -> DataFrame:
    return card_duplicate_rows(T.read_card_rows(spark, root))


def run_feature_profile_by_class(spark, root: str) -> DataFrame:
    return feature_profile_by_class(T.read_card_rows(spark, root))


def run_card_events_table(spark, root: str) -> DataFrame:
    return card_events_table(_numbered(spark, root), EVENT_CLOCK)


def run_publish_card_events(spark, root: str) -> DataFrame:
    """Publish every labelled row to a topic folder under the shared root.

    Returns the published records read back, as (row_index, key, value) text.
    """
    folder = new_run_folder(spark, "published_events")
    publish(card_event_records(_numbered(spark, root), EVENT_CLOCK), folder=folder)
    published = read_records(spark, folder)
    return published.select(
        "row_index", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )
