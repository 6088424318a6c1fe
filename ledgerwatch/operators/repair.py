"""Clean result tables: one row per event, without the copies of retried batches.

A retried batch stores its rows again under new ids, and later producer runs
reuse transaction ids for other events. Rows are therefore one event only when
the transaction id, the card time and the event time (to the second) agree,
and for transactions the merchant and type too. A row without a transaction
id or an event time can't be told apart and stays an event of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.session import new_run_folder
from ledgerwatch.sources import tables as T


def _event_second() -> Column:
    return F.substring("event_time", 1, 19)


def _identified() -> Column:
    return F.col("transaction_id").isNotNull() & F.col("event_time").isNotNull()


def one_row_per_event(rows: DataFrame, same: list[str]) -> DataFrame:
    """The row with the smallest id of each event, and ``copies``, the event's rows.

    ``same`` names the columns that must agree besides the event's second.
    Copies are reduced before the shuffle, so an event stored very often costs
    one row per task.
    """
    events = rows.groupBy(*same, _event_second().alias("_second"), F.when(~_identified(), F.col("id")).alias("_own"))
    first = F.min(F.struct("id", *[c for c in rows.columns if c != "id"])).alias("_first")
    kept = events.agg(first, F.count(F.lit(1)).alias("copies")).select("_first", "copies")
    return kept.select(*[F.col("_first")[c].alias(c) for c in rows.columns], "copies")


def repaired_alerts(alerts: DataFrame) -> DataFrame:
    """One alert per event, the one with the smallest id."""
    return one_row_per_event(alerts, ["transaction_id", "Time"]).drop("copies")


def repaired_transactions(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """One transaction per event with its number of ``copies`` and the ``alert_id`` of its first alert."""
    events = one_row_per_event(transactions, ["transaction_id", "merchant_id", "transaction_type", "Time"])
    first_alert = (
        alerts.where(_identified())
        .groupBy(F.col("transaction_id").alias("_id"), F.col("Time").alias("_time"), _event_second().alias("_second"))
        .agg(F.min("id").alias("alert_id"))
    )
    same_event = (
        (F.col("transaction_id") == F.col("_id"))
        & (_event_second() == F.col("_second"))
        & F.col("Time").eqNullSafe(F.col("_time"))
    )
    return events.join(first_alert, same_event, "left").select(*events.columns, "alert_id")


def repair_result_tables(transactions: DataFrame, alerts: DataFrame, folder: str) -> None:
    """Write both repaired tables under ``folder``, in the layout the monitoring jobs read."""
    repaired_transactions(transactions, alerts).write.parquet(T.table_path(folder, schemas.SCORED_TRANSACTIONS))
    repaired_alerts(alerts).write.parquet(T.table_path(folder, schemas.FRAUD_ALERTS))


REPAIRED_TRANSACTIONS_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN transaction_id IS NULL OR event_time IS NULL THEN id END AS own
  FROM scored_transactions),
ranked AS (
  SELECT *, count(*) OVER event AS copies, min(id) OVER event AS first_id
  FROM marked
  WINDOW event AS (PARTITION BY transaction_id, merchant_id, transaction_type, Time, left(event_time, 19), own))
SELECT t.* EXCLUDE (own, first_id),
       (SELECT min(a.id) FROM fraud_alerts a
        WHERE a.transaction_id = t.transaction_id AND a.Time IS NOT DISTINCT FROM t.Time
          AND left(a.event_time, 19) = left(t.event_time, 19)) AS alert_id
FROM ranked t WHERE id = first_id
"""


def run_repair_result_tables(spark, root: str) -> DataFrame:
    """Repair the stored result tables into a new folder; read the transactions back."""
    folder = new_run_folder(spark, "processed")
    repair_result_tables(T.read_scored(spark, root), T.read_alerts(spark, root), folder)
    return T.read_scored(spark, folder)
