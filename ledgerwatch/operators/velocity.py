"""Event velocity: how busy a customer and a merchant were just before each event.

Bursts of card misuse show as many events, or much money, within a short span
before an event. Time is cut into slots as long as that span. An event is
counted within its own slot, and once more as a carried copy in the next slot,
moved by one span. Everything within the span before an event then stands in
that event's own slot: its own events before it, and carried ones at or after
it. Both are running totals, so no event looks through its whole past, and a
busy merchant is split by time over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import timecols as TC
from ledgerwatch.operators.messages import run_clean_event_table

SPAN_S = 3600


def _with_earlier_events(events: DataFrame, key: str, name: str, span: int, merchants: bool = False) -> DataFrame:
    """Add ``<name>_events`` and ``<name>_amount`` over earlier events with the same ``key``.

    ``merchants`` also adds ``<name>_merchants``, the different merchants among them. A null key gives zeros.
    """
    copies = events.where(F.col(key).isNotNull()).withColumn("_own", F.explode(F.array(F.lit(True), F.lit(False))))
    shift = F.when(F.col("_own"), 0).otherwise(span)
    slots = copies.withColumns({"_at": F.col("_us") + shift, "_slot": F.col("_us") - F.pmod("_us", F.lit(span)) + shift})
    slot = Window.partitionBy(key, "_slot")
    before = slot.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    at_or_after = slot.orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, 0)

    def both(measure, value: str | Column) -> tuple[Column, Column]:
        value = F.col(value) if isinstance(value, str) else value
        return measure(F.when(F.col("_own"), value)).over(before), measure(F.when(~F.col("_own"), value)).over(at_or_after)

    own_events, carried_events = both(F.count, F.lit(1))
    own_amount, carried_amount = both(F.sum, "Amount")
    added = {
        f"{name}_events": own_events + carried_events,
        f"{name}_amount": F.coalesce(own_amount, F.lit(0.0)) + F.coalesce(carried_amount, F.lit(0.0)),
    }
    nothing = {f"{name}_events": F.lit(0).cast("long"), f"{name}_amount": F.lit(0.0)}
    if merchants:
        added[f"{name}_merchants"] = F.size(F.array_union(*both(F.collect_set, "merchant_id"))).cast("long")
        nothing[f"{name}_merchants"] = F.lit(0).cast("long")
    counted = slots.withColumns(added).where("_own").drop("_own", "_at", "_slot")
    return counted.unionByName(events.where(F.col(key).isNull()).withColumns(nothing))


def event_velocity_features(events: DataFrame, span_s: int = SPAN_S) -> DataFrame:
    """Per event, the activity of its customer and its merchant in the ``span_s`` seconds before.

    ``events`` are clean events; those without a readable event time are left
    out. Events at the same instant don't count, and a late event counts at
    its event time.
    """
    timed = events.withColumn("event_ts", TC.parse_event_time("event_time")).where(F.col("event_ts").isNotNull())
    rows = timed.select("partition", "offset", "customer_id", "merchant_id", "event_ts", "Amount").withColumn(
        "_us", TC.instant_micros("event_ts")
    )
    span = span_s * 1_000_000
    customers = _with_earlier_events(rows, "customer_id", "customer", span, merchants=True)
    return _with_earlier_events(customers, "merchant_id", "merchant", span).select(
        "partition",
        "offset",
        "customer_id",
        "merchant_id",
        "event_ts",
        "customer_events",
        "customer_amount",
        "customer_merchants",
        "merchant_events",
        "merchant_amount",
    )


def run_event_velocity_features(spark, root: str) -> DataFrame:
    """Velocity of every clean event on the topic."""
    return event_velocity_features(run_clean_event_table(spark, root))
