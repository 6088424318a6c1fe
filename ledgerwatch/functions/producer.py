"""Identifiers and attributes the event producer derives from a row index.

Identifiers follow fixed formats: ``TXN_`` + the index zero-padded to at
least 8 digits (never truncated), and customer, account and device numbers
that cycle through fixed ranges. Transaction type, merchant and event time
are free choices of the producer; here they are a seeded hash of the index
and the run's clock, so a run is reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five transaction types the producer draws from.
TRANSACTION_TYPES = ["transfer", "payment", "topup", "withdraw", "online_purchase"]

# Identifier cycles: (prefix, base, modulus) of the index.
CUSTOMER_IDS = ("CUS_", 100000, 5000)
ACCOUNT_IDS = ("ACC_", 200000, 5000)
DEVICE_IDS = ("DEV_", 300000, 3000)

MERCHANT_LOW, MERCHANT_HIGH = 1000, 9999
DEFAULT_SEED = 42
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def transaction_id(i: Column | str) -> Column:
    return F.format_string("TXN_%08d", _col(i).cast("long"))


def _cycled(i: Column, spec) -> Column:
    prefix, base, modulus = spec
    return F.concat(F.lit(prefix), (F.lit(base) + F.pmod(i.cast("long"), F.lit(modulus))).cast("string"))


def customer_id(i: Column | str) -> Column:
    return _cycled(_col(i), CUSTOMER_IDS)


def account_id(i: Column | str) -> Column:
    return _cycled(_col(i), ACCOUNT_IDS)


def device_id(i: Column | str) -> Column:
    return _cycled(_col(i), DEVICE_IDS)


def transaction_type(i: Column | str, seed: int = DEFAULT_SEED) -> Column:
    pick = F.pmod(F.xxhash64(F.lit(seed), F.lit("type"), _col(i)), F.lit(len(TRANSACTION_TYPES)))
    return F.element_at(F.array(*[F.lit(t) for t in TRANSACTION_TYPES]), (pick + 1).cast("int"))


def merchant_id(i: Column | str, seed: int = DEFAULT_SEED) -> Column:
    span = MERCHANT_HIGH - MERCHANT_LOW + 1
    number = F.lit(MERCHANT_LOW) + F.pmod(F.xxhash64(F.lit(seed), F.lit("merchant"), _col(i)), F.lit(span))
    return F.concat(F.lit("MER_"), number.cast("string"))


def event_time(clock: dt.datetime) -> Column:
    """The run's clock as ISO-8601 text with microseconds, no zone."""
    text = clock.replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.date_format(F.lit(text).cast("timestamp_ntz"), EVENT_TIME_FORMAT)


def event_columns(i: Column | str, clock: dt.datetime, seed: int = DEFAULT_SEED) -> dict[str, Column]:
    """All producer-made event fields for row index ``i``."""
    return {
        "transaction_id": transaction_id(i),
        "customer_id": customer_id(i),
        "account_id": account_id(i),
        "device_id": device_id(i),
        "channel": F.lit("mobile"),
        "transaction_type": transaction_type(i, seed),
        "merchant_id": merchant_id(i, seed),
        "event_time": event_time(clock),
    }
