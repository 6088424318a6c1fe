"""Fixed schemas and column lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 model features, in the order the classifier reads them.
FEATURES: list[str] = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]

LABEL = "Class"

# Labelled dataset as read from CSV: 30 double features and an integer label.
CARD_SCHEMA = T.StructType(
    [T.StructField(name, T.DoubleType(), True) for name in FEATURES]
    + [T.StructField(LABEL, T.IntegerType(), True)]
)

# Identifier and attribute fields of a transaction event, in schema order.
EVENT_STRING_FIELDS: list[str] = [
    "transaction_id",
    "customer_id",
    "account_id",
    "device_id",
    "channel",
    "transaction_type",
    "merchant_id",
    "location",
    "event_time",
]

# Flat JSON event on the transaction topic: 40 nullable fields.
EVENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in EVENT_STRING_FIELDS]
    + [T.StructField(name, T.DoubleType(), True) for name in FEATURES]
    + [T.StructField(LABEL, T.IntegerType(), True)]
)

EVENT_COLUMNS: list[str] = [f.name for f in EVENT_SCHEMA.fields]

# Records as a message-topic source yields them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Columns of the stored transactions table, in table order.
TRANSACTIONS_COLUMNS: list[str] = [
    "id",
    "transaction_id",
    "customer_id",
    "account_id",
    "device_id",
    "Time",
    "Amount",
    "Class",
    "transaction_type",
    "merchant_id",
    "location",
    "channel",
    "fraud_probability",
    "risk_score",
    "status",
    "reason",
    "event_time",
    "detected_at",
]

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("account_id", T.StringType(), True),
        T.StructField("device_id", T.StringType(), True),
        T.StructField("Time", T.DoubleType(), True),
        T.StructField("Amount", T.DoubleType(), True),
        T.StructField("Class", T.IntegerType(), True),
        T.StructField("transaction_type", T.StringType(), True),
        T.StructField("merchant_id", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("fraud_probability", T.DoubleType(), True),
        T.StructField("risk_score", T.IntegerType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("event_time", T.StringType(), True),
        T.StructField("detected_at", T.TimestampNTZType(), True),
    ]
)

# Columns of the stored alerts table, in table order.
ALERTS_COLUMNS: list[str] = [
    "id",
    "transaction_id",
    "customer_id",
    "account_id",
    "device_id",
    "Time",
    "Amount",
    "Class",
    "fraud_probability",
    "risk_score",
    "alert_level",
    "reason",
    "event_time",
    "detected_at",
]

_FIELD_TYPES = {f.name: f.dataType for f in TRANSACTIONS_SCHEMA.fields}
_FIELD_TYPES["alert_level"] = T.StringType()

ALERTS_SCHEMA = T.StructType(
    [T.StructField(name, _FIELD_TYPES[name], True) for name in ALERTS_COLUMNS]
)

# Scoring output as the streaming detector writes it: the stored transaction
# columns with the surrogate id last.
SCORED_OUTPUT_COLUMNS: list[str] = TRANSACTIONS_COLUMNS[1:] + ["id"]

# Table names of the four project tables.
CARD_ROWS = "card_rows"
TXN_MESSAGES = "txn_messages"
SCORED_TRANSACTIONS = "scored_transactions"
FRAUD_ALERTS = "fraud_alerts"
