"""JSON transaction events: lenient decoding and producer-style encoding.

Decoding reads a record as the first of two elements of an array of events,
with the fixed 40-field schema; the second is a marker that no record can
hold. Anything but a single JSON object (null, empty, plain text, an array,
cut-off JSON, an object with text after it) gives other elements, and decodes
to all-null fields. Fields match by
exact name, a field of the wrong JSON type is null, unknown keys are ignored,
and the bare tokens NaN and Infinity read as those doubles.

Spark's reader is laxer in two places, which are put right here: it reads the
quoted text "NaN" or "Infinity" as a number, and it reads a number, boolean,
object or array as the text of a string field. The raw text is searched only
in records where such a value can be meant.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch import schemas

_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_TEXT_FIELDS = [f.name for f in schemas.EVENT_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
_QUOTED_NON_FINITE = r'"(' + "|".join(schemas.FEATURES) + r')"\s*:\s*"[+-]?(NaN|Infinity|INF)"'
# How Spark renders a JSON value that wasn't text.
_NOT_TEXT = r"^(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|[+-]?(NaN|Infinity|INF)|[{\[].*)$"

# Order of the fields in a published event: identifiers and attributes,
# the label, then the model features.
PUBLISHED_FIELDS: list[str] = [
    "transaction_id",
    "customer_id",
    "account_id",
    "device_id",
    "channel",
    "transaction_type",
    "merchant_id",
    "event_time",
    "Class",
] + schemas.FEATURES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_decoded_event(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_is_object`` and ``_event`` (null struct unless a JSON object)."""
    text = _col(value).cast("string")
    may_be_quoted = text.contains('NaN"') | text.contains('Infinity"') | text.contains('INF"')
    readable = F.when(may_be_quoted, F.regexp_replace(text, _QUOTED_NON_FINITE, '"$1":null')).otherwise(text)
    marker = uuid.uuid4().hex
    both = F.concat(F.lit("["), readable, F.lit(f',{{"transaction_id":"{marker}"}}]'))
    events = F.from_json(both, T.ArrayType(schemas.EVENT_SCHEMA), _OPTIONS)
    parsed = df.withColumn("_parsed", events)
    event = F.get("_parsed", F.lit(0))
    last = F.get("_parsed", F.lit(1))["transaction_id"]
    is_object = F.coalesce((F.size("_parsed") == 2) & event.isNotNull() & (last == marker), F.lit(False))
    fields = [
        (_text_only(event[name], name, text) if name in _TEXT_FIELDS else event[name]).alias(name)
        for name in schemas.EVENT_COLUMNS
    ]
    out = parsed.withColumn("_is_object", is_object)
    return out.withColumn("_event", F.when(F.col("_is_object"), F.struct(*fields))).drop("_parsed")


def _text_only(value: Column, name: str, text: Column) -> Column:
    """Null a string field whose JSON value was no string."""
    unquoted = value.rlike(_NOT_TEXT) & ~text.rlike(f'"{name}"\\s*:\\s*"')
    return F.when(~F.coalesce(unquoted, F.lit(False)), value)


def decoded_once(df: DataFrame) -> DataFrame:
    """``df`` behind a barrier that later filters can't pass.

    A filter on decoded fields would otherwise be moved below the decoding
    with a second copy of it, and each record would be parsed twice.
    """
    return df.observe(f"decoded_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("records"))


def event_fields(event: str = "_event") -> list[Column]:
    """The 40 event fields out of the decoded struct, in schema order."""
    return [F.col(event)[name].alias(name) for name in schemas.EVENT_COLUMNS]


def finite(c: Column | str) -> Column:
    """Present and neither NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def complete_features(prefix: str | None = None) -> Column:
    """All 30 model features present and finite."""
    cond = None
    for name in schemas.FEATURES:
        c = F.col(f"{prefix}.{name}" if prefix else name)
        cond = finite(c) if cond is None else (cond & finite(c))
    return cond


def encode_event(row_fields: dict[str, Column] | None = None) -> Column:
    """JSON text of an event, fields in published order, nulls written as null.

    Non-finite features are written as the bare tokens NaN, Infinity and
    -Infinity, as a Python producer writes them; ``to_json`` alone would
    quote them.
    """
    cols = row_fields or {}
    struct = F.struct(*[(cols.get(n, F.col(n))).alias(n) for n in PUBLISHED_FIELDS])
    text = F.to_json(struct, {"ignoreNullFields": "false"})
    names = "|".join(schemas.FEATURES)
    return F.regexp_replace(text, f'"({names})":"(NaN|Infinity|-Infinity)"', '"$1":$2')
