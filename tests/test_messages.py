"""Topic-record checks against a plain-Python reading of the same records."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F
import pytest

from ledgerwatch import schemas
from ledgerwatch.operators import messages as MS
from tests.conftest import data_dir
from tests.oracle import assert_same, spark_rows

SCALES = ["sf0.01", "odd"]
STRINGS = set(schemas.EVENT_STRING_FIELDS)
DOUBLES = set(schemas.FEATURES)


def _records(scale):
    return pq.read_table(f"{data_dir(scale)}/txn_messages.parquet").to_pylist()


def _decode(value):
    """(is_object, fields) the way the event schema reads a value."""
    if value is None:
        return False, None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return False, None
    if not isinstance(obj, dict):
        return False, None
    out = {}
    for name in schemas.EVENT_COLUMNS:
        v = obj.get(name)
        if name in STRINGS:
            out[name] = v if isinstance(v, str) else None
        elif name in DOUBLES:
            out[name] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        else:
            out[name] = v if isinstance(v, int) and not isinstance(v, bool) and abs(v) < 2**31 else None
    return True, out


def _finite(x):
    return x is not None and math.isfinite(x)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_matches_python(spark, scale):
    got = {(r[0], r[1]): r[2:] for r in spark_rows(MS.run_decode_event_messages(spark, data_dir(scale)))}
    recs = _records(scale)
    assert len(got) == len(recs)
    for rec in recs:
        ok, fields = _decode(rec["value"])
        want = tuple(fields[n] if ok else None for n in schemas.EVENT_COLUMNS)
        have = got[(rec["partition"], rec["offset"])]
        for a, b in zip(have, want):
            assert (a == b) or (a == "NaN" and b is not None and math.isnan(b)), (rec, have, want)


@pytest.mark.parametrize("scale", SCALES)
def test_validate_matches_python(spark, scale):
    got = {(r[0], r[1]): (r[2], r[3]) for r in spark_rows(MS.run_validate_event_messages(spark, data_dir(scale)))}
    for rec in _records(scale):
        ok, fields = _decode(rec["value"])
        if not ok:
            want = (False, "unreadable")
        elif not all(_finite(fields[n]) for n in schemas.FEATURES):
            want = (False, "bad_feature")
        else:
            want = (True, None)
        assert got[(rec["partition"], rec["offset"])] == want, rec


@pytest.mark.parametrize("scale", SCALES)
def test_missing_feature_report(spark, scale):
    got = {r[0]: r[1:] for r in spark_rows(MS.run_missing_feature_report(spark, data_dir(scale)))}
    decoded = [f for ok, f in (_decode(r["value"]) for r in _records(scale)) if ok]
    assert list(got) == schemas.FEATURES
    for name in schemas.FEATURES:
        missing = sum(1 for f in decoded if f[name] is None)
        nonfinite = sum(1 for f in decoded if f[name] is not None and not math.isfinite(f[name]))
        assert got[name] == (len(decoded), missing, nonfinite)


@pytest.mark.parametrize("scale", SCALES)
def test_redelivered(spark, duck, scale):
    assert_same(MS.run_redelivered_messages(spark, data_dir(scale)), duck(scale), MS.REDELIVERED_MESSAGES_SQL)


_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$")


def _parse(text):
    if text is None or not _ISO.match(text):
        return None
    body = text.rstrip("Z").replace(" ", "T")
    try:
        return dt.datetime.fromisoformat(body).replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_event_lag_by_hour(spark, scale):
    got = {r[0]: r[1:] for r in spark_rows(MS.run_event_lag_by_hour(spark, data_dir(scale)))}
    want = {}
    for rec in _records(scale):
        ts = rec["timestamp"].astimezone(dt.timezone.utc)
        hour = ts.replace(minute=0, second=0, microsecond=0).replace(tzinfo=None)
        ok, fields = _decode(rec["value"])
        et = _parse(fields["event_time"]) if ok else None
        lag = (ts - et).total_seconds() if et else None
        n, p, late, mx = want.get(hour, (0, 0, 0, None))
        want[hour] = (n + 1, p + (lag is not None), late + (lag is not None and lag > 300),
                      mx if lag is None else (lag if mx is None else max(mx, lag)))
    assert got.keys() == want.keys()
    for h in want:
        assert got[h][:3] == want[h][:3]
        assert (got[h][3] is None and want[h][3] is None) or abs(got[h][3] - want[h][3]) < 1e-6


@pytest.mark.parametrize("scale", SCALES)
def test_clean_event_table(spark, scale):
    from ledgerwatch.session import new_run_folder

    folder = new_run_folder(spark, "clean_events_test")
    records = spark.read.parquet(f"{data_dir(scale)}/txn_messages.parquet")
    counts = MS.clean_event_table(records, folder)
    got = {(r[0], r[1]) for r in spark.read.parquet(folder).select("partition", "offset").collect()}
    first = {}
    kept = set()
    complete_records = 0
    recs = _records(scale)
    for rec in sorted(recs, key=lambda r: (r["partition"], r["offset"])):
        ok, fields = _decode(rec["value"])
        if not (ok and all(_finite(fields[n]) for n in schemas.FEATURES)):
            continue
        complete_records += 1
        if rec["key"] is None:
            kept.add((rec["partition"], rec["offset"]))
        elif (rec["key"], rec["value"]) not in first:
            first[(rec["key"], rec["value"])] = (rec["partition"], rec["offset"])
            kept.add((rec["partition"], rec["offset"]))
    assert got == kept
    assert counts["records"] == len(recs)
    assert counts["dropped"] == len(recs) - complete_records
    assert counts["merged"] == complete_records - len(kept)


def _decoded(spark, values):
    from ledgerwatch.functions import json_codec as J

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    return J.with_decoded_event(df).select("i", "_is_object", *J.event_fields()).orderBy("i").collect()


def test_quoted_non_finite_numbers_are_text(spark):
    # Made-up records for the test: a quoted NaN is text, a bare NaN is a number.
    (row,) = _decoded(spark, [b'{"V1": "NaN", "V2": NaN, "V3": "Infinity", "V4": Infinity, "V5": -Infinity}'])
    assert row["V1"] is None and row["V3"] is None
    assert math.isnan(row["V2"]) and row["V4"] == float("inf") and row["V5"] == float("-inf")


def test_only_a_single_json_object_is_an_event(spark):
    # Made-up malformed records for the test.
    bad = [b'{"V1": 1.5}]', b'{"V1": 1.5}] garbage', b'{"V1": 1.5},{"V1": 2.5}] x', b'{"V1": 1.5},', b'{"V1": 1.5, "note": "x',
           b'{"V1": 1.5} garbage', b'{"V1": 1.5}{"V1": 2.5}', b'{"V1": 1.5},{"V1": 2.5}', b"{'V1': 1.5}", b'[{"V1": 1.5}]',
           b"null", b"", b"text", b'{"V1": 1.5', None]
    for row in _decoded(spark, bad):
        assert not row["_is_object"], bad[row["i"]]
        assert all(v is None for v in row[2:]), bad[row["i"]]


def test_values_of_another_json_type_are_null(spark):
    # Made-up records for the test.
    values = [b'{"merchant_id": 123, "V1": 1.5}', b'{"merchant_id": true}', b'{"merchant_id": {"a": 1}}',
              b'{"merchant_id": [1]}', b'{"merchant_id": "123", "V1": "2.5"}', b'{"merchant_id": "true"}']
    rows = _decoded(spark, values)
    assert all(r["_is_object"] for r in rows)
    assert [r["merchant_id"] for r in rows] == [None, None, None, None, "123", "true"]
    assert rows[0]["V1"] == 1.5 and rows[4]["V1"] is None


def test_each_record_is_parsed_once(spark):
    from ledgerwatch.streaming import scoring

    records = spark.read.parquet(f"{data_dir('sf0.001')}/txn_messages.parquet")
    for job in (scoring.score_table(records), MS.missing_feature_report(records)):
        plan = job._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if "Filter" in line]
        assert filters and not any("from_json" in line for line in filters)


def test_quarantine_holds_the_raw_rejected_records(spark):
    from ledgerwatch.session import new_run_folder

    records = spark.read.parquet(f"{data_dir('odd')}/txn_messages.parquet")
    folder = new_run_folder(spark, "outcomes_test")
    MS.write_outcomes(MS.validate_event_messages(records), folder)
    quarantined = MS.read_quarantine(spark, folder)
    outcomes = MS.read_outcomes(spark, folder)
    assert outcomes.count() == records.count()
    assert quarantined.count() == outcomes.where("NOT accepted").count() > 0
    joined = quarantined.join(records.select("partition", "offset", F.col("value").alias("raw")),
                              ["partition", "offset"])
    assert joined.where(~F.col("value").eqNullSafe(F.col("raw"))).count() == 0
