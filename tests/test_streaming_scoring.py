"""Streaming scoring: stream equals batch, restarts add nothing, empty batches write nothing."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.session import new_run_folder
from ledgerwatch.sources import topic
from ledgerwatch.streaming import scoring as S
from tests.conftest import data_dir


def _expected(scale):
    """Complete records and their closed-form probability, by (partition, offset)."""
    out = {}
    for rec in pq.read_table(f"{data_dir(scale)}/txn_messages.parquet").to_pylist():
        try:
            obj = json.loads(rec["value"].decode("utf-8")) if rec["value"] is not None else None
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        vals = [obj.get(n) for n in schemas.FEATURES]
        if not all(isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v) for v in vals):
            continue
        z = 4.0 * (((float(obj["V1"]) + float(obj["V2"])) + float(obj["V3"])) - 3.0)
        out[(rec["partition"], rec["offset"])] = 0.5 + 0.5 * z / (1.0 + abs(z))
    return out


def _split_topic(spark, scale, parts):
    """Write the topic records as ``parts`` files in offset order, as a broker would deliver them."""
    folder = new_run_folder(spark, "topic")
    records = spark.read.parquet(f"{data_dir(scale)}/txn_messages.parquet")
    ordered = records.withColumn("_chunk", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("offset", "partition")))
    for i in range(1, parts + 1):
        ordered.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(f"{folder}/chunk={i:03d}")
    return folder


def _stream(spark, folder, files_per_trigger=1):
    schema = schemas.TOPIC_SCHEMA
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_trigger))
            .option("recursiveFileLookup", "true").parquet(folder))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fixed_rule_stream_matches_records(spark, scale):
    got = S.run_score_events_fixed_rule(spark, data_dir(scale))
    assert got.columns == schemas.SCORED_OUTPUT_COLUMNS
    rows = got.collect()
    want = _expected(scale)
    ids = {r["id"] for r in rows}
    assert len(ids) == len(rows) == len(want)
    for r in rows:
        p = r["fraud_probability"]
        assert 0.0 <= p <= 1.0
        assert r["risk_score"] == math.floor(100 * p)
        assert (r["status"] == "REJECTED") == (p >= 0.7)
        assert r["reason"] == ("HIGH_FRAUD_PROBABILITY" if p >= 0.7 else "LOW_RISK")
    assert sorted(r["fraud_probability"] for r in rows) == pytest.approx(sorted(want.values()), abs=0)
    assert len({r["detected_at"] for r in rows}) == 1


def test_restart_between_writes_adds_nothing(spark):
    folder = _split_topic(spark, "odd", 5)

    clean = new_run_folder(spark, "score_clean")
    S.run_to_end(S.start_scoring(_stream(spark, folder), S.fixed_rule_scorer, f"{clean}/t", f"{clean}/ck"))

    run = new_run_folder(spark, "score_restart")

    def crash(batch_id):
        if batch_id == 2:
            raise RuntimeError("injected failure between the two writes")

    with pytest.raises(Exception):
        S.run_to_end(S.start_scoring(_stream(spark, folder), S.fixed_rule_scorer, f"{run}/t", f"{run}/ck",
                                     after_transactions=crash))
    partial = S.read_transactions(spark, f"{run}/t").count()
    S.run_to_end(S.start_scoring(_stream(spark, folder), S.fixed_rule_scorer, f"{run}/t", f"{run}/ck"))

    def rows(df):
        return {r["id"]: tuple(r) for r in df.drop("detected_at").collect()}

    a, b = S.read_transactions(spark, f"{clean}/t"), S.read_transactions(spark, f"{run}/t")
    assert 0 < partial < b.count()
    assert rows(a) == rows(b)
    alerts = S.read_alerts(spark, f"{run}/t")
    rejected = b.where(F.col("status") == "REJECTED")
    assert sorted(r["id"] for r in alerts.collect()) == sorted(r["id"] for r in rejected.collect())
    joined = alerts.join(b.select("id", F.col("detected_at").alias("t_at")), "id")
    assert joined.where(F.col("detected_at") != F.col("t_at")).count() == 0
    log = S.read_batch_log(spark, f"{run}/t")
    assert log.agg(F.sum("transactions")).first()[0] == b.count()


def test_empty_batches_write_nothing(spark):
    folder = new_run_folder(spark, "empty_topic")
    spark.createDataFrame([], schemas.TOPIC_SCHEMA).write.parquet(f"{folder}/chunk=001")
    # Made-up unreadable record for the test: a value that is not JSON.
    spark.createDataFrame([(b"k", b"not json", "t", 0, 0, None, 0)], schemas.TOPIC_SCHEMA).write.parquet(
        f"{folder}/chunk=002")
    run = new_run_folder(spark, "score_empty")
    S.run_to_end(S.start_scoring(_stream(spark, folder), S.fixed_rule_scorer, f"{run}/t", f"{run}/ck"))
    assert S.read_transactions(spark, f"{run}/t").count() == 0
    assert S.read_batch_log(spark, f"{run}/t").count() == 0


def test_stream_equals_batch(spark):
    records = spark.read.parquet(f"{data_dir('sf0.01')}/txn_messages.parquet")
    batch = S.score_table(records).select(*schemas.SCORED_OUTPUT_COLUMNS).drop("detected_at")
    stream = S.run_score_events_fixed_rule(spark, data_dir("sf0.01")).drop("detected_at")
    assert {r["id"]: tuple(r) for r in batch.collect()} == {r["id"]: tuple(r) for r in stream.collect()}


def test_kafka_source_needs_its_connector(spark):
    # This environment ships no Kafka connector: the source must fail loudly, not fall back.
    with pytest.raises(Exception, match="(?i)kafka"):
        topic.stream_records(spark, bootstrap_servers="localhost:9092")


def test_quarantine_stream_keeps_what_the_scorer_drops(spark):
    from ledgerwatch.operators import messages as MS

    folder = _split_topic(spark, "odd", 3)
    run = new_run_folder(spark, "quarantine_stream")
    S.run_to_end(S.start_quarantine(_stream(spark, folder), f"{run}/q", f"{run}/ck"))
    got = {(r["partition"], r["offset"], r["reason"]) for r in spark.read.parquet(f"{run}/q").collect()}
    records = spark.read.parquet(f"{data_dir('odd')}/txn_messages.parquet")
    want = {(r["partition"], r["offset"], r["reason"])
            for r in MS.validate_event_messages(records).where("NOT accepted").collect()}
    assert got == want and len(got) > 0
    scored = S.score_table(records).count()
    assert scored + len(got) == records.count()
