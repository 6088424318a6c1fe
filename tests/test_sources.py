"""CSV dataset reading, topic publishing and table streams on inputs the tests write."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.session import new_run_folder
from ledgerwatch.sources import csv_files, tables, topic


def _write_csv(folder, lines):
    import os

    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/cards.csv"
    with open(path, "w") as fh:
        fh.write(",".join(f.name for f in schemas.CARD_SCHEMA.fields) + "\n")
        for line in lines:
            fh.write(line + "\n")
    return path


def test_csv_fixed_schema_keeps_blank_nan_and_infinity(spark, tmp_path):
    ones = ",".join(["1.5"] * 29)
    # Made-up rows for the test: a blank feature, NaN and infinities, a repeated row.
    lines = [
        f"0,{ones},0",
        f"0,{ones},0",
        "1," + ",".join(["" if i == 3 else "2.0" for i in range(29)]) + ",1",
        "2," + ",".join(["NaN" if i == 0 else "Infinity" if i == 1 else "-Infinity" if i == 2 else "0.5"
                         for i in range(29)]) + ",0",
    ]
    path = _write_csv(str(tmp_path / "csv"), lines)
    rows = csv_files.read_card_csv(spark, path).orderBy("Time").collect()
    assert len(rows) == 4
    assert rows[2]["V4"] is None and rows[2]["Class"] == 1
    assert math.isnan(rows[3]["V1"]) and rows[3]["V2"] == float("inf") and rows[3]["V3"] == float("-inf")
    inferred = csv_files.read_card_csv(spark, path, infer_schema=True)
    assert dict(inferred.dtypes)["Class"] == "int"


def test_missing_csv_file_raises(spark, tmp_path):
    with pytest.raises(Exception):
        csv_files.read_card_csv(spark, str(tmp_path / "absent.csv")).collect()


def test_each_publish_adds_to_the_topic_folder(spark):
    folder = new_run_folder(spark, "publish_test")
    schema = "row_index long, key string, value string"
    for i in range(2):
        records = spark.createDataFrame([(i, f"TXN_0000000{i}", f'{{"a": {i}}}')], schema)
        topic.publish(records, topic="t", folder=folder)
    back = topic.read_records(spark, folder)
    assert sorted(r["key"].decode() for r in back.collect()) == ["TXN_00000000", "TXN_00000001"]
    assert back.columns == ["key", "value", "row_index", "topic"]
    assert back.select("topic").distinct().first()[0] == "t"


def test_retried_publish_adds_no_record_twice(spark, monkeypatch):
    from pyspark.errors import PySparkException
    from pyspark.sql import DataFrameWriter

    folder, write, calls = new_run_folder(spark, "publish_test"), DataFrameWriter.parquet, []

    def fails_after_writing_once(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        calls.append(path)
        if len(calls) == 1:
            raise PySparkException("made up for the test: the first attempt fails late")

    monkeypatch.setattr(DataFrameWriter, "parquet", fails_after_writing_once)
    topic.publish(spark.createDataFrame([("a", "1"), ("b", "2")], "key string, value string"), folder=folder)
    assert len(calls) == 2
    assert topic.read_records(spark, folder).count() == 2


def test_failed_landing_keeps_the_earlier_copy(spark, tmp_path):
    from ledgerwatch import schemas

    names = [f.name for f in schemas.CARD_SCHEMA.fields]
    good, bad = tmp_path / "good.csv", tmp_path / "bad.csv"
    row = ",".join(["1"] * len(names))
    good.write_text("\n".join([",".join(names), row, row, row]))
    # Made up for the test: a row whose first cell is no number.
    bad.write_text("\n".join([",".join(names), row, "oops" + row[1:]]))
    zone = new_run_folder(spark, "raw_zone")
    landed = csv_files.land_card_dataset(spark, str(good), zone)
    with pytest.raises(Exception, match="(?i)malformed|oops"):
        csv_files.land_card_dataset(spark, str(bad), zone)
    assert csv_files.read_landed(spark, landed).count() == 3


def test_kafka_sink_needs_its_connector(spark):
    records = spark.createDataFrame([("k", "v")], "key string, value string")
    # This environment ships no Kafka connector: the sink must fail loudly, not fall back.
    with pytest.raises(Exception, match="(?i)kafka"):
        topic.publish(records, bootstrap_servers="localhost:9092", retries=0)


def test_stream_table_reads_a_folder_table(spark):
    root = new_run_folder(spark, "folder_tables")
    spark.range(10).select(F.col("id").alias("x")).repartition(3).write.parquet(f"{root}/things.parquet")
    stream = tables.stream_table(spark, root, "things", max_files_per_trigger=1)
    assert stream.isStreaming and stream.columns == ["x"]
