"""The corpus pipeline: from raw documents to token ids, stage by stage.

Each stage takes (spark, docs, tables folder) and returns a DataFrame that is
written before the next stage reads it. The first adds a key of its own to
each row, since ids may be null or repeated; later stages tell rows apart by
it. All but the last return the columns of the documents and this key; the
last returns token counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import chunk_bpe, decontamination, secret_scan, simhash, tables, toxicity
from ledgerwatch.sources.tables import read_table


ROW_KEY = "row_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects, and number the others."""
    clean = toxicity.without_toxic_texts(docs, read_table(spark, sf_dir, "labels"))
    return clean.withColumn(ROW_KEY, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the smallest id, null last, and the first row of that id."""
    groups = simhash.near_duplicate_groups(docs.select(F.col(ROW_KEY).alias("doc_id"), "text"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY)
    rows = docs.select(ROW_KEY, order.alias("row"))
    first = groups.select(F.col("doc_id").alias(ROW_KEY), "component_id").join(rows, ROW_KEY)
    kept = first.groupBy("component_id").agg(F.min("row").alias("row")).select(f"row.{ROW_KEY}")
    return docs.join(kept, ROW_KEY, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that share a passage with a benchmark item."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"), ROW_KEY)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, checked by decoding them, as counts and digests."""
    return chunk_bpe.encoding_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = tables.written(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
