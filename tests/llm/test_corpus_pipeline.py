"""The corpus pipeline on rows whose ids don't tell them apart."""

from __future__ import annotations

import random

import corpus_pipeline
from ledgerwatch.llm.tables import written
from ledgerwatch.session import new_run_folder
from tests.llm.test_models_and_layout import sentence


def test_rows_with_null_and_repeated_ids_are_judged_one_by_one(spark):
    rng = random.Random(11)
    # "grobian" is an insult made up for the test.
    known = [(i, sentence(rng, "aa") + " grobian" * (i % 4 == 0)) for i in range(600)]
    a, b, c, d, e, toxic, leak = (sentence(rng, "aa") for _ in range(7))
    odd = [(None, a), (None, a), (None, b), (900, c), (900, c), (901, d), (901, e)]
    odd += [(901, f"{toxic} grobian"), (None, f"{toxic} grobian"), (None, leak)]
    folder = new_run_folder(spark, "corpus_test")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in known], "doc_id long, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame(known + odd, "doc_id long, text string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = written(stage(spark, docs, folder), "corpus_test")
    left = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(t for i, t in left if i is None or i >= 900) == sorted([a, b, c, d, e])
    assert {i for i, _ in left if i is not None and i < 900} == {i for i, _ in known if i % 4}
