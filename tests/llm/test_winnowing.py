"""Winnowed fingerprints against a plain reading of the rule."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerwatch.llm import winnowing

GRAM, WINDOW = 3, 4


def prints(spark, texts, **sizes):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, hash string")
    rows = docs.select("doc_id", winnowing.fingerprint(F.col("text"), **sizes).alias("fp")).collect()
    return {r["doc_id"]: [(p["hash"], p["at"]) for p in r["fp"]] for r in rows}


def test_kept_hashes_are_the_rightmost_smallest_of_each_window(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=n)) for n in (*range(12), 60, 500)]
    # With a window of one gram every hash is kept: the list to choose from.
    every = prints(spark, texts, gram=GRAM, window=1)
    got = prints(spark, texts, gram=GRAM, window=WINDOW)
    for i, text in enumerate(texts):
        hashes = [h for h, _ in every[i]]
        assert len(hashes) == max(len(text.split()) - GRAM + 1, 1)
        want = set()
        for start in range(max(len(hashes) - WINDOW + 1, 1)):
            inside = [(h, -at) for at, h in enumerate(hashes)][start : start + WINDOW]
            want.add((min(inside)[0], -min(inside)[1]))
        assert got[i] == sorted(want, key=lambda p: p[1])


def test_long_enough_shared_passages_always_meet(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(30):
        shared = [str(rng.random()) for _ in range(GRAM + WINDOW - 1)]
        for _ in range(2):
            around = [[str(rng.random()) for _ in range(rng.randrange(20))] for _ in range(2)]
            texts.append(" ".join([*around[0], *shared, *around[1]]).replace(".", ""))
    got = prints(spark, texts, gram=GRAM, window=WINDOW)
    for i in range(0, len(texts), 2):
        assert {h for h, _ in got[i]} & {h for h, _ in got[i + 1]}


def test_odd_texts_and_likeness(spark):
    texts = [None, "", " \n", "One two", "one TWO", "?!", "!?", "中文没有空格的句子", "中文没有空格的句", "é" * 300_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, fingerprint int")
    rows = {r["doc_id"]: r["fingerprint"] for r in winnowing.with_fingerprints(docs).collect()}
    assert all(rows.values()) and rows[0] == rows[1] == rows[2] and rows[3] == rows[4]
    assert len({str(r) for r in rows.values()}) == 7 and len(rows[7]) > 1
    pairs = winnowing.with_fingerprints(docs).alias("a").crossJoin(winnowing.with_fingerprints(docs).alias("b"))
    alike = pairs.select("a.doc_id", F.col("b.doc_id").alias("other"), winnowing.likeness(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("share"))
    shares = {(r["doc_id"], r["other"]): r["share"] for r in alike.collect()}
    assert shares[3, 4] == shares[0, 1] == 1 and shares[5, 6] == 0 and 0 < shares[7, 8] < 1
    assert all(0 <= s <= 1 and shares[b, a] == s for (a, b), s in shares.items())
    assert winnowing.with_fingerprints(docs.limit(0)).count() == 0
