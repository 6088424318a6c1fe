"""Trained models on held-out rows; resharding and neighbour search against brute force."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pandas as pd

from ledgerwatch.llm import language, neighbours, resharding, toxicity
from ledgerwatch.session import new_run_folder
from pyspark.sql import functions as F

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["ción", "ñe", "que", "los"]}


def sentence(rng, lang, count=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(count))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, lang, rng.choice([5, 40, 900])), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    labelled = spark.createDataFrame(rows[:120], "doc_id long, text string, lang string")
    network = language.train_on(labelled)
    odd = [(1000, None, None), (1001, "", None), (1002, "12 34 ½ ² Ⅷ ① !", None), (1003, "ka", None)]
    texts = spark.createDataFrame(rows[120:] + odd, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language.identify(texts, network).collect()}
    assert sum(got[i]["lang_pred"] == lang for i, _, lang in rows[120:]) >= 57
    assert [got[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3
    assert got[1003]["lang_pred"] in SYLLABLES and all(0 <= r["score"] <= 1 for r in got.values())
    assert language.train_on(labelled.limit(0)) is None
    assert {r["lang_pred"] for r in language.identify(texts, None).collect()} == {"und"}


def test_windows_cover_the_whole_text():
    for size in (0, 1, 256, 257, 1000):
        seen = np.zeros(max(size, 1), bool)
        for start in language.windows(b"x" * size):
            seen[start : start + language.WINDOW] = True
        assert seen.all()


def test_toxic_texts_held_out(spark):
    rng = random.Random(5)
    insults = ["grobian", "dumbhead", "nastyfool"]  # made up for the test

    def text(toxic):
        found = sentence(rng, "aa", 30).split()
        if toxic:
            found.insert(rng.randrange(30), rng.choice(insults) + rng.choice(["", ".", "s"]))
        return " ".join(found)

    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    model = toxicity.train([t for t, _ in rows[:600]], [y for _, y in rows[:600]])
    right = (model.scores([t for t, _ in rows[600:]]) >= 0.5) == np.array([y for _, y in rows[600:]])
    assert right.mean() > 0.97
    clean, spaced = model.scores(["kato miru", "kato g.r.o.b.i.a.n miru"])
    assert clean < 0.5 <= spaced
    # Made up for the test: insults spaced out or broken by signs, and clean texts with initials and abbreviations.
    broken = ["kato g r o b i a n miru", "kato gr ob ia n miru", "kato gr@o!bian miru", "kato g/r/o/b/i/a/n miru", "kato,grobian"]
    short = ["kato J. R. R. miru", "kato u.s.a. ka/to e. g. miru", "to ka mi ru a b", "kato@miru.to"]
    assert (model.scores(broken) >= 0.5).all() and (model.scores(short) < 0.5).all()
    # A letter put in between leaves the word closer to the insult than ordinary words are.
    margins = model.word_margins(["grobixan", "katomiru"])
    assert margins[0] > margins[1] + 0.2
    # Texts of the held-out part whose insults, made up for the test, carry one more letter.
    hidden = [re.sub("grob|dumb|nasty", lambda m: m[0][:2] + rng.choice("xqjz") + m[0][2:], t) for t, y in rows[600:] if y]
    assert (model.scores(hidden) >= 0.5).mean() > 0.8
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a dumbhead", "x")], "doc_id long, text string, score string")
    got = {r["doc_id"]: r["score"] for r in toxicity.score_texts(docs, model).collect()}
    assert got[1] == got[2] < 0.5 <= got[3]
    assert toxicity.train(["only clean"], [0]) is None


def test_kernel_follows_its_definition():
    """Shared subsequences of four letters, ends included, each weighted by how far it is spread."""

    def direct(a, b):
        weights = []
        for word in (f"<{a}>", f"<{b}>"):
            found = Counter()
            norm = 0.0
            for at in combinations(range(len(word)), 4):
                weight = toxicity.DECAY ** (at[-1] - at[0] + 1)
                found["".join(word[i] for i in at)] += weight
                norm += weight**2
            weights.append({k: v / norm**0.5 for k, v in found.items()})
        return sum(v * weights[1].get(k, 0) for k, v in weights[0].items())

    words, marks = ["grobian", "grobxian", "banana", "abc", "lantern"], ["grobian", "bandana", "lamp"]
    assert np.allclose(toxicity.kernel(words, marks), [[direct(a, b) for b in marks] for a in words], atol=1e-5)
    assert direct("grobxian", "grobian") > 2 * direct("lantern", "grobian")


def test_toxic_labels_of_the_held_out_fold_and_long_texts_teach_nothing(spark):
    def fold(i):
        return zlib.crc32(str(i).encode()) % 5

    # "grobian" and "dumbhead" are insults made up for the test; the second is only labelled in the held-out fold.
    rows = [(i, f"kato miru {'dumbhead' if fold(i) == 0 else 'grobian'}" if i % 2 else f"kato miru sela {i}") for i in range(200)]
    docs = spark.createDataFrame([*rows, (None, "grobian")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.train_on(docs, labels)
    seen, unseen = model.scores(["kato miru grobian", "kato miru dumbhead"])
    assert unseen < 0.5 <= seen
    assert toxicity.score_texts(docs.limit(0), model).count() == 0
    assert toxicity.score_texts(docs, model).count() == 201
    assert toxicity.without_toxic_texts(docs.limit(0), labels).count() == 0
    long = docs.withColumn("text", F.concat("text", F.lit(" " * toxicity.TRAINING_CHARS)))
    assert toxicity.train_on(long, labels) is None


def test_folded_weights_equal_the_kernel():
    """Scoring by one weight per subsequence is the sum over landmarks of kernel times weight."""
    marks, tried = ["grobian", "word", "loser"], ["grobians", "swords", "abc", "losing"]
    per_mark = np.array([0.5, -1.0, 2.0])
    table = np.zeros(toxicity.LETTERS**toxicity.SUBSEQUENCE)
    for part, same in toxicity._by_length(marks):
        ids, weights = toxicity._features(same)
        np.add.at(table, ids, weights * per_mark[part][:, None])
    model = toxicity.ToxicityModel(table.astype(np.float32), 0.0, 1.0)
    assert np.allclose(model.word_margins(tried), toxicity.kernel(tried, marks) @ per_mark, atol=1e-5)


def test_flow_moves_the_fewest_bytes():
    rng = np.random.default_rng(6)
    for _ in range(20):
        sizes = rng.integers(0, 50, 6)
        wanted = resharding._equal_shares(int(sizes.sum()), 6)
        flow = resharding.fewest_moved_bytes(sizes, wanted)
        assert (flow.sum(1) == sizes).all() and (flow.sum(0) == wanted).all() and (flow >= 0).all()
        assert flow.sum() - np.trace(flow) == np.maximum(sizes - wanted, 0).sum()
    # With costs per pair, compare with every way to send three units.
    cost = rng.integers(1, 9, (3, 3)).astype(float)
    best = min(sum(cost[i, j] for i, j in enumerate(p)) for p in product(range(3), repeat=3) if len(set(p)) == 3)
    assert (resharding.fewest_moved_bytes(np.ones(3, int), np.ones(3, int), cost) * cost).sum() == best


def test_shards_are_even_gapless_and_only_changed_ones_rewritten(spark):
    rng = random.Random(7)
    rows = [(i, "é" * rng.randint(0, 60), i % 3 if i % 2 else 0, "x") for i in range(600)] + [(600, None, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int, size string")
    first, second = (new_run_folder(spark, "reshard_test") for _ in range(2))
    placed = resharding.reshard(docs, F.col("place"), first, shards=4).toPandas()
    assert sorted(placed["doc_id"]) == list(range(601))
    assert placed.set_index("doc_id")["size"].to_dict() == {i: len((t or "").encode()) + 16 for i, t, _, _ in rows}
    totals = placed.groupby("shard")["size"].sum()
    assert len(totals) == 4 and totals.max() - totals.min() <= 32
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    # Shards 0 and 1 trade bytes; 2 and 3 keep theirs and their files.
    now = spark.read.parquet(first)
    share = totals.to_numpy().copy()
    share[0] -= 2000
    share[1] += 2000
    again = resharding.reshard(now, F.col("shard"), second, shards=4, capacities=share, current=first).toPandas()
    assert sorted(again["doc_id"]) == list(range(601))
    assert {r["shard"] for r in spark.read.parquet(second).select("shard").distinct().collect()} == {0, 1}
    empty = resharding.reshard(docs.limit(0), F.col("place"), new_run_folder(spark, "reshard_test"), shards=4)
    assert empty.count() == 0


def test_neighbours_reach_the_recall_asked_for(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 16))
    vectors[700:1000] = vectors[700]  # one vector three hundred times
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    # Made up for the test: vectors that can't take part.
    rows += [(2000, None, 1), (2050, [0.0] * 16, 1), (2100, [float("nan")] * 16, 1), (2150, [None] * 16, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    asked = table.where("vec_id % 50 = 0")
    got = neighbours.nearest_neighbours(table, asked, block_rows=400).toPandas()
    exact = np.float32(vectors).astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        scores = exact @ exact[query]
        scores[query] = -2
        want = pd.Series(np.lexsort((np.arange(1500), -scores.round(12)))[:5])
        mine = got[got["query_id"] == query].sort_values("rank")
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(mine["score"], scores[mine["vec_id"]], atol=1e-12)
        hits += want.isin(mine["vec_id"]).sum()
    assert hits >= 0.9 * 150 and set(got["query_id"]) == set(range(0, 1500, 50))
    assert neighbours.nearest_neighbours(table.limit(0), asked).count() == 0


def test_toxic_stems_are_told_from_chance_words():
    rng = random.Random(4)

    def filler():
        return {"".join(rng.choices("aeinrst", k=7)) for _ in range(60)}

    # "grumf" is an insult made up for the test; every text gives it another ending.
    bad = [filler() | {"grumf" + "".join(rng.choices("aeiou", k=3))} for _ in range(40)]
    good = [filler() for _ in range(200)]
    stems = toxicity._toxic_stems(bad, good)
    assert "grumf" in stems and all(s.startswith("grum") for s in stems)
