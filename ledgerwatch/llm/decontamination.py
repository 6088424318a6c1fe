"""Benchmark decontamination with spaced seeds, using Spark's own functions.

A spaced seed hashes some words of a short window and ignores the others, so
a passage whose words were partly replaced still meets its benchmark item on
the windows where only ignored positions changed. Seeds of the training
texts and of the benchmark items are joined; around every hit both texts are
aligned word by word, and the longest stretch in which at least four of five
words agree is the overlap. Items shorter than a window are found by a hash of
all their words.

Words are runs of letters and digits; in scripts written without spaces each
character is one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import documents, let, written
from ledgerwatch.sources.tables import read_table

# 1: the word is hashed; 0: it may differ.
MASKS = ("110110101", "101101011")
MIN_OVERLAP_WORDS = 10
# A mismatch costs as much as this many matches earn: stretches hold at least 80% equal words.
MISMATCH_COST = 4
# Shorter items are too common as phrases to tell a copied benchmark.
MIN_ITEM_WORDS = 5
# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters; ranges are matched faster than names of scripts.
UNSPACED = r"([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff])"


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), UNSPACED, " $1 "), r"[^\p{L}\p{N}]+"), "")


def _keyed(texts: DataFrame, name: str) -> DataFrame:
    """(name, text, key): ids may be null or repeated, so a row is known by a hash of its id and text."""
    return texts.select(name, "text", F.xxhash64(name, "text").alias("key"))


def _seeds(hashes: Column, masks: tuple[str, ...]) -> Column:
    """Seeds of all windows, one mask after the other; none for texts shorter than a window."""
    last = F.size(hashes) - len(masks[0])

    def seeds(mask: str) -> Column:
        used = [k for k, bit in enumerate(mask) if bit == "1"]
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in used]))

    return F.when(last >= 0, F.concat(*map(seeds, masks)))


def _seed_rows(texts: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """One row (key, at, seed) per window and mask."""
    hashed = texts.select("key", F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    windows = F.size("hashes") - len(masks[0]) + 1
    seeds = hashed.select("key", windows.alias("windows"), F.posexplode(_seeds(F.col("hashes"), masks)).alias("number", "seed"))
    return seeds.select("key", (F.col("number") % F.col("windows")).alias("at"), "seed")


def _longest_stretch(words: Column, item: Column, shift: Column) -> Column:
    """The longest stretch of ``item`` that agrees with ``words`` moved by ``shift``, as (length, equal, start).

    It starts and ends on equal words, and its matches make up for its
    mismatches. With ``n`` equal words before one at ``at``, a stretch does so
    when the balance (1 + cost) * n - cost * at of its first word exceeds that
    of its last one by at most 1. In order of balance, each last word thus
    needs only the earliest first word so far.
    """

    def same(k: Column) -> Column:
        at = k + shift
        return (at >= 0) & (at < F.size(words)) & (F.get(words, F.greatest(at, F.lit(0))) == F.get(item, k))

    def edges(at: Column, n: Column) -> Column:
        """An equal word as the first and as the last one of a stretch."""
        balance = (1 + MISMATCH_COST) * n - MISMATCH_COST * at
        return F.array(*[
            F.struct((balance + int(last)).alias("balance"), F.lit(last).alias("last"), at.alias("at"), n.alias("n"))
            for last in (False, True)
        ])

    def step(state: Column, edge: Column) -> Column:
        first = F.least(state["first"], F.struct(edge["at"].alias("at"), edge["n"].alias("n")))
        stretch = F.struct(
            (edge["at"] - state["first"]["at"] + 1).alias("length"),
            (edge["n"] - state["first"]["n"] + 1).alias("equal"),
            state["first"]["at"].alias("start"),
        )
        return F.struct(
            F.when(edge["last"], state["first"]).otherwise(first).alias("first"),
            F.when(edge["last"], F.greatest(state["best"], stretch)).otherwise(state["best"]).alias("best"),
        )

    equal = F.filter(F.sequence(F.lit(0), F.size(item) - 1), same)
    none_yet = F.struct(F.size(item).alias("at"), F.lit(0).alias("n"))
    nothing = F.struct(*[F.lit(0).alias(n) for n in ("length", "equal", "start")])
    return F.aggregate(
        F.sort_array(F.flatten(F.transform(equal, edges))),
        F.struct(none_yet.alias("first"), nothing.alias("best")),
        step,
        lambda s: s["best"],
    )


def _seed_hits(docs: DataFrame, items: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """(key, item_key, shift) where a seed of a document meets one of an item."""
    seeds = _seed_rows(items, masks).select("seed", F.col("key").alias("item_key"), F.col("at").alias("item_at"))
    return _seed_rows(docs, masks).join(written(seeds, "benchmark_seeds"), "seed").select(
        "key", "item_key", (F.col("at") - F.col("item_at")).alias("shift")
    )


def _best_alignment(words: Column, item: Column, shifts: Column) -> Column:
    """(best, shift) of the longest stretch over all shifts; once a whole item agrees, no other shift is tried."""

    def step(top: Column, shift: Column) -> Column:
        tried = F.struct(_longest_stretch(words, item, shift).alias("best"), shift.alias("shift"))
        return F.when(top["best"]["equal"] == F.size(item), top).otherwise(F.greatest(top, tried))

    nothing = F.struct(*[F.lit(0).alias(n) for n in ("length", "equal", "start")])
    return F.aggregate(
        F.sort_array(shifts, asc=False), F.struct(nothing.alias("best"), F.lit(0).alias("shift")), step
    )


def _overlaps(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...], min_words: int) -> DataFrame:
    """As ``find_overlaps``, with the ``key`` of the row that shares the passage."""
    docs, items = _keyed(docs, "doc_id"), _keyed(benchmark, "item_id")
    hits = _seed_hits(docs, items, masks)
    sized = items.withColumn("n", F.size(_words(F.col("text"))))
    short = sized.where(F.col("n").between(MIN_ITEM_WORDS, len(masks[0]) - 1))
    for (length,) in short.select("n").distinct().collect():
        hits = hits.union(_seed_hits(docs, short.where(F.col("n") == length), ("1" * length,)))
    # Texts join once per document and item, however many windows hit.
    shifts = hits.groupBy("key", "item_key").agg(F.collect_set("shift").alias("shifts"))
    item_words = items.select("item_id", F.col("key").alias("item_key"), _words(F.col("text")).alias("item_words"))
    found = docs.join(shifts, "key").join(item_words.distinct(), "item_key").select(
        "key", "doc_id", "item_id", F.size("item_words").alias("item_length"),
        let(_words(F.col("text")), lambda words: let(
            F.col("item_words"), lambda item: _best_alignment(words, item, F.col("shifts"))
        )).alias("top"),
    )
    best = found.groupBy("key", "doc_id", "item_id").agg(F.max(F.struct("top", "item_length")).alias("top"))
    return best.select("key", "doc_id", "item_id", "top.top.*", "top.item_length").where(
        F.col("best.length") >= F.least(F.lit(min_words), F.col("item_length"))
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, min_words: int = MIN_OVERLAP_WORDS
) -> DataFrame:
    """One row per document and benchmark item that share a passage.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Returns doc_id, item_id, doc_word and item_word
    (where the passage starts, in words), n_words and n_equal. A passage
    counts from ``min_words`` words, or from the whole item if that is
    shorter; items under five words are left out. Null and empty texts share
    nothing. Rows with a null id are found too, and rows that share an id but
    not the text are told apart; equal rows count as one.
    """
    return _overlaps(docs, benchmark, masks, min_words).select(
        "doc_id",
        "item_id",
        (F.col("best.start") + F.col("shift")).alias("doc_word"),
        F.col("best.start").alias("item_word"),
        F.col("best.length").alias("n_words"),
        F.col("best.equal").alias("n_equal"),
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that share no passage with a benchmark item; ``key`` is their id, null or repeated or not."""
    found = _overlaps(docs.select(F.col(key).alias("doc_id"), "text"), benchmark, MASKS, MIN_OVERLAP_WORDS)
    leaked = found.select(F.col("key").alias("_leaked")).distinct()
    return docs.join(leaked, F.xxhash64(key, "text") == F.col("_leaked"), "left_anti").select(*docs.columns)


def documents_with_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every shared passage between the documents and the benchmark items."""
    return find_overlaps(documents(spark, root), read_table(spark, root, "benchmark"))
