"""Near-duplicate grouping by SimHash fingerprints and pigeonring filtering.

A document's fingerprint has 64 bits; documents link when their fingerprints
differ in few bits. Comparing all fingerprints is avoided by cutting the bits
into segments laid out on a ring. If two fingerprints differ in at most ``t``
bits over ``m`` segments, some chain of consecutive segments keeps its
cumulative difference within the proportional budget ``l * t / m`` at every
length ``l``. While that budget is below one bit the segments must be equal,
so those leading segments serve as the join key, and the rest of the chain
prunes the joined pairs before the full bit count.

Equal fingerprints are collapsed first, so copies cost one row however many
there are. A join key shared by very many different fingerprints would give
quadratic pairs; its members are linked another exact way, through the values
one bit flip away from both (see ``_links_by_shared_key``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators.components import connected_components
from ledgerwatch.llm.tables import documents, written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 5
HASH_SEED = 42
# Join keys with more different fingerprints than this are not compared pair by pair.
PAIRED_BUCKET = 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of one text; null, empty and blank texts give 0.

    A-Z are lower-cased, words are runs without ASCII white space, and every
    occurrence of a shingle votes; a text with fewer words is one shingle. A
    bit is set when more than half of the shingle hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = [b" ".join(w) for w in zip(*(words[k:] for k in range(shingle_words)), strict=False)]
    total = np.zeros(64, np.int64)
    for start in range(0, len(shingles), 65_536):
        part = shingles[start : start + 65_536]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in part), np.uint64, len(part))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(0, dtype=np.int64)
    return int(np.packbits(total * 2 > len(shingles), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every document, fp as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "fp": [fingerprint(t, shingle_words) for t in batch["text"]]}
            )

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, fp long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def ring_segments(count: int) -> list[int]:
    """Bit masks of ``count`` nearly equal segments of the 64 bits, in ring order."""
    edges = [round(64 * i / count) for i in range(count + 1)]
    return [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:], strict=False)]


def equal_prefix(segments: int, max_bits: int) -> int:
    """How many segments at the head of a chain must be equal: those whose budget is below one bit."""
    return max(length for length in range(segments) if length * max_bits < segments)


def _within_budget(differing: Column, start: int, masks: list[int], max_bits: int) -> Column:
    """The chain from ``start`` keeps every cumulative difference within its budget."""
    count, covered, ok = len(masks), 0, F.lit(True)
    for length in range(1, count + 1):
        covered |= masks[(start + length - 1) % count]
        bits = F.bit_count(differing.bitwiseAND(F.lit(_signed(covered))))
        ok = ok & (bits <= length * max_bits // count)
    return ok


def _links_by_shared_key(members: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints at most ``max_bits`` (1 or 2) apart, in rows linear in their number.

    Two values are at most two bits apart exactly when some value is at most
    one bit from both, and at most one bit apart exactly when they agree once
    some bit is cleared. Each member therefore takes one key per such value,
    and all members of a key link to its smallest one.
    """
    bits = [_signed(1 << b) for b in range(64)]
    if max_bits == 2:
        keys = [F.struct(F.lit(-1).alias("bit"), F.col("fp").bitwiseXOR(F.lit(flip)).alias("rest")) for flip in [0, *bits]]
    else:
        keys = [
            F.struct(F.lit(b).alias("bit"), F.col("fp").bitwiseAND(F.lit(~flip)).alias("rest"))
            for b, flip in enumerate(bits)
        ]
    spread = members.select("rep", F.explode(F.array(*keys)).alias("key")).select("rep", "key.*")
    lowest = spread.groupBy("bit", "rest").agg(F.min("rep").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return spread.join(lowest, ["bit", "rest"]).where("rep != b").select(F.col("rep").alias("a"), "b")


def similar_fingerprints(
    distinct: DataFrame,
    max_bits: int = MAX_BITS,
    segments: int = SEGMENTS,
    paired_bucket: int = PAIRED_BUCKET,
) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``distinct`` holds each fingerprint once as (fp, rep). Join keys shared by up
    to ``paired_bucket`` fingerprints are compared pair by pair; larger ones
    go through keys that only linked fingerprints share, which is exact too.
    """
    if max_bits not in (1, 2) or segments <= max_bits:
        raise ValueError("max_bits must be 1 or 2, and segments must exceed it")
    masks, head = ring_segments(segments), equal_prefix(segments, max_bits)
    keys = []
    for start in range(segments):
        mask = 0
        for step in range(head):
            mask |= masks[(start + step) % segments]
        keys.append(F.struct(F.lit(start).alias("start"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("bits")))
    keyed = distinct.select("fp", "rep", F.explode(F.array(*keys)).alias("key")).select("fp", "rep", "key.*")
    sizes = keyed.groupBy("start", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = written(keyed.join(sizes, ["start", "bits"]), "shared_segments")

    small = shared.where(F.col("n") <= paired_bucket).drop("n")
    left = small.select("start", "bits", F.col("fp").alias("fp_a"), F.col("rep").alias("a"))
    right = small.select("start", "bits", F.col("fp").alias("fp_b"), F.col("rep").alias("b"))
    differing = F.col("fp_a").bitwiseXOR(F.col("fp_b"))
    chain = F.lit(False)
    for start in range(segments):
        chain = chain | ((F.col("start") == start) & _within_budget(differing, start, masks, max_bits))
    pairs = left.join(right, ["start", "bits"]).where(F.col("a") < F.col("b")).where(chain)
    links = pairs.where(F.bit_count(differing) <= max_bits).select("a", "b")
    crowded = shared.where(F.col("n") > paired_bucket).select("fp", "rep").distinct()
    return links.union(_links_by_shared_key(crowded, max_bits)).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    segments: int = SEGMENTS,
    paired_bucket: int = PAIRED_BUCKET,
) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, the document itself included. Null, empty
    and blank texts share fingerprint 0 and are grouped like any others; an
    empty table gives an empty result; other columns are ignored.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fp").agg(F.min("doc_id").alias("rep")), "distinct_fingerprints")
    links = similar_fingerprints(distinct, max_bits, segments, paired_bucket)
    components = connected_components(links)
    labelled = distinct.join(components, distinct["rep"] == components["vertex"], "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id")
    )
    return marked.join(labelled, "fp").select("doc_id", "fp", "component_id")


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its near-duplicate group."""
    groups = near_duplicate_groups(documents(spark, root))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
