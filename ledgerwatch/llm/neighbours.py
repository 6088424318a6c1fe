"""Approximate nearest neighbours with forests of sorted hash strings.

Each tree hashes a vector to a string of bits, one random hyperplane a bit,
and keeps the strings in a sorted array. A query descends every tree to the
longest prefix it shares with any entry; entries with a common prefix lie side
by side. It then ascends all trees together, one bit at a time, taking in
everything under the shorter prefix, until it has met enough candidates.
Those are ranked by exact cosine.

The vectors are dealt into blocks of bounded size, each with a forest of its
own. Every query visits every block, and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import written
from ledgerwatch.sources.tables import read_table

NEIGHBOURS = 5
TREES = 24
BITS = 32
# Share of a block that a query looks at. Measured recall on unclustered 64-dimensional vectors
# is about 0.97 at this share; clustered vectors need far less.
CANDIDATE_SHARE = 0.6
BLOCK_ROWS = 16_384
QUERY_ROWS = 2_048
QUERY_STEP = 50


class PrefixForest:
    """Sorted hash strings of one block of vectors (rows of unit length)."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 11) -> None:
        self.bits = bits
        self.planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1], bits))
        hashes = self.strings(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, 1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """(trees, vectors) hash strings, the first plane in the highest bit."""
        places = np.uint64(1) << np.arange(self.bits - 1, -1, -1, dtype=np.uint64)
        return np.stack([((vectors @ p > 0) * places).sum(1, dtype=np.uint64) for p in self.planes])

    def candidates(self, strings: np.ndarray, enough: int) -> np.ndarray:
        """Rows met by one query, given its string in every tree."""
        met = np.zeros(self.order.shape[1], bool)
        for dropped in range(self.bits + 1):
            low = (strings >> np.uint64(dropped)) << np.uint64(dropped)
            high = low + (np.uint64(1) << np.uint64(dropped))
            for tree, (a, b) in enumerate(zip(low, high, strict=True)):
                first, last = np.searchsorted(self.sorted[tree], [a, b])
                met[self.order[tree, first:last]] = True
            if met.sum() >= enough:
                break
        return np.flatnonzero(met)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, keep: int, share: float, trees: int) -> pd.DataFrame:
    """Best ``keep`` candidates of one block for each query, as (query, vec, score)."""
    found: list[tuple[int, int, float]] = []
    if len(rows) and len(queries):
        vectors, wanted = _unit(rows["embedding"]), _unit(queries["embedding"])
        ids = rows["vec"].to_numpy()
        forest = PrefixForest(vectors, trees)
        strings = forest.strings(wanted)
        enough = max(4 * keep, int(share * len(rows)))
        for i, query in enumerate(queries["query"]):
            near = forest.candidates(strings[:, i], enough)
            scores = vectors[near] @ wanted[i]
            best = np.lexsort((ids[near], -scores))[:keep]
            found += zip([query] * len(best), ids[near[best]].tolist(), scores[best].tolist(), strict=True)
    return pd.DataFrame(found, columns=["query", "vec", "score"])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows of (vec_id, embedding) whose vector is present, finite and not zero."""
    finite = F.forall(
        "embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) != float("inf")), F.lit(False))
    )
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)
    )


def _each(count: int) -> Column:
    """One row per number below ``count``."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    neighbours: int = NEIGHBOURS,
    share: float = CANDIDATE_SHARE,
    trees: int = TREES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors found for each query, itself left out.

    Both inputs have vec_id and embedding (arrays of one length); the queries
    are rows of ``vectors``. Unusable vectors take no part. Ties go to the
    smaller vec_id. Equal vectors are searched once: of each group only the
    ``neighbours + 1`` smallest ids can appear in an answer.
    """
    keep = neighbours + 1
    usable = written(usable_vectors(vectors), "vectors")
    firsts = Window.partitionBy("embedding").orderBy("vec_id")
    # Spark limits the rows of each group before the shuffle, so copies in any number stay cheap.
    members = written(
        usable.withColumn("place", F.row_number().over(firsts)).where(F.col("place") <= keep), "vector_groups"
    )
    heads = members.where("place = 1").select(F.col("vec_id").alias("vec"), "embedding")
    asked = usable.join(queries.select("vec_id"), "vec_id", "left_semi").join(
        heads.withColumnRenamed("vec", "query"), "embedding"
    )
    asked = written(asked.select("vec_id", "query", "embedding"), "asked_vectors")

    blocks = max(1, -(-heads.count() // block_rows))
    unique = asked.select("query", "embedding").dropDuplicates(["query"])
    parts = max(1, -(-unique.count() // QUERY_ROWS))
    left = heads.select("vec", "embedding", F.pmod(F.xxhash64("vec"), F.lit(blocks)).cast("int").alias("block"))
    right = unique.select("query", "embedding", F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int").alias("part"))
    found = (
        left.withColumn("part", _each(parts))
        .groupBy("block", "part")
        .cogroup(right.withColumn("block", _each(blocks)).groupBy("block", "part"))
        .applyInPandas(
            lambda rows, wanted: search_block(rows, wanted, keep, share, trees), "query long, vec long, score double"
        )
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec")
    heads_found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= keep).drop("n")

    # From groups of equal vectors back to rows: every query and every member of the groups it met.
    groups = members.join(heads.withColumnRenamed("vec", "head"), "embedding").select("head", F.col("vec_id").alias("near"))
    rows = (
        asked.select(F.col("vec_id").alias("query_id"), "query")
        .join(heads_found, "query")
        .join(groups, F.col("vec") == F.col("head"))
        .where("near != query_id")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "near")
    return rows.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", F.col("near").alias("vec_id"), "score"
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Nearest neighbours of every fiftieth embedding among all others."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
