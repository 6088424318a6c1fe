"""Connected components of an edge list, entirely as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources.tables import written


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link every neighbour of ``a`` to the smallest vertex among ``a`` and its neighbours.

    ``links`` holds (a, b). The large star sees all neighbours and moves the
    larger ones; the small star sees the smaller ones and moves those and
    ``a`` itself. The minimum is aggregated before the shuffle and joined
    back, so a vertex with very many neighbours is never gathered in one task.
    """
    lowest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = links.join(lowest, "a")
    moved = joined.where(F.col("b") != F.col("low")) if only_smaller else joined.where(F.col("b") > F.col("a"))
    out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if only_smaller:
        out = out.union(lowest.select("a", F.col("low").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of ``edges`` (columns a and b of one type).

    The component is the smallest vertex that can be reached. Alternates the
    large-star and small-star steps until the edges no longer change, which
    takes a logarithmic number of steps in practice; each step's edges are
    written to the shared folder, so a lost executor never replays the
    history. Self-links and repeated edges are harmless; no edges give an
    empty table.
    """
    current = written(edges.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "component_edges")
    mark = None
    while True:
        large = _star(_both_ways(current), only_smaller=False)
        small = _star(
            large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), only_smaller=True
        )
        current = written(small, "component_edges")
        # Edges end as one star per component; count and an order-free digest tell when they settle.
        seen = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if seen == mark:
            break
        mark = seen
    roots = current.select("b").distinct()
    return current.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
        roots.select(F.col("b").alias("vertex"), F.col("b").alias("component"))
    )
