"""Resharding that moves the fewest bytes, planned as a minimum-cost flow.

Documents already lie in shards of uneven size. Bytes flow from old shards to
new ones; staying costs nothing, moving costs one per byte, and every new
shard takes its capacity. The flow says how many bytes go from where to where.
Blocks of documents, formed by a hash of the id, then carry it out, and the
files of the shards whose contents change are written anew.

Only the table of block sizes reaches the driver; it has at most BLOCKS rows,
however many documents there are.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import documents
from ledgerwatch.session import new_run_folder

SHARDS = 40
BLOCKS = 100_000
ROW_OVERHEAD = 16
FILE_BYTES = 256_000_000


def fewest_moved_bytes(sizes: np.ndarray, capacities: np.ndarray, cost: np.ndarray | None = None) -> np.ndarray:
    """Flow (old shard, new shard) of minimum cost that empties ``sizes`` into ``capacities``.

    Both must have the same total. ``cost`` per byte defaults to 0 from a
    shard to itself and 1 elsewhere. Sends as much as possible along the
    cheapest path that is left, which may take back earlier flow, until all
    is sent.
    """
    n, m = len(sizes), len(capacities)
    cost = 1.0 - np.eye(n, m) if cost is None else cost
    flow = np.zeros((n, m), np.int64)
    supply, demand = sizes.astype(np.int64).copy(), capacities.astype(np.int64).copy()
    if supply.sum() != demand.sum():
        raise ValueError("the new capacities must add up to the old sizes")
    while supply.sum():
        # Shortest distances from any shard with bytes left, forward at cost, backward along flow at -cost.
        left, right = np.where(supply > 0, 0.0, np.inf), np.full(m, np.inf)
        from_left, from_right = np.zeros(m, int), np.full(n, -1)
        while True:
            reach = left[:, None] + cost
            better = reach.min(0) < right - 1e-9
            from_left[better], right[better] = reach.argmin(0)[better], reach.min(0)[better]
            back = np.where(flow > 0, right[None] - cost, np.inf)
            returned = back.min(1) < left - 1e-9
            from_right[returned], left[returned] = back.argmin(1)[returned], back.min(1)[returned]
            if not returned.any():
                break
        target = int(np.where(demand > 0, right, np.inf).argmin())
        path, new = [], target
        while True:
            old = int(from_left[new])
            path.append((old, new, 1))
            if from_right[old] < 0:
                break
            new = int(from_right[old])
            path.append((old, new, -1))
        amount = min([supply[old], demand[target], *(flow[a, b] for a, b, way in path if way < 0)])
        for a, b, way in path:
            flow[a, b] += way * amount
        supply[old] -= amount
        demand[target] -= amount
    return flow


def place_blocks(blocks: pd.DataFrame, flow: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """New shard of each block (rows of old, bytes), following ``flow`` and then evening out.

    Large blocks go first, each to the shard that its old one still owes
    most. What whole blocks leave uneven is put right by moving, from the
    fullest shard to the emptiest, the block that best closes their gap.
    """
    old, size = blocks["old"].to_numpy(), blocks["bytes"].to_numpy(np.int64)
    shard = np.zeros(len(blocks), np.int64)
    for number in np.unique(old):
        owed = [(-int(f), int(j)) for j, f in enumerate(flow[number]) if f > 0] or [(0, int(flow[number].argmax()))]
        heapq.heapify(owed)
        own = np.flatnonzero(old == number)
        for block in own[np.argsort(-size[own], kind="stable")]:
            rest, j = owed[0]
            shard[block] = j
            heapq.heapreplace(owed, (rest + int(size[block]), j))
    excess = np.bincount(shard, size, len(capacities)).astype(np.int64) - capacities
    while True:
        full, empty = int(excess.argmax()), int(excess.argmin())
        gap = excess[full] - excess[empty]
        own = np.flatnonzero((shard == full) & (size < gap))
        if not len(own):
            return shard
        block = own[np.abs(2 * size[own] - gap).argmin()]
        shard[block] = empty
        excess[full] -= size[block]
        excess[empty] += size[block]


def _equal_shares(total: int, parts: int) -> np.ndarray:
    return np.array([total // parts + (i < total % parts) for i in range(parts)], np.int64)


def reshard(
    docs: DataFrame,
    old_shard: Column,
    folder: str,
    shards: int = SHARDS,
    capacities: np.ndarray | None = None,
    current: str | None = None,
    blocks: int = BLOCKS,
) -> DataFrame:
    """Move ``docs`` (doc_id, text, ...) from their old shards into ``shards`` new ones under ``folder``.

    ``old_shard`` gives each row's present shard, from 0 to below ``shards``;
    ``capacities`` are bytes per new shard, equal by default, and are scaled
    to the bytes there are. A row's size is its text's UTF-8 bytes, none for
    a null, plus ROW_OVERHEAD.

    Files lie in ``shard=N`` folders. With ``current``, a folder in that
    layout that holds the present shards, only shards whose contents change
    are written; the others are read from where they are. Returns doc_id,
    size, text_crc32, shard and slot (from 0, without gaps, in each shard) as
    read back from the files. Other columns of ``docs`` are kept in the files;
    those named like one of these are replaced. An empty table gives no rows.
    """
    spark = docs.sparkSession
    per_shard = max(1, blocks // shards)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.withColumns(
        {
            "size": (F.octet_length(text) + ROW_OVERHEAD).cast("long"),
            "text_crc32": F.crc32(text),
            "old": old_shard.cast("int"),
            "block": F.pmod(F.xxhash64("doc_id"), F.lit(per_shard)).cast("int"),
        }
    )
    # At most ``blocks`` rows.
    plan = rows.groupBy("old", "block").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).toPandas()
    plan = plan.sort_values(["old", "block"], ignore_index=True)
    total = int(plan["bytes"].sum())
    wanted = _equal_shares(total, shards)
    if capacities is not None:
        edges = np.round(np.cumsum(capacities) / np.sum(capacities) * total).astype(np.int64)
        wanted = np.diff(edges, prepend=0)
    sizes = np.bincount(plan["old"], plan["bytes"], shards).astype(np.int64)
    plan["shard"] = place_blocks(plan, fewest_moved_bytes(sizes, wanted), wanted)

    # Blocks of a shard follow each other in its files; each file starts at a known slot.
    plan = plan.sort_values(["shard", "old", "block"], ignore_index=True)
    before = plan.groupby("shard")["bytes"].cumsum() - plan["bytes"]
    plan["file"] = plan.groupby(["shard", before // FILE_BYTES]).ngroup()
    starts = plan.groupby("file").agg(shard=("shard", "first"), n=("n", "sum"))
    starts["slot"] = starts.groupby("shard")["n"].cumsum() - starts["n"]
    plan["file_slot"] = plan["file"].map(starts["slot"])
    moved = plan[plan["old"] != plan["shard"]]
    changed = set(moved["old"]) | set(moved["shard"]) if current else set(range(shards))
    plan["written"] = plan["shard"].isin(changed)

    table = spark.createDataFrame(
        [tuple(map(int, r)) for r in plan[["old", "block", "shard", "file", "file_slot", "written"]].to_numpy()],
        "old int, block int, shard int, file int, file_slot long, written int",
    )
    placed = rows.drop("shard", "slot", "file", "file_slot", "written").join(F.broadcast(table), ["old", "block"])
    order = Window.partitionBy("file").orderBy("doc_id")
    numbered = (
        placed.where("written = 1")
        .repartitionById(max(1, len(starts)), F.col("file"))
        .withColumn("slot", F.col("file_slot") + F.row_number().over(order) - 1)
    )
    numbered.drop("old", "block", "file", "file_slot", "written").write.partitionBy("shard").parquet(folder)
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    schema = "doc_id long, size long, text_crc32 long, slot long, shard int"
    result = spark.read.schema(schema).parquet(folder).select(columns)
    if current:
        kept = spark.read.schema(schema).parquet(current).select(columns)
        result = result.union(kept.where(~F.col("shard").isin([int(s) for s in changed])))
    return result


def reshard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Move all documents from shards by source, which are uneven, into shards of equal bytes."""
    by_source = F.pmod(F.xxhash64("source"), F.lit(SHARDS))
    placed = reshard(documents(spark, root), by_source, new_run_folder(spark, "shards"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
