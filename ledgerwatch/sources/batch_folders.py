"""Tables stored batch by batch, and merging their many small folders into few files.

A batch lies in ``batch_id=N`` under the table's folder, written once, in
ascending order of ids. A merge copies neighbouring batches into one folder
under ``_merged``, named for the first and last of them. Readers take merged
folders where there are any and single batches for the rest, and only folders
whose write was committed. The marker of that commit is thus the one step that
puts a merged folder in the place of its batches: readers see each row once at
any time. A merge that broke off leaves a folder that nobody reads.

Merging never deletes. Old batches can be removed once no running reader needs
them, as far as ``parts`` no longer names them.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.sources import sinks

FILE_BYTES = 256 * 1024 * 1024


class Part(NamedTuple):
    """A folder holding the batches from ``first`` to ``last``."""

    first: int
    last: int
    path: str
    merged: bool


def _named(spark: SparkSession, folder: str, pattern: str) -> list[tuple[list[int], str]]:
    """The numbers in the names of the folders under ``folder`` that match ``pattern``, and their paths."""
    found = [(re.search(rf"/{pattern}$", path), path) for path in sinks.children(spark, folder)]
    return [([int(n) for n in match.groups()], path) for match, path in found if match]


def _listed(spark: SparkSession, folder: str) -> tuple[list[Part], float]:
    """All readable parts in order, and the id of the first batch that isn't committed yet."""
    found: list[Part] = []
    merged = [Part(*ends, path, True) for ends, path in _named(spark, f"{folder}/_merged", r"(\d+)-(\d+)-\w+")]
    # Of overlapping folders, left by merges that ran side by side, the first and longest count.
    for part in sorted(merged, key=lambda p: (p.first, -p.last, p.path)):
        if (not found or part.first > found[-1].last) and sinks.committed(spark, part.path):
            found.append(part)
    covered = {n for part in found for n in range(part.first, part.last + 1)}
    single = [Part(n, n, path, False) for (n,), path in _named(spark, folder, r"batch_id=(\d+)") if n not in covered]
    done = set(sinks.all_committed(spark, [part.path for part in single]))
    ready = [part for part in single if part.path in done]
    pending = min((part.first for part in set(single) - set(ready)), default=math.inf)
    return sorted(found + ready), pending


def parts(spark: SparkSession, folder: str) -> list[Part]:
    """The committed folders that together hold every stored row of a table once."""
    return _listed(spark, folder.rstrip("/"))[0]


def _read(spark: SparkSession, folder: str, found: list[Part]) -> DataFrame:
    merged, single = ([p.path for p in found if p.merged is kind] for kind in (True, False))
    frames = [spark.read.parquet(*merged)] if merged else []
    if single:
        frames.append(spark.read.option("basePath", folder).parquet(*single))
    rows = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    return rows.withColumn("batch_id", F.col("batch_id").cast("long"))


def read(spark: SparkSession, folder: str) -> DataFrame | None:
    """Every stored row with its ``batch_id``; None before the first batch."""
    folder = folder.rstrip("/")
    found = parts(spark, folder)
    return _read(spark, folder, found) if found else None


def newest(spark: SparkSession, folder: str) -> DataFrame | None:
    """The rows of the newest batch alone; None before the first batch."""
    for _, path in sorted(_named(spark, folder, r"batch_id=(\d+)"), reverse=True):
        if sinks.committed(spark, path):
            return spark.read.parquet(path)
    return None


def merge(
    spark: SparkSession,
    folder: str,
    fold: Callable[[DataFrame], DataFrame] | None = None,
    file_bytes: int = FILE_BYTES,
    before_write: Callable[[], None] | None = None,
) -> bool:
    """Merge the newest batches of a table; returns whether there was anything to merge.

    An earlier merged folder is taken in too unless it is larger than all that
    follows it, so a row is copied only about as often as the table doubles,
    and few folders remain. ``fold`` may shorten the merged rows, for tables
    whose later batches replace rows of earlier ones; it keeps ``batch_id``.
    ``before_write`` is called when the batches to merge are chosen.
    """
    folder = folder.rstrip("/")
    found, pending = _listed(spark, folder)
    taken: list[Part] = []
    size = 0
    ended = [part for part in found if part.last < pending]
    for part, more in reversed(list(zip(ended, sinks.sizes(spark, [p.path for p in ended]), strict=True))):
        if part.merged and more > size:
            break
        taken.insert(0, part)
        size += more
    if len(taken) < 2:
        return False
    if before_write is not None:
        before_write()
    rows = _read(spark, folder, taken)
    target = f"{folder}/_merged/{taken[0].first}-{taken[-1].last}-{uuid.uuid4().hex}"
    # A shuffle, so that all cores share in opening the many small files.
    (fold(rows) if fold else rows).repartition(max(1, math.ceil(size / file_bytes))).write.parquet(target)
    return True
