"""Vectors as whole numbers, so that clustering gives the same result on any cluster of machines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
# Up to this size of a component, squared distances of 64 components fit into 64 bits.
LARGEST = 1 << 17


def integer_vectors(vectors: DataFrame, scale: int = SCALE, length: int | None = None) -> DataFrame:
    """The rows whose vector can be used, with ``embedding`` as floor(scale * x) of each component x.

    Left out are vectors that are null or empty, hold a null, non-finite or
    huge component (2**17 or more), or lack ``length`` components if given.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    right_length = F.size("embedding") == length if length else F.size("embedding") > 0
    kept = vectors.where(F.col("embedding").isNotNull() & right_length & usable)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return kept.withColumn("embedding", whole)


def matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long arrays as a numpy matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sums_by(totals: DataFrame, keys: list[str], length: int) -> DataFrame:
    """Add up columns ``n`` and ``total`` (an array of ``length`` numbers) per ``keys``, exactly."""
    places = [F.sum(F.get("total", F.lit(i)).cast("decimal(38,0)")) for i in range(length)]
    return totals.groupBy(*keys).agg(F.sum("n").alias("n"), F.array(*places).alias("total"))
