"""Order-dependent steps that must not funnel rows through one task.

Two building blocks:

``with_file_row_index``
    Numbers rows 0..n-1 in file order (files in path order, then position
    in the file) from Parquet's ``_metadata``; the only shuffle is a count
    per file, and the per-file start offsets (one row per file) are joined
    back.

``running_totals``
    For every row, sums and maxima of some columns over all rows ordered
    before it (optionally including itself), within low-cardinality groups.
    The sort key is cut into value ranges at approximate quantiles (or at
    equal widths for a key known to be uniform); totals per range are
    accumulated over a table of one row per range and group and joined
    back, and rows are accumulated within their own range by a
    window. Every window partition therefore holds about ``rows_per_range``
    rows, whatever the data size. Callers aggregate to (nearly) distinct
    sort keys first, so a hot key value cannot fill one range. The input is
    written once to the shared folder before the passes over it, so the
    upstream scan and shuffle run once and the lineage is cut.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions import timecols as TC
from ledgerwatch.session import new_run_folder

ROWS_PER_RANGE = 1_000_000


def with_file_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Add ``name``: the row's position in file order, from 0.

    ``df`` must come straight from a Parquet read, so that the hidden
    ``_metadata`` column (file path and row index within the file) exists.
    """
    base = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
    )
    per_file = base.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per input file, so this window is as long as the file list.
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_file.select(
        "_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")
    )
    out = base.join(starts, "_file").withColumn(name, F.col("_start") + F.col("_pos"))
    return out.drop("_file", "_pos", "_start")


def running_totals(
    df: DataFrame,
    order_by: list[str],
    sums: list[str] = (),
    maxes: list[str] = (),
    partition_by: list[str] = (),
    inclusive: bool = False,
    rows_per_range: int = ROWS_PER_RANGE,
    suffix: str = "_before",
    with_totals: bool = False,
    uniform_key: bool = False,
    materialize: bool = True,
) -> DataFrame:
    """Accumulate ``sums`` and ``maxes`` over rows ordered by ``order_by``.

    Adds ``<col><suffix>`` for each column: the sum (0 when no earlier row)
    or the maximum (null when none) over earlier rows of the same
    ``partition_by`` group, in ``order_by`` order; ``inclusive`` also counts
    the row itself. ``order_by[0]`` must be numeric or a timestamp, and
    ``partition_by`` must have few distinct values (for example a class
    label), since each group has its own ranges. ``with_totals``
    also adds ``<col>_total``, the group's total of each summed column.
    ``uniform_key`` says ``order_by[0]`` is spread evenly over [0, 1), so
    equal-width ranges are balanced and no quantile pass is needed.
    ``materialize`` writes the input to the shared folder first.
    """
    partition_by = list(partition_by)
    key = order_by[0]
    keyed = df.withColumn("_key", _numeric(df, key))
    if materialize:
        keyed = _written(keyed)
    n_ranges = _range_count(keyed, rows_per_range)
    if n_ranges <= 1:
        keyed = keyed.withColumn("_range", F.lit(0.0))
    elif uniform_key:
        top = float(n_ranges - 1)
        keyed = keyed.withColumn("_range", F.least(F.floor(F.col("_key") * n_ranges), F.lit(top)).cast("double"))
    else:
        keyed = _assign_ranges(keyed, n_ranges)

    range_totals = keyed.groupBy(*partition_by, "_range").agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sums],
        *[F.max(c).alias(f"_tot_{c}") for c in maxes],
    )
    earlier_ranges = Window.partitionBy(*partition_by).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = range_totals.select(
        *partition_by,
        "_range",
        *[F.sum(f"_tot_{c}").over(earlier_ranges).alias(f"_off_{c}") for c in sums],
        *[F.max(f"_tot_{c}").over(earlier_ranges).alias(f"_off_{c}") for c in maxes],
        *[
            F.sum(f"_tot_{c}").over(Window.partitionBy(*partition_by)).alias(f"{c}_total")
            for c in (sums if with_totals else [])
        ],
    )
    joined = keyed.join(offsets, [*partition_by, "_range"], "left")

    end = 0 if inclusive else -1
    within = Window.partitionBy(*partition_by, "_range").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, end
    )
    cols = {}
    for c in sums:
        cols[f"{c}{suffix}"] = F.coalesce(F.sum(c).over(within), F.lit(0)) + F.coalesce(
            F.col(f"_off_{c}"), F.lit(0)
        )
    for c in maxes:
        cols[f"{c}{suffix}"] = F.greatest(F.max(c).over(within), F.col(f"_off_{c}"))
    out = joined.withColumns(cols)
    return out.drop("_key", "_range", *[f"_off_{c}" for c in [*sums, *maxes]])


def _written(df: DataFrame) -> DataFrame:
    """``df`` written once to a fresh folder under the shared root, read back."""
    folder = new_run_folder(df.sparkSession, "ordered")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _numeric(df: DataFrame, name: str):
    dtype = df.schema[name].dataType.typeName()
    col = F.col(name)
    if dtype == "timestamp_ntz":
        return TC.ntz_micros(col).cast("double")
    if dtype == "timestamp":
        return TC.instant_micros(col).cast("double")
    return col.cast("double")


def _range_count(df: DataFrame, rows_per_range: int) -> int:
    return max(1, math.ceil(df.count() / max(1, rows_per_range)))


def _assign_ranges(df: DataFrame, n_ranges: int) -> DataFrame:
    """Cut ``_key`` into about ``n_ranges`` ranges at approximate quantiles."""
    probs = [i / n_ranges for i in range(1, n_ranges)]
    bounds = df.select(
        F.percentile_approx("_key", probs, max(10_000, 10 * n_ranges)).alias("b")
    ).first()["b"]
    splits = [-math.inf] + sorted({b for b in (bounds or []) if b is not None and math.isfinite(b)}) + [math.inf]
    if len(splits) < 3:
        return df.withColumn("_range", F.lit(0.0))
    bucketizer = Bucketizer(splits=splits, inputCol="_key", outputCol="_range", handleInvalid="keep")
    return bucketizer.transform(df)
