"""Display formats for the monitoring page.

``format_number`` rounds the exact binary value half-to-even, which matches
Python's f-string formatting on values such as 0.125 and 2.675.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """``$1,234.50``; negatives as ``$-5.50``."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))


def probability(c: Column | str) -> Column:
    """A probability as a percentage with two decimals, e.g. ``12.34%``."""
    return F.concat(F.format_number(_col(c) * F.lit(100.0), 2), F.lit("%"))


def count(c: Column | str) -> Column:
    """An integer count with thousands separators."""
    return F.format_number(_col(c).cast("double"), 0)


def rate(c: Column | str, decimals: int = 2) -> Column:
    """A percentage value with ``decimals`` places and a percent sign."""
    return F.concat(F.format_number(_col(c), decimals), F.lit("%"))
