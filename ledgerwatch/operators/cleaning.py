"""Cleaning steps between raw events and the model.

The model reads the 30 features in a fixed order. Before scoring a table
(rather than decoded topic records, whose schema is fixed) the features
must exist, be numbers, and be present and finite in the rows kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch import schemas
from ledgerwatch.functions import json_codec as J


class MissingFeatures(ValueError):
    """A table lacks some model feature columns."""

    def __init__(self, missing: list[str]):
        super().__init__(f"missing feature columns: {', '.join(missing)}")
        self.missing = missing


def require_features(df: DataFrame) -> DataFrame:
    """Raise, naming them, when model feature columns are absent (checked when the plan is built)."""
    missing = [name for name in schemas.FEATURES if name not in df.columns]
    if missing:
        raise MissingFeatures(missing)
    return df


def coerce_numeric(df: DataFrame) -> DataFrame:
    """Feature columns as doubles; text that is not a number becomes null."""
    casts = {}
    for name in schemas.FEATURES:
        dtype = df.schema[name].dataType
        if not isinstance(dtype, T.DoubleType):
            casts[name] = F.col(name).try_cast("double") if isinstance(dtype, T.StringType) else F.col(name).cast(
                "double"
            )
    return df.withColumns(casts) if casts else df


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows whose 30 features are present and finite; other fields may be null.

    Infinite values are dropped too: one such event would otherwise break
    standardization for the whole batch.
    """
    return df.where(J.complete_features())


def model_ready(df: DataFrame) -> DataFrame:
    """The three steps in order: require, coerce, drop incomplete."""
    return drop_incomplete(coerce_numeric(require_features(df)))


def project_existing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep whichever of ``columns`` exist, in the listed order."""
    return df.select(*[c for c in columns if c in df.columns])
