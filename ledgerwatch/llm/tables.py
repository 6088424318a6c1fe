"""Readers and the write-once step that the text jobs share."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.sources.tables import read_table, written

__all__ = ["documents", "id_remainder", "let", "tokenizer_path", "written"]


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once; inside a lambda it would be computed for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def id_remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``divisor``: a fixed fold of the documents."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the TOKENIZER_DIR variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
