"""Labelled documents: the training part, and bounded samples of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def sample(rows: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows of a narrow table, the same for the same ``doc_id`` values."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
