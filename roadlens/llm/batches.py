"""Helpers for functions that run over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import materialize

# Text handled at once inside a task; the arrays built from it are a few dozen times as large.
SLICE_BYTES = 2 << 20


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone; rows without a ``doc_id`` cannot be referred to and are left out."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")


# The most rows, of a few dozen bytes each, that are sent to every executor.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame, name: str) -> DataFrame:
    """Store a narrow table of ids; joins then send it to the executors if it is small, and shuffle otherwise.

    So the texts it is joined with stay where they are as long as that is cheaper.
    """
    stored = materialize(table, name)
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into consecutive pieces of at most ``limit`` text bytes (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup batches that are sorted by integer ``keys`` so that no group is cut.

    Yields a batch of whole groups and the first row of each group, with the
    number of rows at the end.
    """
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        change = np.zeros(batch.num_rows, dtype=bool)
        change[0] = True
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(change)
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
        rest = batch.slice(starts[-1])
    if rest is not None:
        yield rest, np.array([0, rest.num_rows])
