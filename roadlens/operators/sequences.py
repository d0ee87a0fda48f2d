"""Cutting tracks into model inputs: sliding windows, tumbling blocks and padded whole tracks.

Windows are built with a row frame over the track window, so each window row
is assembled from its own preceding rows without collecting the track; only
whole-track sequences (a model input by definition) gather one track per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.schema import ORDER, TRACK_KEYS


def _row_array(columns: Sequence[str], dtype: str = "double") -> F.Column:
    return F.array(*[F.col(c).cast(dtype) for c in columns])


def sliding_windows(df: DataFrame, features: Sequence[str], label: str, length: int = 10, stride: int = 1,
                    keys: Sequence[str] = TRACK_KEYS, order: str = ORDER, extra: Sequence[str] = ()) -> DataFrame:
    """Windows of ``length`` consecutive rows per track, every ``stride`` rows from the first.

    One row per window: keys, end_frame, features (``length`` rows of the
    feature columns, NULLs kept in place), the last row's ``label`` and any
    ``extra`` columns of the last row.  Windows never cross tracks.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    frame_w = w.rowsBetween(-(length - 1), 0)
    rows = (df.withColumn("_rn", F.row_number().over(w))
              .withColumn("_win", F.collect_list(_row_array(features)).over(frame_w)))
    kept = rows.filter((F.col("_rn") >= length) & (((F.col("_rn") - length) % stride) == 0))
    return kept.select(*keys, F.col(order).alias("end_frame"), F.col("_win").alias("features"),
                       F.col(label).cast("int").alias("label"), *extra)


def multi_stride_windows(df: DataFrame, features: Sequence[str], label: str, length: int,
                         strides: Sequence[int], keys: Sequence[str] = TRACK_KEYS, order: str = ORDER) -> DataFrame:
    """Windows of ``length`` rows for several strides in one pass, with a ``stride`` column.

    Each window is built once and exploded into every stride it belongs to
    (the window starting at row k belongs to stride s when (k - 1) % s = 0).
    """
    w = Window.partitionBy(*keys).orderBy(order)
    frame_w = w.rowsBetween(-(length - 1), 0)
    rows = (df.withColumn("_rn", F.row_number().over(w))
              .withColumn("_win", F.collect_list(_row_array(features)).over(frame_w)))
    start = F.col("_rn") - length
    member = F.array(*[F.when(start % s == 0, F.lit(s)) for s in strides])
    kept = rows.filter(F.col("_rn") >= length).withColumn("stride", F.explode(F.filter(member, lambda x: x.isNotNull())))
    return kept.select(F.col("stride").cast("int").alias("stride"), *keys, F.col(order).alias("end_frame"),
                       F.col("_win").alias("features"), F.col(label).cast("int").alias("label"))


def tumbling_blocks(df: DataFrame, features: Sequence[str], label: str, length: int = 10,
                    keys: Sequence[str] = TRACK_KEYS, order: str = ORDER) -> DataFrame:
    """Disjoint blocks of ``length`` rows per key group in order, labelled by their first row.

    A final block shorter than ``length`` is dropped.  The row frame of each
    block's last row already holds the whole block, so no grouping is needed.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    frame_w = w.rowsBetween(-(length - 1), 0)
    rows = (df.withColumn("_rn", F.row_number().over(w))
              .withColumn("_blk", F.collect_list(_row_array(features)).over(frame_w))
              .withColumn("_start", F.first(order).over(frame_w))
              .withColumn("_lab", F.first(label).over(frame_w)))
    kept = rows.filter(F.col("_rn") % length == 0)
    return kept.select(*keys, F.col("_start").alias("start_frame"), F.col("_blk").alias("features"),
                       F.col("_lab").cast("int").alias("label"))


def track_sequences(df: DataFrame, features: Sequence[str], keys: Sequence[str], order: str = ORDER,
                    fill: float = 0.0, dtype: str = "float", carry: Sequence[str] = ()) -> DataFrame:
    """One ordered feature matrix per track (NULL features become ``fill``) and its length.

    ``carry`` columns are constant per track (such as its label) and ride along.
    """
    row = F.array(*[F.coalesce(F.col(c).cast(dtype), F.lit(fill).cast(dtype)) for c in features])
    per = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), row.alias("r")))).alias("_s"),
        *[F.first(c).alias(c) for c in carry])
    return per.select(*keys, F.transform("_s", lambda s: s["r"]).alias("features"),
                      F.size("_s").cast("int").alias("length"), *carry)


def pad_sequences(seqs: DataFrame, width: int, column: str = "features", dtype: str = "float") -> DataFrame:
    """Append zero rows so every matrix has the length of the longest one.

    The longest length is one number, broadcast as a one-row table.
    """
    longest = seqs.agg(F.max(F.size(column)).alias("_maxlen")).withColumn("_k", F.lit(1))
    zero_row = F.array_repeat(F.lit(0.0).cast(dtype), width)
    out = seqs.withColumn("_k", F.lit(1)).join(F.broadcast(longest), "_k")
    padded = F.concat(F.col(column), F.array_repeat(zero_row, (F.col("_maxlen") - F.size(column)).cast("int")))
    return out.withColumn(column, padded).drop("_k", "_maxlen")
