"""Tracks without gaps: one row per frame, with missing frames and values interpolated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.schema import ORDER, TRACK_KEYS


def _turned(start: Column, end: Column, share: Column) -> Column:
    """The angle ``share`` of the shorter way from ``start`` to ``end``, in [0, 360); opposite angles turn upwards."""
    way = F.lit(180.0) - F.pmod(F.lit(180.0) - (end - start), F.lit(360.0))
    angle = F.pmod(start + way * share, F.lit(360.0))
    return F.when(angle >= 360.0, F.lit(0.0)).otherwise(angle)  # a tiny negative angle rounds up to 360


def fill_gaps(df: DataFrame, columns: Sequence[str], angles: Sequence[str] = ("heading",),
              keys: Sequence[str] = TRACK_KEYS, order: str = ORDER) -> DataFrame:
    """One row per track and frame from its first to its last; ``observed`` marks the frames of ``df``.

    ``df`` holds one row per track and frame, missing values as NULL.  A missing value lies on the line
    between the nearest earlier and later values of its column; without one of them it stays NULL.
    The later values come from a window in falling order, as one that looks ahead to the end of
    the track would read the rest of the track again for every row.
    """
    track = Window.partitionBy(*keys)
    rising = track.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    falling = track.orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    known = {c: F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("at"), F.col(c).alias("value"))) for c in columns}
    rows = df.select(
        *keys, order, F.lead(order).over(track.orderBy(order)).alias("_next"),
        *[F.last(v, ignorenulls=True).over(rising).alias(f"_{c}_before") for c, v in known.items()],
        *[F.last(v, ignorenulls=True).over(falling).alias(f"_{c}_after") for c, v in known.items()])
    until = F.coalesce(F.col("_next") - 1, F.col(order))
    rows = rows.withColumn("_frame", F.explode(F.sequence(F.col(order), until)))

    def value(c: str) -> Column:
        before, after = F.col(f"_{c}_before"), F.col(f"_{c}_after")
        share = (F.col("_frame") - before["at"]) / (after["at"] - before["at"])
        between = (_turned(before["value"], after["value"], share) if c in angles
                   else before["value"] + (after["value"] - before["value"]) * share)
        return F.when(before["at"] == F.col("_frame"), before["value"]).otherwise(between)

    return rows.select(*keys, F.col("_frame").alias(order), (F.col("_frame") == F.col(order)).alias("observed"),
                       *[value(c).alias(c) for c in columns])
