"""Per-track window operators: turn labels and kinematic features.

Every operator here works over ``Window.partitionBy(*keys).orderBy(order)``.
:func:`distinct_frames` hash-partitions the rows on the track keys once, and
all the windows below share that partitioning and the one sort on
(keys, order), so a whole feature chain plans with a single exchange.
"Previous frame" always means the previous row of the track in frame order,
so frame gaps never shift a value into another track or another position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import clip, nan_to_null, wrap_degrees
from roadlens.schema import ORDER, TRACK_KEYS

# Rows of whole tracks that one task sorts and holds for its windows.
ROWS_PER_TASK = 100_000


def track_window(keys: Sequence[str] = TRACK_KEYS, order: str = ORDER) -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def nan_as_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN by NULL in the given double columns."""
    return df.withColumns({c: nan_to_null(c) for c in columns})


def spread_tracks(df: DataFrame, rows: int, per_task: int = ROWS_PER_TASK, keys: Sequence[str] = TRACK_KEYS) -> DataFrame:
    """Hash-partition the rows on the track keys, with about ``per_task`` of all ``rows`` to a task.

    Spark chooses the number of tasks where that makes no more of them than there are cores.
    """
    tasks = math.ceil(rows / per_task)
    parts = [tasks] if tasks > df.sparkSession.sparkContext.defaultParallelism else []
    return df.repartition(*parts, *keys)


def distinct_frames(df: DataFrame, keys: Sequence[str] = TRACK_KEYS, order: str = ORDER, rows: int = 0) -> DataFrame:
    """One row per (keys, order).

    Rows that share a key are identical copies, so deduplicating on the key is
    the same as deduplicating whole rows.  The rows are hash-partitioned on the
    track keys first; that partitioning satisfies both the deduplication and
    every later per-track window, so they need no further shuffle.
    Given the number of ``rows``, a task sorts about ``ROWS_PER_TASK`` of them, however large the table is.
    """
    return spread_tracks(df, rows, keys=keys).dropDuplicates([*keys, order])


def heading_change(df: DataFrame, wrap: bool = False, heading: str = "heading",
                   out: str = "heading_change", keys: Sequence[str] = TRACK_KEYS,
                   order: str = ORDER) -> DataFrame:
    """Signed heading minus the previous frame's heading; 0 on a first frame or a NULL heading.

    ``wrap=True`` maps the difference into [-180, 180) so that crossing north
    (359 -> 1) is a change of 2 degrees, not -358.
    """
    d = F.col(heading) - F.lag(heading).over(track_window(keys, order))
    if wrap:
        d = wrap_degrees(d)
    return df.withColumn(out, F.coalesce(d, F.lit(0.0)))


def turn_label(change: Column, threshold: float = 10.0) -> Column:
    return (F.when(change > F.lit(threshold), F.lit("left_turn"))
             .when(change < F.lit(-threshold), F.lit("right_turn"))
             .otherwise(F.lit("straight")))


def label_turns(df: DataFrame, threshold: float = 10.0, wrap: bool = False,
                keys: Sequence[str] = TRACK_KEYS, order: str = ORDER) -> DataFrame:
    """Add heading_change, turn_label (left_turn / right_turn / straight) and turn_binary.

    Strict comparisons: a change of exactly the threshold is straight.
    """
    out = heading_change(df, wrap=wrap, keys=keys, order=order)
    return (out.withColumn("turn_label", turn_label(F.col("heading_change"), threshold))
               .withColumn("turn_binary", (F.col("turn_label") != F.lit("straight")).cast("int")))


def smooth_turns(df: DataFrame, span: int = 3, threshold: float = 2.0,
                 keys: Sequence[str] = TRACK_KEYS, order: str = ORDER) -> DataFrame:
    """smooth_heading_change = centred mean of heading_change over ``span`` rows (fewer at the
    track ends); is_turning = 1 when its absolute value exceeds ``threshold``."""
    w = track_window(keys, order).rowsBetween(-(span // 2), (span - 1) // 2)
    return (df.withColumn("smooth_heading_change", F.avg("heading_change").over(w))
              .withColumn("is_turning", (F.abs("smooth_heading_change") > F.lit(threshold)).cast("int")))


def segment_starts(df: DataFrame, flag: str = "turn_binary", out: str = "_seg_change",
                   keys: Sequence[str] = TRACK_KEYS, order: str = ORDER) -> DataFrame:
    """1 on each frame whose ``flag`` differs from the previous frame's, else 0 (0 on a first frame)."""
    w = track_window(keys, order)
    return df.withColumn(out, F.coalesce((F.col(flag) != F.lag(flag).over(w)).cast("int"), F.lit(0)))


def turn_segments(df: DataFrame, flag: str = "turn_binary", out: str = "segment",
                  keys: Sequence[str] = TRACK_KEYS, order: str = ORDER) -> DataFrame:
    """Number the runs of equal ``flag`` within each track from 1 (gaps and islands)."""
    w = track_window(keys, order)
    return (segment_starts(df, flag, "_seg_change", keys, order)
            .withColumn(out, (F.sum("_seg_change").over(w.rowsBetween(Window.unboundedPreceding, 0)) + 1).cast("int"))
            .drop("_seg_change"))


def kinematic_features(df: DataFrame, keys: Sequence[str] = TRACK_KEYS, order: str = ORDER) -> DataFrame:
    """total_velocity, total_acceleration, heading_change_rate, turning_radius, angular_velocity.

    Expects heading_change (see :func:`heading_change`).  Each value is clipped
    to its fixed range; clipping keeps NULL and sends infinity to the bound.
    turning_radius is speed over the absolute heading change - a ratio, not a
    true radius.  angular_velocity is the only feature that divides by the
    frame gap.
    """
    w = track_window(keys, order)
    speed = F.sqrt(F.col("xVelocity") ** 2 + F.col("yVelocity") ** 2)
    accel = F.sqrt(F.col("xAcceleration") ** 2 + F.col("yAcceleration") ** 2)
    rate = F.coalesce(F.col("heading_change") - F.lag("heading_change").over(w), F.lit(0.0))
    d_heading = F.col("heading") - F.lag("heading").over(w)
    d_frame = (F.col(order) - F.lag(order).over(w)).cast("double")
    angular = F.coalesce(F.abs(F.try_divide(d_heading, d_frame)), F.lit(0.0))
    return (df.withColumn("total_velocity", clip(speed, 0.0, 100.0))
              .withColumn("total_acceleration", clip(accel, 0.0, 50.0))
              .withColumn("heading_change_rate", clip(rate, -50.0, 50.0))
              .withColumn("turning_radius",
                          clip(F.col("total_velocity") / F.greatest(F.abs("heading_change"), F.lit(0.001)), 0.0, 1000.0))
              .withColumn("angular_velocity", clip(angular, 0.0, 50.0)))


def trajectory_features(df: DataFrame, x: str = "xCenter", y: str = "yCenter",
                        keys: Sequence[str] = TRACK_KEYS, order: str = ORDER) -> DataFrame:
    """dx, dy (0 on a first frame), ddx, ddy from the zero-filled dx, dy, and curvature in [0, 100]."""
    w = track_window(keys, order)
    out = (df.withColumn("dx", F.coalesce(F.col(x) - F.lag(x).over(w), F.lit(0.0)))
             .withColumn("dy", F.coalesce(F.col(y) - F.lag(y).over(w), F.lit(0.0))))
    out = (out.withColumn("ddx", F.coalesce(F.col("dx") - F.lag("dx").over(w), F.lit(0.0)))
              .withColumn("ddy", F.coalesce(F.col("dy") - F.lag("dy").over(w), F.lit(0.0))))
    num = F.abs(F.col("dx") * F.col("ddy") - F.col("dy") * F.col("ddx"))
    den = F.greatest(F.pow(F.col("dx") ** 2 + F.col("dy") ** 2, F.lit(1.5)), F.lit(0.001))
    return out.withColumn("curvature", clip(num / den, 0.0, 100.0))


ROLLING_COLUMNS = ("heading_change", "total_velocity", "angular_velocity")


def rolling_stats(df: DataFrame, columns: Sequence[str] = ROLLING_COLUMNS, window: int = 5,
                  keys: Sequence[str] = TRACK_KEYS, order: str = ORDER) -> DataFrame:
    """Centred rolling mean, sample std and max per track (``<col>_mean``, ``_std``, ``_max``).

    Fewer rows at the track ends; NULLs are ignored; a std over one value and
    any statistic over no values is 0.
    """
    w = track_window(keys, order).rowsBetween(-(window // 2), (window - 1) // 2)
    cols = {}
    for c in columns:
        cols[f"{c}_mean"] = F.coalesce(F.avg(c).over(w), F.lit(0.0))
        cols[f"{c}_std"] = F.coalesce(F.stddev_samp(c).over(w), F.lit(0.0))
        cols[f"{c}_max"] = F.coalesce(F.max(c).over(w), F.lit(0.0))
    return df.withColumns(cols)


SMOOTHED_COLUMNS = ("total_velocity", "total_acceleration", "heading_change_rate", "angular_velocity")

# Five-point quadratic Savitzky-Golay smoothing weights, divided by 35.
SAVGOL_WEIGHTS = (-3.0, 12.0, 17.0, 12.0, -3.0)


def savgol_smooth(df: DataFrame, columns: Sequence[str] = SMOOTHED_COLUMNS,
                  keys: Sequence[str] = TRACK_KEYS, order: str = ORDER) -> DataFrame:
    """Replace each column by its five-point Savitzky-Golay smoothing within the track.

    A tap past a track end takes the value of that end frame; existence of a
    neighbour is tested on the order column, so a NULL value is not mistaken
    for a missing row and a NULL among the five values gives NULL.
    """
    w = track_window(keys, order)
    has_p1 = F.lag(order, 1).over(w).isNotNull()
    has_p2 = F.lag(order, 2).over(w).isNotNull()
    has_n1 = F.lead(order, 1).over(w).isNotNull()
    has_n2 = F.lead(order, 2).over(w).isNotNull()
    cols = {}
    for c in columns:
        v0 = F.col(c)
        p1 = F.when(has_p1, F.lag(c, 1).over(w)).otherwise(v0)
        p2 = F.when(has_p2, F.lag(c, 2).over(w)).otherwise(p1)
        n1 = F.when(has_n1, F.lead(c, 1).over(w)).otherwise(v0)
        n2 = F.when(has_n2, F.lead(c, 2).over(w)).otherwise(n1)
        taps = (p2, p1, v0, n1, n2)
        total = None
        for weight, tap in zip(SAVGOL_WEIGHTS, taps):
            term = F.lit(weight) * tap
            total = term if total is None else total + term
        cols[c] = total / F.lit(35.0)
    return df.withColumns(cols)


def track_length(df: DataFrame, out: str = "frames", keys: Sequence[str] = TRACK_KEYS) -> DataFrame:
    """Add the number of rows of each track (count the distinct frames by deduplicating first)."""
    return df.withColumn(out, F.count(F.lit(1)).over(Window.partitionBy(*keys)))


def filter_min_length(df: DataFrame, min_frames: int, keys: Sequence[str] = TRACK_KEYS,
                      out: str = "frames") -> DataFrame:
    """Keep tracks with at least ``min_frames`` rows, adding their length as ``out``."""
    return track_length(df, out, keys).filter(F.col(out) >= F.lit(min_frames))


def engineer_turn_features(df: DataFrame, keys: Sequence[str] = TRACK_KEYS, order: str = ORDER) -> DataFrame:
    """Kinematics, path curvature and rolling statistics from unsmoothed values, then the
    Savitzky-Golay smoothing of speed, acceleration, heading change rate and angular velocity."""
    out = kinematic_features(df, keys, order)
    out = trajectory_features(out, keys=keys, order=order)
    out = rolling_stats(out, keys=keys, order=order)
    return savgol_smooth(out, keys=keys, order=order)
