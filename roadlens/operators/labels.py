"""Per-vehicle and per-interval labels: lane changes, annotated stops and id offsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.schema import HIGHWAY_KEYS, ORDER, TRACK_KEYS

# Lane ids below this value belong to one driving direction, above it to the other.
LANE_DIVIDER = 3.5


def lane_direction(first, last, divider: float = LANE_DIVIDER) -> F.Column:
    """0 when the lane is unchanged; otherwise 1 or 2, with the meaning swapped between directions."""
    a, b = F.col(first) if isinstance(first, str) else first, F.col(last) if isinstance(last, str) else last
    return (F.when(a == b, F.lit(0))
             .when(a < F.lit(divider), F.when(a > b, F.lit(1)).otherwise(F.lit(2)))
             .otherwise(F.when(a > b, F.lit(2)).otherwise(F.lit(1)))).cast("int")


def lane_change_direction(df: DataFrame, keys: Sequence[str] = HIGHWAY_KEYS, order: str = ORDER,
                          lane: str = "laneId", divider: float = LANE_DIVIDER) -> DataFrame:
    """Per vehicle: first and last non-null lane by frame and the direction label."""
    lanes = df.filter(F.col(lane).isNotNull())
    per = lanes.groupBy(*keys).agg(F.min_by(lane, order).alias("first_lane"), F.max_by(lane, order).alias("last_lane"))
    return per.withColumn("lane_change", lane_direction("first_lane", "last_lane", divider))


def lane_change_any(df: DataFrame, keys: Sequence[str] = HIGHWAY_KEYS, lane: str = "laneId") -> DataFrame:
    """Per vehicle: number of distinct non-null lanes and 1 when it is above 1."""
    per = df.groupBy(*keys).agg(F.count_distinct(lane).cast("long").alias("lanes"))
    return per.withColumn("lane_change", (F.col("lanes") > 1).cast("int"))


def with_lane_change(df: DataFrame, keys: Sequence[str] = HIGHWAY_KEYS, order: str = ORDER,
                     lane: str = "laneId", divider: float = LANE_DIVIDER) -> DataFrame:
    """Attach each vehicle's direction label to all its frames, with a window instead of a join.

    NULL when the vehicle has no non-null lane.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first(lane, ignorenulls=True).over(w)
    last = F.last(lane, ignorenulls=True).over(w)
    return df.withColumn("lane_change", F.when(first.isNotNull(), lane_direction(first, last, divider)))


def offset_ids(df: DataFrame, file_col: str = "source_file", id_col: str = "id") -> DataFrame:
    """new_id = id + the distinct-id count of all files before this one in name order.

    The per-file table has one row per file; ids become unique only where each
    file's ids run 1..k.
    """
    pairs = df.select(file_col, id_col).distinct()
    per_file = pairs.groupBy(file_col).agg(F.count(F.lit(1)).alias("_ids"))
    before = Window.partitionBy(F.lit(1)).orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(file_col, F.coalesce(F.sum("_ids").over(before), F.lit(0)).cast("long").alias("offset"))
    return pairs.join(offsets, file_col).select(file_col, id_col, "offset",
                                                (F.col(id_col) + F.col("offset")).alias("new_id"))


# ---------------------------------------------------------------------------
# Annotated intervals.

WHOLE_NUMBER = r"^[0-9]+$"


def expand_annotations(book: DataFrame, ids: str = "trackId") -> DataFrame:
    """One row per listed id of each annotation row; spacing never matters, junk items are dropped."""
    items = book.select("*", F.explode(F.split(F.col(ids), ",")).alias("_item")).withColumn(
        "_item", F.regexp_replace("_item", r"^\s+|\s+$", ""))
    # A number too long for an id can name no track.
    whole = F.when(F.col("_item").rlike(WHOLE_NUMBER), F.col("_item").try_cast("long"))
    return items.withColumn(ids, whole).filter(F.col(ids).isNotNull()).drop("_item")


def merge_intervals(intervals: DataFrame, keys: Sequence[str] = TRACK_KEYS, start: str = "initial_frame",
                    end: str = "ending_frame") -> DataFrame:
    """Merge overlapping closed intervals per key into disjoint ones (gaps and islands).

    Intervals with a NULL end or an end before the start match nothing and are
    dropped.  After merging, a frame lies in at most one interval per key, so a
    range join against the result never repeats a frame.
    """
    valid = intervals.filter(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start)))
    w = Window.partitionBy(*keys).orderBy(start, end)
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = valid.withColumn("_new", F.when(prev_end.isNull() | (F.col(start) > prev_end), 1).otherwise(0))
    islands = marked.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*keys, "_island").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_island")


def label_intervals(df: DataFrame, intervals: DataFrame, out: str, keys: Sequence[str] = TRACK_KEYS,
                    order: str = ORDER, start: str = "initial_frame", end: str = "ending_frame") -> DataFrame:
    """``out`` = 1 when some interval of the row's key contains its frame, else 0; row count kept.

    The join is an equi-join on the keys with a range condition; AQE turns it
    into a broadcast join when the merged intervals are small and keeps a
    shuffle join otherwise.
    """
    merged = merge_intervals(intervals.select(*keys, start, end), keys, start, end)
    m = merged.select(*[F.col(k).alias(f"_iv_{k}") for k in keys], F.col(start).alias("_iv_s"),
                      F.col(end).alias("_iv_e"))
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"_iv_{k}")
        cond = c if cond is None else cond & c
    cond = cond & (F.col(order) >= F.col("_iv_s")) & (F.col(order) <= F.col("_iv_e"))
    joined = df.join(m, cond, "left")
    return joined.withColumn(out, F.col("_iv_s").isNotNull().cast("int")).drop(
        *[f"_iv_{k}" for k in keys], "_iv_s", "_iv_e")
