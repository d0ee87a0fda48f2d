"""How near road users come to each other: pairs at intersections, and gaps at highway lane changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.columns import finite_or_null, nan_to_null
from roadlens.operators.tracks import distinct_frames, track_window
from roadlens.plans.turns import KEY_COLS, nn
from roadlens.schema import HIGHWAY_KEYS, ORDER
from roadlens.sources.tables import read_table


def _distance(dx: F.Column, dy: F.Column) -> F.Column:
    return F.sqrt(dx * dx + dy * dy)


def nearest_approach(frames: DataFrame) -> DataFrame:
    """One row per two tracks seen together, with the frame in which their centres were nearest.

    ``frames`` holds one row per track and frame.  Road users meet by recording and frame, so
    a task joins only those in view at one moment, and a busy recording spreads over all tasks.
    """
    def side(name: str) -> DataFrame:
        motion = F.struct("xCenter", "yCenter", "xVelocity", "yVelocity").alias(name)
        return frames.select("recordingId", ORDER, F.col("trackId").alias(f"track_{name}"), motion)

    met = side("a").join(side("b"), ["recordingId", ORDER]).filter("track_a < track_b")
    gap = _distance(F.col("a.xCenter") - F.col("b.xCenter"), F.col("a.yCenter") - F.col("b.yCenter"))
    speed = _distance(F.col("a.xVelocity") - F.col("b.xVelocity"), F.col("a.yVelocity") - F.col("b.yVelocity"))
    nearest = F.min(F.struct(gap.alias("distance"), F.col(ORDER), speed.alias("speed")))
    pairs = met.groupBy("recordingId", "track_a", "track_b").agg(F.count("*").alias("shared_frames"), nearest.alias("_n"))
    return pairs.select("recordingId", "track_a", "track_b", "shared_frames", F.col("_n.distance").alias("min_distance"),
                        F.col("_n.frame").alias("frame"), F.col("_n.speed").alias("relative_speed"))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close any two road users of a recording came, when, and at what relative speed; for finding near misses."""
    columns = ["xCenter", "yCenter", "xVelocity", "yVelocity"]
    rows = read_table(spark, data_dir, "track_frames").select(*KEY_COLS, *[finite_or_null(c).alias(c) for c in columns])
    return nearest_approach(rows.dropna(subset=["xCenter", "yCenter"]).dropDuplicates(KEY_COLS))


def gaps_changed_into(frames: DataFrame) -> DataFrame:
    """One row per lane change, with the nearest vehicle ahead and behind in the new lane.

    ``frames`` holds one row per vehicle and frame with its lane.  Only the few rows of a change
    look for neighbours, by file, frame and lane.
    """
    before = F.lag("laneId").over(track_window(HIGHWAY_KEYS))
    changes = frames.withColumn("from_lane", before).filter("laneId <> from_lane")
    near = frames.select(F.col("source_file").alias("_file"), F.col(ORDER).alias("_frame"), F.col("laneId").alias("_lane"),
                         F.col("id").alias("_id"), F.col("x").alias("_x"), F.abs("xVelocity").alias("_speed"))
    met = changes.join(near, F.expr(f"source_file = _file AND {ORDER} = _frame AND laneId = _lane AND id <> _id"), "left")
    ahead = F.when(F.col("xVelocity") < 0, F.col("_x") < F.col("x")).otherwise(F.col("_x") > F.col("x"))
    neighbour = F.struct(F.abs(F.col("_x") - F.col("x")).alias("gap"), F.col("_id").alias("id"), F.col("_speed").alias("speed"))
    nearest = met.groupBy(*HIGHWAY_KEYS, ORDER, "from_lane", F.col("laneId").alias("to_lane"), F.abs("xVelocity").alias("_own")).agg(
        F.min(F.when(ahead, neighbour)).alias("_ahead"), F.min(F.when(~ahead, neighbour)).alias("_behind"))
    return nearest.select(*HIGHWAY_KEYS, ORDER, "from_lane", "to_lane",
                          F.col("_ahead.id").alias("ahead_id"), F.col("_ahead.gap").alias("ahead_gap"),
                          F.col("_behind.id").alias("behind_id"), F.col("_behind.gap").alias("behind_gap"),
                          (F.col("_behind.speed") - F.col("_own")).alias("closing_speed"))


def lane_change_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap each highway vehicle changes into, and how fast the vehicle behind closes in."""
    rows = read_table(spark, data_dir, "highway_frames").filter("laneId IS NOT NULL")
    rows = rows.select(*HIGHWAY_KEYS, ORDER, "laneId", *[nan_to_null(c).alias(c) for c in ("x", "xVelocity")])
    return gaps_changed_into(distinct_frames(rows, HIGHWAY_KEYS))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _finite(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"


CLOSE_ENCOUNTERS_SQL = f"""
WITH t AS (
  SELECT DISTINCT ON (recordingId, trackId, frame) recordingId, trackId, frame,
    {_finite("xCenter")}, {_finite("yCenter")}, {_finite("xVelocity")}, {_finite("yVelocity")}
  FROM track_frames WHERE isfinite(xCenter) AND isfinite(yCenter)
), pairs AS (
  SELECT a.recordingId, a.trackId AS track_a, b.trackId AS track_b, a.frame,
    sqrt((a.xCenter - b.xCenter) * (a.xCenter - b.xCenter) + (a.yCenter - b.yCenter) * (a.yCenter - b.yCenter)) AS distance,
    sqrt((a.xVelocity - b.xVelocity) * (a.xVelocity - b.xVelocity)
       + (a.yVelocity - b.yVelocity) * (a.yVelocity - b.yVelocity)) AS speed
  FROM t a JOIN t b ON a.recordingId = b.recordingId AND a.frame = b.frame AND a.trackId < b.trackId
), ranked AS (
  SELECT *, COUNT(*) OVER (PARTITION BY recordingId, track_a, track_b) AS shared_frames,
    ROW_NUMBER() OVER (PARTITION BY recordingId, track_a, track_b ORDER BY distance, frame) AS place
  FROM pairs
)
SELECT recordingId, track_a, track_b, shared_frames, distance AS min_distance, frame, speed AS relative_speed
FROM ranked WHERE place = 1
"""

LANE_CHANGE_GAPS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (source_file, id, frame) source_file, id, frame, laneId, {nn("x")} AS x, {nn("xVelocity")} AS v
  FROM highway_frames WHERE laneId IS NOT NULL
), c AS (
  SELECT * FROM (SELECT *, LAG(laneId) OVER (PARTITION BY source_file, id ORDER BY frame) AS from_lane FROM r)
  WHERE laneId <> from_lane
), n AS (
  SELECT c.source_file, c.id, c.frame, o.id AS other, abs(o.x - c.x) AS gap, abs(o.v) - abs(c.v) AS closing,
    CASE WHEN c.v < 0 THEN o.x < c.x ELSE o.x > c.x END AS ahead
  FROM c JOIN r o ON o.source_file = c.source_file AND o.frame = c.frame AND o.laneId = c.laneId AND o.id <> c.id
  WHERE o.x IS NOT NULL AND c.x IS NOT NULL
), p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, id, frame, ahead ORDER BY gap, other) AS place FROM n)
SELECT c.source_file, c.id, c.frame, c.from_lane, c.laneId AS to_lane, a.other AS ahead_id, a.gap AS ahead_gap,
  b.other AS behind_id, b.gap AS behind_gap, b.closing AS closing_speed
FROM c LEFT JOIN p a ON (a.source_file, a.id, a.frame) = (c.source_file, c.id, c.frame) AND a.ahead AND a.place = 1
  LEFT JOIN p b ON (b.source_file, b.id, b.frame) = (c.source_file, c.id, c.frame) AND NOT b.ahead AND b.place = 1
"""
