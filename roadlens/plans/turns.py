"""Turn labelling and per-frame turn features of heading tracks.

Each public function takes (spark, data_dir) and returns a DataFrame; the
``*_SQL`` constants state the same result in DuckDB SQL over views named like
the tables, and serve as the tests' reference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.columns import finite_or_null
from roadlens.operators import clean as C
from roadlens.operators import tracks as T
from roadlens.operators.gaps import fill_gaps
from roadlens.schema import FEATURE_PRESETS, ORDER, TRACK_KEYS, TRACK_MEASUREMENTS
from roadlens.sources.tables import read_table

KEY_COLS = [*TRACK_KEYS, ORDER]


def raw_tracks(spark: SparkSession, data_dir: str, columns: Sequence[str] = TRACK_MEASUREMENTS,
               extra: Sequence[str] = ()) -> DataFrame:
    """track_frames rows with the keys and the given columns only, NaN read as NULL."""
    raw = read_table(spark, data_dir, "track_frames").select(*KEY_COLS, *columns, *extra)
    return T.nan_as_null(raw, [c for c in columns if c in TRACK_MEASUREMENTS])


def load_tracks(spark: SparkSession, data_dir: str, columns: Sequence[str] = TRACK_MEASUREMENTS,
                extra: Sequence[str] = ()) -> DataFrame:
    """Distinct frames of track_frames with the given measurements, NaN read as NULL.

    Only the needed columns are read and shuffled; the rows come back
    hash-partitioned on the track keys, ready for per-track windows.
    """
    raw = raw_tracks(spark, data_dir, columns, extra)
    return T.distinct_frames(raw, rows=raw.count())


def _kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.kinematic_features(T.heading_change(load_tracks(spark, data_dir, KINEMATIC_INPUTS)))


def labelled_tracks(spark: SparkSession, data_dir: str, columns: Sequence[str] = ("heading",),
                    wrap: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    cols = list(dict.fromkeys(["heading", *columns]))
    return T.label_turns(load_tracks(spark, data_dir, cols, extra), wrap=wrap)


def label_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left turn / right turn / straight per frame, 10-degree threshold, heading change not wrapped."""
    return labelled_tracks(spark, data_dir).select(*KEY_COLS, "heading_change", "turn_label", "turn_binary")


def label_turns_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """As label_turns, with the heading change wrapped into [-180, 180)."""
    return labelled_tracks(spark, data_dir, wrap=True).select(
        *KEY_COLS, "heading_change", "turn_label", "turn_binary")


def label_turns_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """is_turning from the centred 3-frame mean of the heading change exceeding 2 degrees."""
    df = T.smooth_turns(T.heading_change(load_tracks(spark, data_dir, ["heading"])))
    return df.select(*KEY_COLS, "heading_change", "smooth_heading_change", "is_turning")


def _segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.turn_segments(labelled_tracks(spark, data_dir))


def turn_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of equal turn flag numbered from 1 within each track."""
    return _segmented(spark, data_dir).select(*KEY_COLS, "turn_binary", "segment")


def turn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn, left and right frame counts and the total number of segments over all tracks."""
    seg = _segmented(spark, data_dir)
    per_track = seg.groupBy(*TRACK_KEYS).agg(
        F.count_if(F.col("turn_label") != "straight").alias("turns"),
        F.count_if(F.col("turn_label") == "left_turn").alias("lefts"),
        F.count_if(F.col("turn_label") == "right_turn").alias("rights"),
        F.max("segment").alias("segments"))
    return per_track.agg(
        F.coalesce(F.sum("turns"), F.lit(0)).cast("long").alias("total_turns"),
        F.coalesce(F.sum("lefts"), F.lit(0)).cast("long").alias("left_turns"),
        F.coalesce(F.sum("rights"), F.lit(0)).cast("long").alias("right_turns"),
        F.coalesce(F.sum("segments"), F.lit(0)).cast("long").alias("turn_segments"))


def turn_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-straight frames with position, heading and heading change (the turn scatter data)."""
    df = labelled_tracks(spark, data_dir, ["xCenter", "yCenter", "heading"])
    return (df.filter(F.col("turn_label") != "straight")
              .select(*KEY_COLS, "xCenter", "yCenter", "heading", "heading_change", "turn_label"))


KINEMATIC_INPUTS = ("heading", "xVelocity", "yVelocity", "xAcceleration", "yAcceleration")


def kinematic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped speed, acceleration magnitude, heading change rate, turning radius and angular velocity."""
    df = _kinematics(spark, data_dir)
    return df.select(*KEY_COLS, "total_velocity", "total_acceleration", "heading_change_rate",
                     "turning_radius", "angular_velocity")


def trajectory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and second position differences and clipped path curvature."""
    df = T.trajectory_features(load_tracks(spark, data_dir, ["xCenter", "yCenter"]))
    return df.select(*KEY_COLS, "dx", "dy", "ddx", "ddy", "curvature")


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred 5-frame mean, sample std and max of heading change, speed and angular velocity."""
    df = T.rolling_stats(_kinematics(spark, data_dir))
    return df.select(*KEY_COLS, *[f"{c}_{s}" for c in T.ROLLING_COLUMNS for s in ("mean", "std", "max")])


def savgol_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Savitzky-Golay smoothing (5 points, quadratic, edges repeated) of four kinematic columns."""
    df = T.savgol_smooth(_kinematics(spark, data_dir))
    return df.select(*KEY_COLS, *T.SMOOTHED_COLUMNS)


def select_features(spark: SparkSession, data_dir: str, features: str = "engineered") -> DataFrame:
    """A named feature set per frame with its keys and turn flag; infinite values are 0, NaN is NULL."""
    labelled = labelled_tracks(spark, data_dir, TRACK_MEASUREMENTS)
    df = T.rolling_stats(T.trajectory_features(T.kinematic_features(labelled)))
    keep = [*KEY_COLS, "turn_binary"]
    picked = C.select_features(df, features, keep)
    return C.sanitize_nonfinite(picked, [c for c in picked.columns if c not in keep])


def filter_min_length(spark: SparkSession, data_dir: str, min_frames: int = 10) -> DataFrame:
    """Frames of the tracks with at least ``min_frames`` distinct frames."""
    df = T.filter_min_length(load_tracks(spark, data_dir, []), min_frames)
    return df.select(*KEY_COLS, F.col("frames").cast("long").alias("frames"))


def fill_track_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every track with one row per frame, gaps interpolated, so that ten rows of a window are always ten frames."""
    tracks = load_tracks(spark, data_dir).withColumns({c: finite_or_null(c) for c in TRACK_MEASUREMENTS})
    return fill_gaps(tracks, TRACK_MEASUREMENTS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named like the tables.


def nn(column: str) -> str:
    """DuckDB expression for a double column with NaN read as NULL (any NaN bit pattern)."""
    return f"CASE WHEN isnan({column}) OR CAST({column} AS VARCHAR) ILIKE '%nan' THEN NULL ELSE {column} END"


DISTINCT_TRACKS_SQL = f"""
tracks AS (
  SELECT DISTINCT recordingId, trackId, frame, trackLifetime,
    {nn('xCenter')} AS xCenter,
    {nn('yCenter')} AS yCenter,
    {nn('heading')} AS heading,
    {nn('xVelocity')} AS xVelocity,
    {nn('yVelocity')} AS yVelocity,
    {nn('xAcceleration')} AS xAcceleration,
    {nn('yAcceleration')} AS yAcceleration,
    {nn('lonVelocity')} AS lonVelocity,
    {nn('latVelocity')} AS latVelocity,
    {nn('lonAcceleration')} AS lonAcceleration,
    {nn('latAcceleration')} AS latAcceleration,
    source_file
  FROM track_frames
), changes AS (
  SELECT *, COALESCE(heading - LAG(heading) OVER (PARTITION BY recordingId, trackId ORDER BY frame), 0)
           AS heading_change
  FROM tracks
), labelled AS (
  SELECT *,
    CASE WHEN heading_change > 10 THEN 'left_turn' WHEN heading_change < -10 THEN 'right_turn'
         ELSE 'straight' END AS turn_label,
    CASE WHEN heading_change > 10 OR heading_change < -10 THEN 1 ELSE 0 END AS turn_binary
  FROM changes
)"""

LABEL_TURNS_SQL = f"""
WITH {DISTINCT_TRACKS_SQL}
SELECT recordingId, trackId, frame, heading_change, turn_label, turn_binary FROM labelled
"""

LABEL_TURNS_WRAPPED_SQL = f"""
WITH {DISTINCT_TRACKS_SQL}, shifted AS (
  SELECT recordingId, trackId, frame,
    (heading - LAG(heading) OVER (PARTITION BY recordingId, trackId ORDER BY frame) + 180) % 360 AS r
  FROM tracks
), wrapped AS (
  SELECT recordingId, trackId, frame,
    COALESCE(CASE WHEN r < 0 THEN r + 360 ELSE r END - 180, 0) AS heading_change
  FROM shifted
)
SELECT recordingId, trackId, frame, heading_change,
  CASE WHEN heading_change > 10 THEN 'left_turn' WHEN heading_change < -10 THEN 'right_turn'
       ELSE 'straight' END AS turn_label,
  CASE WHEN heading_change > 10 OR heading_change < -10 THEN 1 ELSE 0 END AS turn_binary
FROM wrapped
"""

LABEL_TURNS_SMOOTHED_SQL = f"""
WITH {DISTINCT_TRACKS_SQL}, smoothed AS (
  SELECT recordingId, trackId, frame, heading_change,
    AVG(heading_change) OVER (PARTITION BY recordingId, trackId ORDER BY frame
                              ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smooth_heading_change
  FROM changes
)
SELECT *, CASE WHEN ABS(smooth_heading_change) > 2.0 THEN 1 ELSE 0 END AS is_turning FROM smoothed
"""

TURN_SEGMENTS_SQL = f"""
WITH {DISTINCT_TRACKS_SQL}, flips AS (
  SELECT recordingId, trackId, frame, turn_binary,
    CASE WHEN turn_binary <> LAG(turn_binary) OVER (PARTITION BY recordingId, trackId ORDER BY frame)
         THEN 1 ELSE 0 END AS flip
  FROM labelled
)
SELECT recordingId, trackId, frame, turn_binary,
  CAST(1 + SUM(flip) OVER (PARTITION BY recordingId, trackId ORDER BY frame
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS segment
FROM flips
"""

TURN_SUMMARY_SQL = f"""
WITH {DISTINCT_TRACKS_SQL}, flips AS (
  SELECT recordingId, trackId, frame, turn_label,
    CASE WHEN turn_binary <> LAG(turn_binary) OVER (PARTITION BY recordingId, trackId ORDER BY frame)
         THEN 1 ELSE 0 END AS flip
  FROM labelled
), per_track AS (
  SELECT recordingId, trackId, 1 + SUM(flip) AS segments,
    COUNT(*) FILTER (WHERE turn_label <> 'straight') AS turns,
    COUNT(*) FILTER (WHERE turn_label = 'left_turn') AS lefts,
    COUNT(*) FILTER (WHERE turn_label = 'right_turn') AS rights
  FROM flips GROUP BY recordingId, trackId
)
SELECT CAST(SUM(turns) AS BIGINT) AS total_turns, CAST(SUM(lefts) AS BIGINT) AS left_turns,
       CAST(SUM(rights) AS BIGINT) AS right_turns, CAST(SUM(segments) AS BIGINT) AS turn_segments
FROM per_track
"""

TURN_POINTS_SQL = f"""
WITH {DISTINCT_TRACKS_SQL}
SELECT recordingId, trackId, frame, xCenter, yCenter, heading, heading_change, turn_label
FROM labelled WHERE turn_label <> 'straight'
"""

KINEMATICS_SQL = f"""
kin AS (
  SELECT *,
    LEAST(GREATEST(SQRT(xVelocity * xVelocity + yVelocity * yVelocity), 0), 100) AS total_velocity,
    LEAST(GREATEST(SQRT(xAcceleration * xAcceleration + yAcceleration * yAcceleration), 0), 50) AS total_acceleration,
    LEAST(GREATEST(COALESCE(heading_change - LAG(heading_change) OVER w, 0), -50), 50) AS heading_change_rate,
    LEAST(GREATEST(COALESCE(ABS((heading - LAG(heading) OVER w) / (frame - LAG(frame) OVER w)), 0), 0), 50)
      AS angular_velocity
  FROM changes
  WINDOW w AS (PARTITION BY recordingId, trackId ORDER BY frame)
), kinematics AS (
  SELECT *,
    CASE WHEN total_velocity IS NULL THEN NULL
         ELSE LEAST(GREATEST(total_velocity / GREATEST(ABS(heading_change), 0.001), 0), 1000) END AS turning_radius
  FROM kin
)"""

KINEMATIC_FEATURES_SQL = f"""
WITH {DISTINCT_TRACKS_SQL}, {KINEMATICS_SQL}
SELECT recordingId, trackId, frame,
  CASE WHEN xVelocity IS NULL OR yVelocity IS NULL THEN NULL ELSE total_velocity END AS total_velocity,
  CASE WHEN xAcceleration IS NULL OR yAcceleration IS NULL THEN NULL ELSE total_acceleration END
    AS total_acceleration,
  heading_change_rate,
  CASE WHEN xVelocity IS NULL OR yVelocity IS NULL THEN NULL ELSE turning_radius END AS turning_radius,
  angular_velocity
FROM kinematics
"""

TRAJECTORY_FEATURES_SQL = f"""
WITH {DISTINCT_TRACKS_SQL}, d1 AS (
  SELECT recordingId, trackId, frame,
    COALESCE(xCenter - LAG(xCenter) OVER w, 0) AS dx,
    COALESCE(yCenter - LAG(yCenter) OVER w, 0) AS dy
  FROM tracks WINDOW w AS (PARTITION BY recordingId, trackId ORDER BY frame)
), d2 AS (
  SELECT *, COALESCE(dx - LAG(dx) OVER w, 0) AS ddx, COALESCE(dy - LAG(dy) OVER w, 0) AS ddy
  FROM d1 WINDOW w AS (PARTITION BY recordingId, trackId ORDER BY frame)
)
SELECT recordingId, trackId, frame, dx, dy, ddx, ddy,
  LEAST(GREATEST(ABS(dx * ddy - dy * ddx) / GREATEST(POW(dx * dx + dy * dy, 1.5), 0.001), 0), 100) AS curvature
FROM d2
"""

ROLLING_STATS_SQL = f"""
WITH {DISTINCT_TRACKS_SQL}, {KINEMATICS_SQL}, k AS (
  SELECT recordingId, trackId, frame, heading_change,
    CASE WHEN xVelocity IS NULL OR yVelocity IS NULL THEN NULL ELSE total_velocity END AS total_velocity,
    angular_velocity
  FROM kinematics
)
SELECT recordingId, trackId, frame,
  COALESCE(AVG(heading_change) OVER w, 0) AS heading_change_mean,
  COALESCE(STDDEV_SAMP(heading_change) OVER w, 0) AS heading_change_std,
  COALESCE(MAX(heading_change) OVER w, 0) AS heading_change_max,
  COALESCE(AVG(total_velocity) OVER w, 0) AS total_velocity_mean,
  COALESCE(STDDEV_SAMP(total_velocity) OVER w, 0) AS total_velocity_std,
  COALESCE(MAX(total_velocity) OVER w, 0) AS total_velocity_max,
  COALESCE(AVG(angular_velocity) OVER w, 0) AS angular_velocity_mean,
  COALESCE(STDDEV_SAMP(angular_velocity) OVER w, 0) AS angular_velocity_std,
  COALESCE(MAX(angular_velocity) OVER w, 0) AS angular_velocity_max
FROM k
WINDOW w AS (PARTITION BY recordingId, trackId ORDER BY frame ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
"""

SELECT_FEATURES_SQL = f"""
WITH {DISTINCT_TRACKS_SQL}
SELECT recordingId, trackId, frame, turn_binary, {", ".join(
    f"CASE WHEN isnan({c}) OR CAST({c} AS VARCHAR) ILIKE '%nan' THEN NULL WHEN isinf({c}) THEN 0 ELSE {c} END AS {c}"
    for c in FEATURE_PRESETS["engineered"])}
FROM labelled
JOIN ({KINEMATIC_FEATURES_SQL}) USING (recordingId, trackId, frame)
JOIN ({TRAJECTORY_FEATURES_SQL}) USING (recordingId, trackId, frame)
JOIN ({ROLLING_STATS_SQL}) USING (recordingId, trackId, frame)
"""

SAVGOL_SMOOTH_SQL = f"""
WITH {DISTINCT_TRACKS_SQL}, {KINEMATICS_SQL}, k AS (
  SELECT recordingId, trackId, frame,
    CASE WHEN xVelocity IS NULL OR yVelocity IS NULL THEN NULL ELSE total_velocity END AS tv,
    CASE WHEN xAcceleration IS NULL OR yAcceleration IS NULL THEN NULL ELSE total_acceleration END AS ta,
    heading_change_rate AS hr, angular_velocity AS av,
    LAG(frame, 1) OVER w IS NOT NULL AS p1, LAG(frame, 2) OVER w IS NOT NULL AS p2,
    LEAD(frame, 1) OVER w IS NOT NULL AS n1, LEAD(frame, 2) OVER w IS NOT NULL AS n2
  FROM kinematics WINDOW w AS (PARTITION BY recordingId, trackId ORDER BY frame)
), taps AS (
  SELECT recordingId, trackId, frame,
    tv, CASE WHEN p1 THEN LAG(tv) OVER w ELSE tv END AS tv_p1,
    CASE WHEN p2 THEN LAG(tv, 2) OVER w WHEN p1 THEN LAG(tv) OVER w ELSE tv END AS tv_p2,
    CASE WHEN n1 THEN LEAD(tv) OVER w ELSE tv END AS tv_n1,
    CASE WHEN n2 THEN LEAD(tv, 2) OVER w WHEN n1 THEN LEAD(tv) OVER w ELSE tv END AS tv_n2,
    ta, CASE WHEN p1 THEN LAG(ta) OVER w ELSE ta END AS ta_p1,
    CASE WHEN p2 THEN LAG(ta, 2) OVER w WHEN p1 THEN LAG(ta) OVER w ELSE ta END AS ta_p2,
    CASE WHEN n1 THEN LEAD(ta) OVER w ELSE ta END AS ta_n1,
    CASE WHEN n2 THEN LEAD(ta, 2) OVER w WHEN n1 THEN LEAD(ta) OVER w ELSE ta END AS ta_n2,
    hr, CASE WHEN p1 THEN LAG(hr) OVER w ELSE hr END AS hr_p1,
    CASE WHEN p2 THEN LAG(hr, 2) OVER w WHEN p1 THEN LAG(hr) OVER w ELSE hr END AS hr_p2,
    CASE WHEN n1 THEN LEAD(hr) OVER w ELSE hr END AS hr_n1,
    CASE WHEN n2 THEN LEAD(hr, 2) OVER w WHEN n1 THEN LEAD(hr) OVER w ELSE hr END AS hr_n2,
    av, CASE WHEN p1 THEN LAG(av) OVER w ELSE av END AS av_p1,
    CASE WHEN p2 THEN LAG(av, 2) OVER w WHEN p1 THEN LAG(av) OVER w ELSE av END AS av_p2,
    CASE WHEN n1 THEN LEAD(av) OVER w ELSE av END AS av_n1,
    CASE WHEN n2 THEN LEAD(av, 2) OVER w WHEN n1 THEN LEAD(av) OVER w ELSE av END AS av_n2
  FROM k WINDOW w AS (PARTITION BY recordingId, trackId ORDER BY frame)
)
SELECT recordingId, trackId, frame,
  (-3 * tv_p2 + 12 * tv_p1 + 17 * tv + 12 * tv_n1 - 3 * tv_n2) / 35 AS total_velocity,
  (-3 * ta_p2 + 12 * ta_p1 + 17 * ta + 12 * ta_n1 - 3 * ta_n2) / 35 AS total_acceleration,
  (-3 * hr_p2 + 12 * hr_p1 + 17 * hr + 12 * hr_n1 - 3 * hr_n2) / 35 AS heading_change_rate,
  (-3 * av_p2 + 12 * av_p1 + 17 * av + 12 * av_n1 - 3 * av_n2) / 35 AS angular_velocity
FROM taps
"""

FILTER_MIN_LENGTH_SQL = """
WITH t AS (SELECT DISTINCT recordingId, trackId, frame FROM track_frames),
n AS (SELECT recordingId, trackId, COUNT(*) AS frames FROM t GROUP BY ALL)
SELECT t.recordingId, t.trackId, t.frame, CAST(n.frames AS BIGINT) AS frames
FROM t JOIN n USING (recordingId, trackId) WHERE n.frames >= 10
"""


def _interpolated(column: str) -> str:
    """Value at frame f between the present values p at pf and n at nf."""
    share = f"(f - pf_{column}) / (nf_{column} - pf_{column})"
    if column != "heading":
        line = f"p_{column} + (n_{column} - p_{column}) * {share}"
    else:
        up = f"((n_{column} - p_{column}) % 360 + 360) % 360"
        line = f"((p_{column} + (CASE WHEN {up} > 180 THEN {up} - 360 ELSE {up} END) * {share}) % 360 + 360) % 360"
    return f"CASE WHEN {column} IS NOT NULL THEN {column} ELSE {line} END AS {column}"


FILL_TRACK_GAPS_SQL = f"""
WITH t AS (
  SELECT DISTINCT ON (recordingId, trackId, frame) recordingId, trackId, frame,
    {", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in TRACK_MEASUREMENTS)}
  FROM track_frames
), g AS (
  SELECT recordingId, trackId, CAST(unnest(frames) AS INTEGER) AS f
  FROM (SELECT recordingId, trackId, range(MIN(frame), MAX(frame) + 1) AS frames FROM t GROUP BY recordingId, trackId)
), j AS (
  SELECT g.*, t.frame IS NOT NULL AS observed, {", ".join(TRACK_MEASUREMENTS)}
  FROM g LEFT JOIN t ON t.recordingId = g.recordingId AND t.trackId = g.trackId AND t.frame = g.f
), w AS (
  SELECT *, {", ".join(
      f"LAST_VALUE({c} IGNORE NULLS) OVER p AS p_{c}, FIRST_VALUE({c} IGNORE NULLS) OVER n AS n_{c}, "
      f"MAX(CASE WHEN {c} IS NOT NULL THEN f END) OVER p AS pf_{c}, MIN(CASE WHEN {c} IS NOT NULL THEN f END) OVER n AS nf_{c}"
      for c in TRACK_MEASUREMENTS)}
  FROM j
  WINDOW p AS (PARTITION BY recordingId, trackId ORDER BY f ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         n AS (PARTITION BY recordingId, trackId ORDER BY f ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT recordingId, trackId, f AS frame, observed, {", ".join(map(_interpolated, TRACK_MEASUREMENTS))} FROM w
"""
