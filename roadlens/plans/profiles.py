"""Profiles of the track tables and of the turn labels.

Each public function takes (spark, data_dir) and returns the table behind one
report or plot.  ``*_SQL`` constants are the DuckDB reference of the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.columns import file_id_from_path
from roadlens.operators import profile as P
from roadlens.plans.turns import DISTINCT_TRACKS_SQL, KEY_COLS, labelled_tracks, load_tracks
from roadlens.schema import TURN_LABELS
from roadlens.sources.tables import read_table

NUMERIC_TRACK_COLUMNS = (
    "recordingId", "trackId", "frame", "trackLifetime", "xCenter", "yCenter", "heading",
    "xVelocity", "yVelocity", "xAcceleration", "yAcceleration",
    "lonVelocity", "latVelocity", "lonAcceleration", "latAcceleration",
)
MOTION_COLUMNS = ("xCenter", "yCenter", "heading", "xVelocity", "yVelocity", "xAcceleration", "yAcceleration")
CLASS_STAT_COLUMNS = ("heading_change", "lonVelocity", "latVelocity")
# Bin counts of the class histograms: 50 for heading change, 30 for each motion column.
HISTOGRAM_BINS = {"heading_change": 50, **{c: 30 for c in MOTION_COLUMNS}}


def file_id_per_recording(spark: SparkSession, data_dir: str) -> DataFrame:
    """File id (base name up to the first dot) and row count per (recordingId, source_file)."""
    df = P.file_ids(read_table(spark, data_dir, "track_frames"))
    return df.select("recordingId", "source_file", "file_id", F.col("rows").cast("long").alias("rows"))


def recording_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct (recordingId, trackId) tracks per file id, and overall."""
    return P.recording_overview(read_table(spark, data_dir, "track_frames"))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or NaN counts per column of track_frames and highway_frames, only where above 0."""
    return P.missing_counts(read_table(spark, data_dir, "track_frames"), "track_frames").unionByName(
        P.missing_counts(read_table(spark, data_dir, "highway_frames"), "highway_frames"))


def _distinct_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tracks(spark, data_dir, [c for c in NUMERIC_TRACK_COLUMNS if c not in KEY_COLS])


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, interpolated quartiles and max of the 15 numeric columns."""
    return P.describe(_distinct_numeric(spark, data_dir), NUMERIC_TRACK_COLUMNS, exact=True)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_numeric with quartiles from a quantile sketch (rank error 1e-4 n)."""
    return P.describe(_distinct_numeric(spark, data_dir), NUMERIC_TRACK_COLUMNS, exact=False, accuracy=10000)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames, share and rank per turn label."""
    return P.label_distribution(labelled_tracks(spark, data_dir), "turn_label")


def label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """left_turn, right_turn and straight frame counts per file id.

    Labels are counted per recording, and only that small table is joined to
    the recording's file id, so the long path never travels with every row.
    """
    counts = labelled_tracks(spark, data_dir).groupBy("recordingId", "turn_label").agg(F.count(F.lit(1)).alias("n"))
    files = (read_table(spark, data_dir, "track_frames").select("recordingId", "source_file").distinct()
             .select("recordingId", file_id_from_path("source_file").alias("file_id")))
    per_file = counts.join(files, "recordingId").groupBy("file_id", "turn_label").agg(F.sum("n").alias("n"))
    return P.label_crosstab(per_file, "file_id", "turn_label", TURN_LABELS)


def class_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample std of heading change, lon and lat velocity per turn label."""
    df = labelled_tracks(spark, data_dir, ["lonVelocity", "latVelocity"])
    return P.class_feature_stats(df, "turn_label", CLASS_STAT_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation over complete finite pairs of seven motion columns."""
    return P.correlation_matrix(load_tracks(spark, data_dir, MOTION_COLUMNS), MOTION_COLUMNS)


def anova_f(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA across turn labels of heading change, lon and lat velocity."""
    df = labelled_tracks(spark, data_dir, ["lonVelocity", "latVelocity"])
    return P.anova_f(df, "turn_label", CLASS_STAT_COLUMNS)


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames per (column, bin, turn label) in shared equal-width bins."""
    df = labelled_tracks(spark, data_dir, MOTION_COLUMNS)
    return P.class_histogram(df, "turn_label", HISTOGRAM_BINS)


def label_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn labels counted in 20 exact quantile bins of frame."""
    return P.quantile_timeline(labelled_tracks(spark, data_dir), "frame", "turn_label", 20, exact=True)


def label_timeline_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn labels counted in 20 approximate quantile bins of frame (rank error 1e-4 n)."""
    return P.quantile_timeline(labelled_tracks(spark, data_dir), "frame", "turn_label", 20, exact=False)


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The turn data summary as one long table (section, item, statistic, value).

    Sections: overview (rows and tracks per file), missing (per column),
    describe (per numeric column), class_stats (per turn label) and anova.
    """
    overview = recording_overview(spark, data_dir).select(
        F.lit("overview").alias("section"), F.coalesce("file_id", F.lit("all")).alias("item"),
        F.array(F.struct(F.lit("rows").alias("s"), F.col("rows").cast("double").alias("v")),
                F.struct(F.lit("tracks").alias("s"), F.col("tracks").cast("double").alias("v"))).alias("_sv"))
    missing = P.missing_counts(read_table(spark, data_dir, "track_frames"), "track_frames").select(
        F.lit("missing").alias("section"), F.col("column").alias("item"),
        F.array(F.struct(F.lit("missing").alias("s"), F.col("missing").cast("double").alias("v"))).alias("_sv"))
    stats = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")
    desc = describe_numeric(spark, data_dir).select(
        F.lit("describe").alias("section"), F.col("column").alias("item"),
        F.array(*[F.struct(F.lit(s).alias("s"), F.col(s).cast("double").alias("v")) for s in stats]).alias("_sv"))
    cls_cols = [f"{c}_{s}" for c in CLASS_STAT_COLUMNS for s in ("mean", "std")]
    cls = class_feature_stats(spark, data_dir).select(
        F.lit("class_stats").alias("section"), F.col("turn_label").alias("item"),
        F.array(*[F.struct(F.lit(c).alias("s"), F.col(c).alias("v")) for c in cls_cols]).alias("_sv"))
    an = anova_f(spark, data_dir).select(
        F.lit("anova").alias("section"), F.col("feature").alias("item"),
        F.array(F.struct(F.lit("f").alias("s"), F.col("f").alias("v")),
                F.struct(F.lit("p").alias("s"), F.col("p").alias("v"))).alias("_sv"))
    parts = overview.unionByName(missing).unionByName(desc).unionByName(cls).unionByName(an)
    return parts.select("section", "item", F.explode("_sv").alias("sv")).select(
        "section", "item", F.col("sv.s").alias("statistic"), F.col("sv.v").alias("value"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

FILE_ID_PER_RECORDING_SQL = """
SELECT recordingId, source_file,
  split_part(regexp_replace(source_file, '^.*/', ''), '.', 1) AS file_id,
  CAST(COUNT(*) AS BIGINT) AS rows
FROM track_frames GROUP BY recordingId, source_file
"""

RECORDING_OVERVIEW_SQL = """
WITH f AS (
  SELECT split_part(regexp_replace(source_file, '^.*/', ''), '.', 1) AS file_id, recordingId, trackId
  FROM track_frames
)
SELECT file_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT (recordingId, trackId)) AS BIGINT) AS tracks
FROM f GROUP BY ROLLUP (file_id)
"""


def _missing_sql(table: str, columns: dict[str, bool]) -> str:
    parts = []
    for c, is_double in columns.items():
        cond = f"{c} IS NULL" + (f" OR isnan({c}) OR CAST({c} AS VARCHAR) ILIKE '%nan'" if is_double else "")
        parts.append(f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", "
                     f"CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS missing FROM {table}")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE missing > 0"


_TRACK_TYPES = {c: c not in ("recordingId", "trackId", "frame", "trackLifetime", "source_file")
                for c in (*NUMERIC_TRACK_COLUMNS, "source_file")}
_HIGHWAY_TYPES = {
    "frame": False, "id": False, "x": True, "y": True, "width": True, "height": True, "xVelocity": True,
    "yVelocity": True, "xAcceleration": True, "yAcceleration": True, "frontSightDistance": True,
    "backSightDistance": True, "dhw": True, "thw": True, "ttc": True, "precedingXVelocity": True,
    "precedingId": False, "followingId": False, "leftPrecedingId": False, "leftAlongsideId": False,
    "leftFollowingId": False, "rightPrecedingId": False, "rightAlongsideId": False, "rightFollowingId": False,
    "laneId": False, "source_file": False,
}
MISSING_COUNTS_SQL = (_missing_sql("track_frames", _TRACK_TYPES) + " UNION ALL "
                      + _missing_sql("highway_frames", _HIGHWAY_TYPES))


def _finite_long_sql(columns, source="tracks") -> str:
    parts = [f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value FROM {source}" for c in columns]
    return ("SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE value IS NOT NULL AND NOT isnan(value) "
            "AND abs(value) < 'inf'::DOUBLE")


DESCRIBE_NUMERIC_SQL = f"""
WITH {DISTINCT_TRACKS_SQL}, long AS ({_finite_long_sql(NUMERIC_TRACK_COLUMNS)})
SELECT "column", CAST(COUNT(*) AS BIGINT) AS count, AVG(value) AS mean, STDDEV_SAMP(value) AS std,
  MIN(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
  quantile_cont(value, 0.75) AS q75, MAX(value) AS max
FROM long GROUP BY "column"
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH {DISTINCT_TRACKS_SQL}, c AS (SELECT turn_label, CAST(COUNT(*) AS BIGINT) AS frames FROM labelled GROUP BY 1)
SELECT turn_label, frames, frames / SUM(frames) OVER () AS share,
  CAST(ROW_NUMBER() OVER (ORDER BY frames DESC, turn_label) AS INTEGER) AS rank
FROM c
"""

LABEL_CROSSTAB_SQL = f"""
WITH {DISTINCT_TRACKS_SQL}
SELECT split_part(regexp_replace(source_file, '^.*/', ''), '.', 1) AS file_id,
  CAST(COUNT(*) FILTER (WHERE turn_label = 'left_turn') AS BIGINT) AS left_turn,
  CAST(COUNT(*) FILTER (WHERE turn_label = 'right_turn') AS BIGINT) AS right_turn,
  CAST(COUNT(*) FILTER (WHERE turn_label = 'straight') AS BIGINT) AS straight
FROM labelled GROUP BY 1
"""

CLASS_FEATURE_STATS_SQL = f"""
WITH {DISTINCT_TRACKS_SQL}
SELECT turn_label,
  AVG(heading_change) AS heading_change_mean, STDDEV_SAMP(heading_change) AS heading_change_std,
  AVG(lonVelocity) AS lonVelocity_mean, STDDEV_SAMP(lonVelocity) AS lonVelocity_std,
  AVG(latVelocity) AS latVelocity_mean, STDDEV_SAMP(latVelocity) AS latVelocity_std
FROM labelled GROUP BY turn_label
"""


def _corr_sql() -> str:
    fin = ", ".join(f"CASE WHEN abs({c}) < 'inf'::DOUBLE THEN {c} END AS {c}" for c in MOTION_COLUMNS)
    parts = []
    for a in MOTION_COLUMNS:
        for b in MOTION_COLUMNS:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            corr = (f"CASE WHEN COUNT(*) FILTER (WHERE {both}) < 2 "
                    f"OR STDDEV_POP({a}) FILTER (WHERE {both}) = 0 OR STDDEV_POP({b}) FILTER (WHERE {both}) = 0 "
                    f"THEN NULL ELSE " + ("1.0" if a == b else
                                          f"COVAR_POP({a}, {b}) FILTER (WHERE {both}) / "
                                          f"(STDDEV_POP({a}) FILTER (WHERE {both}) * STDDEV_POP({b}) FILTER (WHERE {both}))")
                    + " END")
            parts.append(f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
                         f"CAST(COUNT(*) FILTER (WHERE {both}) AS BIGINT) AS pairs, {corr} AS corr FROM fin")
    return f"WITH {DISTINCT_TRACKS_SQL}, fin AS (SELECT {fin} FROM tracks) " + " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


def _histogram_sql() -> str:
    parts = []
    for c, b in HISTOGRAM_BINS.items():
        parts.append(f"SELECT '{c}' AS \"column\", {b} AS B, CAST({c} AS DOUBLE) AS value, turn_label FROM labelled")
    return f"""
WITH {DISTINCT_TRACKS_SQL}, long AS (
  SELECT * FROM ({" UNION ALL ".join(parts)}) WHERE value IS NOT NULL AND abs(value) < 'inf'::DOUBLE
), r AS (SELECT "column", MIN(value) AS lo, MAX(value) AS hi FROM long GROUP BY 1),
b AS (
  SELECT l."column", l.turn_label, r.lo, (r.hi - r.lo) / l.B AS w,
    CAST(CASE WHEN r.hi = r.lo THEN 1 ELSE LEAST(FLOOR((l.value - r.lo) / (r.hi - r.lo) * l.B) + 1, l.B) END
         AS INTEGER) AS bin
  FROM long l JOIN r USING ("column")
)
SELECT "column", bin, ANY_VALUE(lo) + (bin - 1) * ANY_VALUE(w) AS lower, ANY_VALUE(lo) + bin * ANY_VALUE(w) AS upper,
  turn_label, CAST(COUNT(*) AS BIGINT) AS frames
FROM b GROUP BY "column", bin, turn_label
"""


CLASS_HISTOGRAM_SQL = _histogram_sql()


def _timeline_sql() -> str:
    probs = ", ".join(str(i / 20) for i in range(21))
    return f"""
WITH {DISTINCT_TRACKS_SQL}, e AS (SELECT quantile_cont(CAST(frame AS DOUBLE), [{probs}]) AS edges FROM labelled),
b AS (
  SELECT l.turn_label, e.edges,
    CAST(1 + len(list_filter(e.edges[2:20], lambda x: x < l.frame)) AS INTEGER) AS bin
  FROM labelled l, e
)
SELECT bin, ANY_VALUE(edges)[bin] AS lower, ANY_VALUE(edges)[bin + 1] AS upper, turn_label,
  CAST(COUNT(*) AS BIGINT) AS frames
FROM b GROUP BY bin, turn_label
"""


LABEL_TIMELINE_SQL = _timeline_sql()
