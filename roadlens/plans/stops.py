"""Stop-before-pedestrian workload: annotations, frame labels, chronological splits,
scaling and the tumbling-block training table."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import finite_or_null
from roadlens.operators import labels as L
from roadlens.operators import metrics as M
from roadlens.operators import models as ML
from roadlens.operators import scaling as N
from roadlens.operators import smote as SM
from roadlens.operators import sequences as Q
from roadlens.operators import splits as O
from roadlens.operators.tracks import distinct_frames, nan_as_null, turn_segments
from roadlens.plans.turns import DISTINCT_TRACKS_SQL, KEY_COLS, load_tracks
from roadlens.schema import ORDER, STOP_FEATURES, TRACK_COLUMNS, TRACK_KEYS, TRACK_MEASUREMENTS
from roadlens.session import work_dir
from roadlens.sources.tables import read_table

CHRONO_ORDER = ("frame", "recordingId", "trackId")
ROBUST_COLUMNS = ("lonVelocity", "latVelocity", "lonAcceleration", "latAcceleration")
STOP_LABEL = "stopped_before_pedestrian"


def expand_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per track id listed in each stop_book row, with its interval."""
    book = read_table(spark, data_dir, "stop_book")
    return L.expand_annotations(book).select("recordingId", "trackId", "initial_frame", "ending_frame")


def label_stops(tracks: DataFrame, book: DataFrame) -> DataFrame:
    """Add stopped_before_pedestrian to every track row (row count kept)."""
    return L.label_intervals(tracks, L.expand_annotations(book), STOP_LABEL)


def stop_label_build(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Label every track_frames row, write the labelled table with all input columns, return it."""
    tracks = read_table(spark, data_dir, "track_frames").select(*TRACK_COLUMNS)
    labelled = label_stops(tracks, read_table(spark, data_dir, "stop_book"))
    target = path or work_dir(spark, "stop_labels")
    labelled.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*KEY_COLS, STOP_LABEL)


def _labelled_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct frames with NaN as NULL and the stop label."""
    tracks = load_tracks(spark, data_dir, TRACK_MEASUREMENTS)
    return label_stops(tracks, read_table(spark, data_dir, "stop_book"))


def tumbling_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint 10-frame blocks per track of unscaled stop features, labelled by their first frame."""
    # The label join keeps the rows clustered on the track keys, so the block window needs no further shuffle.
    return Q.tumbling_blocks(_labelled_distinct(spark, data_dir), STOP_FEATURES, STOP_LABEL, 10)


def stop_book_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct annotated id and interval: how often it is listed, how many frames it marks, or why none."""
    interval = ["recordingId", "item", "initial_frame", "ending_frame"]
    items = read_table(spark, data_dir, "stop_book").withColumn("item", F.explode(F.split("trackId", ",")))
    items = items.withColumn("item", F.regexp_replace("item", r"^[ \t\r\n]+|[ \t\r\n]+$", "")).filter("item <> ''")
    listed = (items.groupBy(*interval).agg(F.count("*").alias("listed"))
              .withColumn("_id", F.when(F.col("item").rlike(L.WHOLE_NUMBER), F.col("item").try_cast("long"))))
    frames = read_table(spark, data_dir, "track_frames").select(*KEY_COLS).distinct()
    tracks = frames.select("recordingId", F.col("trackId").alias("_id")).distinct().withColumn("_known", F.lit(True))
    inside = (listed.filter("ending_frame >= initial_frame")
              .join(frames.withColumnRenamed("trackId", "_id"), ["recordingId", "_id"])
              .filter(F.col("frame").between(F.col("initial_frame"), F.col("ending_frame")))
              .groupBy(*interval).agg(F.count("*").alias("frames")))
    problem = (F.when(~F.col("item").rlike(L.WHOLE_NUMBER), "bad_id").when(F.col("ending_frame").isNull(), "no_end")
               .when(F.col("ending_frame") < F.col("initial_frame"), "reversed").when(F.col("_known").isNull(), "no_track")
               .when(F.col("frames").isNull(), "no_frame"))
    return (listed.join(tracks, ["recordingId", "_id"], "left").join(inside, interval, "left")
            .select(*interval, "listed", F.coalesce("frames", F.lit(0)).cast("long").alias("frames"), problem.alias("problem")))


def find_stop_episodes(labelled: DataFrame, approach_frames: int = 125) -> DataFrame:
    """One row per run of labelled frames of a track: its length, lowest speed, and highest speed just before it.

    ``labelled`` holds one row per track and frame.  The look back runs only over tracks with a stop.
    """
    track = Window.partitionBy(*TRACK_KEYS)
    before = track.orderBy(ORDER).rangeBetween(-approach_frames, -1)
    rows = labelled.withColumn("_stops", F.max(STOP_LABEL).over(track)).filter("_stops = 1")
    rows = turn_segments(rows.withColumn("_speed", finite_or_null("lonVelocity")), STOP_LABEL, "_run")
    rows = rows.withColumn("_approach", F.max("_speed").over(before)).filter(F.col(STOP_LABEL) == 1)
    return rows.groupBy(*TRACK_KEYS, "_run").agg(
        F.min(ORDER).alias("start_frame"), F.max(ORDER).alias("end_frame"), F.count("*").alias("frames"),
        F.min("_speed").alias("lowest_speed"), F.min_by("_approach", ORDER).alias("approach_speed")).drop("_run")


def stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stop before a pedestrian as one event: how long it took, how fast the vehicle came, whether it stood."""
    tracks = load_tracks(spark, data_dir, ["lonVelocity"])
    return find_stop_episodes(label_stops(tracks, read_table(spark, data_dir, "stop_book")))


def chronological(spark: SparkSession, data_dir: str, columns=TRACK_MEASUREMENTS) -> DataFrame:
    """Distinct frames with split = train for the earliest 80 % by (frame, recordingId, trackId)."""
    return O.split_chronological(load_tracks(spark, data_dir, columns), CHRONO_ORDER)


def split_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level chronological 80/20 split."""
    return chronological(spark, data_dir, []).select(*KEY_COLS, "split")


def split_validation_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 20 % of the chronological training rows flagged as validation."""
    train = chronological(spark, data_dir, []).filter(F.col("split") == "train")
    return O.validation_tail(train, CHRONO_ORDER).select(*KEY_COLS, "is_validation")


def standard_scaled(rows: DataFrame, columns=STOP_FEATURES, stats_path: str | None = None) -> DataFrame:
    """Fit mean / population std on the train rows and scale all rows; optionally save the statistics."""
    stats = N.fit_standard(rows.filter(F.col("split") == "train"), columns)
    if stats_path:
        N.save_stats(stats, stats_path)
        stats = N.load_stats(rows.sparkSession, stats_path)
    return N.apply_standard(rows, stats, columns)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stop features standardised with train statistics (saved beside the output)."""
    rows = chronological(spark, data_dir, STOP_FEATURES)
    out = standard_scaled(rows, STOP_FEATURES, work_dir(spark, "standard_stats"))
    return out.select(*KEY_COLS, "split", *STOP_FEATURES)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lon/lat velocity and acceleration scaled by train median and IQR (saved beside the output)."""
    rows = chronological(spark, data_dir, ROBUST_COLUMNS)
    stats = N.fit_robust(rows.filter(F.col("split") == "train"), ROBUST_COLUMNS, exact=True)
    path = N.save_stats(stats, work_dir(spark, "robust_stats"))
    out = N.apply_robust(rows, N.load_stats(spark, path), ROBUST_COLUMNS)
    return out.select(*KEY_COLS, "split", *ROBUST_COLUMNS)


def robust_scale_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling statistics from quantile sketches (rank error 1e-4 m)."""
    rows = chronological(spark, data_dir, ROBUST_COLUMNS).filter(F.col("split") == "train")
    return N.fit_robust(rows, ROBUST_COLUMNS, exact=False, accuracy=10000).select(
        "column", "q25", "median", "q75", "iqr")


def training_blocks(labelled: DataFrame, stats_path: str | None = None) -> DataFrame:
    """Chronological split, standard scaling with train statistics, tumbling blocks per track and
    split, and balanced block weights per split."""
    rows = O.split_chronological(labelled, CHRONO_ORDER)
    scaled = standard_scaled(rows, STOP_FEATURES, stats_path)
    blocks = Q.tumbling_blocks(scaled, STOP_FEATURES, STOP_LABEL, 10,
                               keys=(*TRACK_KEYS, "split"))
    counts = blocks.groupBy("split", "label").agg(F.count(F.lit(1)).alias("_nl"))
    totals = counts.groupBy("split").agg(F.sum("_nl").alias("_n"), F.count(F.lit(1)).alias("_k"))
    # One row per (split, label): at most four rows.
    weights = counts.join(totals, "split").select(
        "split", "label", (F.col("_n") / (F.col("_k") * F.col("_nl"))).alias("weight"))
    return blocks.join(F.broadcast(weights), ["split", "label"]).select(
        "split", *TRACK_KEYS, "start_frame", "features", "label", "weight")


def stop_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled 10-frame tumbling blocks with chronological split and balanced weights."""
    return training_blocks(_labelled_distinct(spark, data_dir), work_dir(spark, "stop_scaler"))


def split_by_recording(spark: SparkSession, data_dir: str, test_recordings=(7,)) -> DataFrame:
    """Tracks split by recording: the named test recordings against all others."""
    tracks = load_tracks(spark, data_dir, []).groupBy(*TRACK_KEYS).agg(F.count(F.lit(1)).cast("long").alias("frames"))
    out = tracks.withColumn("split", F.when(F.col("recordingId").isin(list(test_recordings)), "test")
                            .otherwise("train"))
    return out.select(*TRACK_KEYS, "frames", "split")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

STOP_BOOK_AUDIT_SQL = r"""
WITH items AS (
  SELECT recordingId, initial_frame, ending_frame,
    regexp_replace(unnest(string_split(trackId, ',')), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS item
  FROM stop_book
), listed AS (
  SELECT recordingId, item, initial_frame, ending_frame, COUNT(*) AS listed FROM items WHERE item <> '' GROUP BY ALL
), counted AS (
  SELECT l.*, regexp_full_match(item, '[0-9]+') AS is_id,
    (SELECT COUNT(*) FROM track_frames t WHERE t.recordingId = l.recordingId AND t.trackId = TRY_CAST(item AS BIGINT)) AS rows,
    (SELECT COUNT(DISTINCT frame) FROM track_frames t WHERE t.recordingId = l.recordingId
       AND t.trackId = TRY_CAST(item AS BIGINT) AND t.frame BETWEEN l.initial_frame AND l.ending_frame) AS inside
  FROM listed l
)
SELECT recordingId, item, initial_frame, ending_frame, listed,
  CASE WHEN is_id THEN inside ELSE 0 END AS frames,
  CASE WHEN NOT is_id THEN 'bad_id' WHEN ending_frame IS NULL THEN 'no_end' WHEN ending_frame < initial_frame THEN 'reversed'
       WHEN rows = 0 THEN 'no_track' WHEN inside = 0 THEN 'no_frame' END AS problem
FROM counted
"""

EXPAND_ANNOTATIONS_SQL = """
WITH items AS (
  SELECT recordingId, trim(unnest(string_split(trackId, ','))) AS item, initial_frame, ending_frame
  FROM stop_book
)
SELECT recordingId, CAST(item AS BIGINT) AS trackId, initial_frame, ending_frame
FROM items WHERE regexp_full_match(item, '[0-9]+')
"""

STOP_LABEL_BUILD_SQL = f"""
WITH b AS ({EXPAND_ANNOTATIONS_SQL})
SELECT t.recordingId, t.trackId, t.frame,
  CASE WHEN EXISTS (SELECT 1 FROM b WHERE b.recordingId = t.recordingId AND b.trackId = t.trackId
                    AND b.initial_frame <= t.frame AND t.frame <= b.ending_frame) THEN 1 ELSE 0 END
    AS stopped_before_pedestrian
FROM track_frames t
"""

STOP_EPISODES_SQL = f"""
WITH l AS (
  SELECT DISTINCT ON (recordingId, trackId, frame) s.*, CASE WHEN isfinite(lonVelocity) THEN lonVelocity END AS speed
  FROM ({STOP_LABEL_BUILD_SQL}) s JOIN track_frames USING (recordingId, trackId, frame)
), runs AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY recordingId, trackId ORDER BY frame)
    - ROW_NUMBER() OVER (PARTITION BY recordingId, trackId, stopped_before_pedestrian ORDER BY frame) AS run
  FROM l
), e AS (
  SELECT recordingId, trackId, MIN(frame) AS start_frame, MAX(frame) AS end_frame, COUNT(*) AS frames, MIN(speed) AS lowest_speed
  FROM runs WHERE stopped_before_pedestrian = 1 GROUP BY recordingId, trackId, run
)
SELECT e.*, (SELECT MAX(speed) FROM l WHERE l.recordingId = e.recordingId AND l.trackId = e.trackId
             AND l.frame BETWEEN e.start_frame - 125 AND e.start_frame - 1) AS approach_speed
FROM e
"""

SPLIT_CHRONOLOGICAL_SQL = """
WITH d AS (SELECT DISTINCT recordingId, trackId, frame FROM track_frames),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY frame, recordingId, trackId) - 1 AS rk, COUNT(*) OVER () AS n FROM d)
SELECT recordingId, trackId, frame, CASE WHEN rk < FLOOR(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r
"""

SPLIT_VALIDATION_TAIL_SQL = """
WITH d AS (SELECT DISTINCT recordingId, trackId, frame FROM track_frames),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY frame, recordingId, trackId) - 1 AS rk, COUNT(*) OVER () AS n FROM d),
t AS (SELECT *, COUNT(*) OVER () AS m FROM r WHERE rk < FLOOR(0.8 * n))
SELECT recordingId, trackId, frame, rk >= m - CEIL(0.2 * m) AS is_validation FROM t
"""


def _scaled_sql(columns, fit: str, apply: str) -> str:
    fin = ", ".join(f"CASE WHEN abs({c}) < 'inf'::DOUBLE THEN {c} END AS {c}" for c in columns)
    return f"""
WITH {DISTINCT_TRACKS_SQL}, f AS (SELECT recordingId, trackId, frame, {fin} FROM tracks),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY frame, recordingId, trackId) - 1 AS rk, COUNT(*) OVER () AS n FROM f),
s AS (SELECT *, CASE WHEN rk < FLOOR(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r),
st AS (SELECT {", ".join(fit.format(c=c) for c in columns)} FROM s WHERE split = 'train')
SELECT recordingId, trackId, frame, split, {", ".join(apply.format(c=c) for c in columns)} FROM s, st
"""


STANDARD_SCALE_SQL = _scaled_sql(
    STOP_FEATURES,
    "AVG({c}) AS m_{c}, CASE WHEN STDDEV_POP({c}) = 0 THEN 1 ELSE STDDEV_POP({c}) END AS s_{c}",
    "({c} - m_{c}) / s_{c} AS {c}")

ROBUST_SCALE_SQL = _scaled_sql(
    ROBUST_COLUMNS,
    "quantile_cont({c}, 0.5) AS m_{c}, CASE WHEN quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) = 0 THEN 1 "
    "ELSE quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END AS s_{c}",
    "({c} - m_{c}) / s_{c} AS {c}")

SPLIT_BY_RECORDING_SQL = """
SELECT recordingId, trackId, CAST(COUNT(DISTINCT frame) AS BIGINT) AS frames,
  CASE WHEN recordingId = 7 THEN 'test' ELSE 'train' END AS split
FROM track_frames GROUP BY recordingId, trackId
"""


# ---------------------------------------------------------------------------
# Oversampling and the stop model.

def _train_block_vectors(blocks: DataFrame) -> DataFrame:
    """Train blocks flattened in row order to one vector of 100 values, NULL as 0."""
    flat = F.transform(F.flatten("features"), lambda v: F.coalesce(v, F.lit(0.0)))
    return blocks.filter(F.col("split") == "train").select("label", flat.alias("features"))


def _stored_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop training table, written once so that oversampling reads it instead of rebuilding it."""
    path = work_dir(spark, "stop_blocks")
    stop_training_table(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train blocks plus synthetic minority blocks from exact 5-nearest neighbours, classes equal."""
    blocks = _stored_blocks(spark, data_dir)
    return SM.oversample(_train_block_vectors(blocks), "label", "features", k=5, seed=42, exact=True)


def smote_oversample_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As smote_oversample with near neighbours from even blocks along random directions (approximate)."""
    blocks = _stored_blocks(spark, data_dir)
    return SM.oversample(_train_block_vectors(blocks), "label", "features", k=5, seed=42, exact=False)


def train_stop_model(labelled: DataFrame, out_dir: str) -> DataFrame:
    """Blocks, SMOTE on train only, boosted trees, and the test report per class.

    Writes the report, the confusion matrix and the ROC curve with its area of the
    test blocks, and the model with its scaling statistics.
    """
    spark = labelled.sparkSession
    stats_path = f"{out_dir}/scaler"
    blocks = training_blocks(labelled, stats_path)
    blocks.write.mode("overwrite").parquet(f"{out_dir}/blocks")
    blocks = spark.read.parquet(f"{out_dir}/blocks")
    train = SM.oversample(_train_block_vectors(blocks), "label", "features", k=5, seed=42, exact=True)
    model = ML.fit(ML.boosted_trees("label", None, iterations=30, depth=4),
                   train.withColumn(ML.FEATURES, array_to_vector("features")))
    test = blocks.filter(F.col("split") == "test")
    scored = ML.score(model, ML.window_vectors(test)).select(*TRACK_KEYS, "start_frame", "label", "score",
                                                             "prediction")
    scored.write.mode("overwrite").parquet(f"{out_dir}/test_scores")
    scored = spark.read.parquet(f"{out_dir}/test_scores").withColumn("model", F.lit("stop"))
    cm = M.confusion_counts(scored.withColumnRenamed("prediction", "predicted"), F.array(F.lit(0), F.lit(1)))
    cm.write.mode("overwrite").parquet(f"{out_dir}/confusion")
    M.roc_with_counts(M.score_groups(scored)).write.mode("overwrite").parquet(f"{out_dir}/roc_curve")
    ML.save_model(model, f"{out_dir}/model", N.load_stats(spark, stats_path), STOP_FEATURES, {"kind": "blocks"})
    report = M.per_class_report(cm).filter(F.col("class").isin("0", "1"))
    report = report.select(F.col("class").try_cast("int").alias("class"), "precision", "recall", "f1", "support")
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def stop_model_training(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Test precision, recall, F1 and support per class of the stop-before-pedestrian model."""
    out_dir = path or work_dir(spark, "stop_model")
    stop_label_build(spark, data_dir, f"{out_dir}/labelled")
    labelled = spark.read.parquet(f"{out_dir}/labelled").select(*KEY_COLS, *TRACK_MEASUREMENTS, STOP_LABEL)
    rows = nan_as_null(distinct_frames(labelled), TRACK_MEASUREMENTS)
    return train_stop_model(rows, out_dir)


def stop_test_curve(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The ROC curve that training the stop model writes beside its report: counts, rates and area on the test blocks."""
    out_dir = path or work_dir(spark, "stop_model")
    stop_model_training(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/roc_curve")
