"""Lane-change labelling and datasets of highway tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.columns import one_hot
from roadlens.operators import labels as L
from roadlens.operators import metrics as M
from roadlens.operators import models as ML
from roadlens.operators import scaling as N
from roadlens.operators import sequences as Q
from roadlens.operators import splits as O
from roadlens.operators.ordering import with_row_index
from roadlens.operators.tracks import distinct_frames, nan_as_null
from roadlens.schema import HIGHWAY_CONTEXT_COLUMNS, HIGHWAY_KEYS, HIGHWAY_MOTION, ORDER
from roadlens.session import materialize, work_dir
from roadlens.sources.tables import read_table

HW_KEY_COLS = [*HIGHWAY_KEYS, ORDER]
# Fixed lane-change class weights: class 0 (no change) 1, classes 1 and 2 weight 2.
LANE_CLASS_WEIGHTS = {0: 1.0, 1: 2.0, 2: 2.0}
MINMAX_COLUMNS = ("xVelocity", "yVelocity", "xAcceleration", "yAcceleration")


def _highway(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "highway_frames")


def lane_change_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: first and last lane and the direction label 0, 1 or 2."""
    df = _highway(spark, data_dir).select(*HW_KEY_COLS, "laneId")
    return L.lane_change_direction(df).select(*HIGHWAY_KEYS, "first_lane", "last_lane", "lane_change")


def lane_change_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: distinct lanes and 1 when more than one (catches a change and return)."""
    return L.lane_change_any(_highway(spark, data_dir).select(*HIGHWAY_KEYS, "laneId"))


def lane_dataset(highway: DataFrame) -> DataFrame:
    """Distinct frames with their vehicle's lane-change label and without the context columns."""
    frames = nan_as_null(distinct_frames(highway, HIGHWAY_KEYS), HIGHWAY_MOTION)
    labelled = L.with_lane_change(frames, HIGHWAY_KEYS)
    return labelled.drop(*HIGHWAY_CONTEXT_COLUMNS).select(*HW_KEY_COLS, *HIGHWAY_MOTION, "lane_change")


def lane_change_dataset(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the lane-labelled frames (context columns dropped) and return the written table."""
    target = path or work_dir(spark, "lane_dataset")
    lane_dataset(_highway(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def offset_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle ids made unique across files by the distinct-id counts of earlier files."""
    return L.offset_ids(_highway(spark, data_dir))


def highway_pool_build(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All highway files as one written table: vehicles numbered 1, 2, 3 ... by file and id, with a lane-change flag.

    The rows and vehicles per file, and overall with a NULL file, are written beside it.
    """
    target = path or work_dir(spark, "highway_pool")
    rows = read_table(spark, data_dir, "highway_files").select(*HW_KEY_COLS, *HIGHWAY_MOTION, "laneId")
    frames = nan_as_null(distinct_frames(rows, HIGHWAY_KEYS), HIGHWAY_MOTION)
    changed = F.coalesce((F.min("laneId") < F.max("laneId")).cast("int"), F.lit(0))
    vehicles = frames.groupBy(*HIGHWAY_KEYS).agg(changed.alias("lane_change"), F.count("*").alias("rows"))
    vehicles = materialize(with_row_index(vehicles, HIGHWAY_KEYS, "pool_id").withColumn("pool_id", F.col("pool_id") + 1),
                           "highway_vehicles")
    pool = frames.join(vehicles, list(HIGHWAY_KEYS)).select(
        "pool_id", *HW_KEY_COLS, *HIGHWAY_MOTION, "lane_change")
    pool.write.mode("overwrite").parquet(f"{target}/frames")
    report = vehicles.rollup("source_file").agg(F.sum("rows").alias("rows"), F.count("*").alias("vehicles"))
    report.write.mode("overwrite").parquet(f"{target}/files")
    return spark.read.parquet(f"{target}/frames")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Velocities and accelerations scaled to [0, 1] over distinct rows."""
    frames = distinct_frames(_highway(spark, data_dir).select(*HW_KEY_COLS, *MINMAX_COLUMNS), HIGHWAY_KEYS)
    stats = N.fit_minmax(frames, MINMAX_COLUMNS)
    return N.apply_minmax(frames, stats, MINMAX_COLUMNS).select(*HW_KEY_COLS, *MINMAX_COLUMNS)


def fixed_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled vehicle with the fixed class weight of its lane-change label."""
    df = lane_change_direction(spark, data_dir)
    return df.select(*HIGHWAY_KEYS, "lane_change", N.fixed_weights("lane_change", LANE_CLASS_WEIGHTS).alias("weight"))


def lane_sequences(dataset: DataFrame) -> DataFrame:
    """One padded, ordered float matrix per labelled vehicle and its one-hot label."""
    labelled = dataset.filter(F.col("lane_change").isNotNull())
    seqs = Q.track_sequences(labelled, HIGHWAY_MOTION, HIGHWAY_KEYS, ORDER, fill=0.0, dtype="float",
                             carry=("lane_change",))
    # Written once, so that finding the longest sequence does not rebuild them.
    padded = Q.pad_sequences(materialize(seqs, "lane_sequences"), len(HIGHWAY_MOTION))
    return padded.select(
        *HIGHWAY_KEYS, "length", "features", one_hot(F.col("lane_change"), 3).alias("label"))


def lane_sequence_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence-model input tensor: padded per-vehicle matrices with one-hot labels."""
    return lane_sequences(lane_dataset(_highway(spark, data_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

HIGHWAY_POOL_BUILD_SQL = f"""
WITH vehicles AS (
  SELECT source_file, id, ROW_NUMBER() OVER (ORDER BY source_file, id) AS pool_id,
    CAST(COUNT(DISTINCT laneId) > 1 AS INTEGER) AS lane_change
  FROM highway_files GROUP BY source_file, id
), frames AS (SELECT DISTINCT ON (source_file, id, frame) * FROM highway_files)
SELECT pool_id, source_file, id, frame, {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in HIGHWAY_MOTION)},
  lane_change
FROM frames JOIN vehicles USING (source_file, id)
"""

LANE_CHANGE_DIRECTION_SQL = """
WITH v AS (
  SELECT source_file, id, arg_min(laneId, frame) AS first_lane, arg_max(laneId, frame) AS last_lane
  FROM highway_frames WHERE laneId IS NOT NULL GROUP BY source_file, id
)
SELECT source_file, id, first_lane, last_lane,
  CAST(CASE WHEN first_lane = last_lane THEN 0
            WHEN first_lane < 3.5 THEN CASE WHEN first_lane > last_lane THEN 1 ELSE 2 END
            ELSE CASE WHEN first_lane > last_lane THEN 2 ELSE 1 END END AS INTEGER) AS lane_change
FROM v
"""

LANE_CHANGE_ANY_SQL = """
SELECT source_file, id, CAST(COUNT(DISTINCT laneId) AS BIGINT) AS lanes,
  CAST(CASE WHEN COUNT(DISTINCT laneId) > 1 THEN 1 ELSE 0 END AS INTEGER) AS lane_change
FROM highway_frames GROUP BY source_file, id
"""


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) OR CAST({c} AS VARCHAR) ILIKE '%nan' THEN NULL ELSE {c} END"


LANE_CHANGE_DATASET_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM highway_frames)
SELECT d.source_file, d.id, d.frame, {", ".join(f"{_nn('d.' + c)} AS {c}" for c in HIGHWAY_MOTION)},
  l.lane_change
FROM d LEFT JOIN ({LANE_CHANGE_DIRECTION_SQL}) l USING (source_file, id)
"""

OFFSET_TRACK_IDS_SQL = """
WITH p AS (SELECT DISTINCT source_file, id FROM highway_frames),
f AS (SELECT source_file, COUNT(*) AS n FROM p GROUP BY 1),
o AS (SELECT source_file, CAST(COALESCE(SUM(n) OVER (ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING
                                                     AND 1 PRECEDING), 0) AS BIGINT) AS "offset" FROM f)
SELECT p.source_file, p.id, o."offset", p.id + o."offset" AS new_id FROM p JOIN o USING (source_file)
"""

MINMAX_SCALE_SQL = f"""
WITH d AS (SELECT DISTINCT source_file, id, frame, {", ".join(f"{_nn(c)} AS {c}" for c in MINMAX_COLUMNS)}
           FROM highway_frames),
s AS (SELECT {", ".join(f"MIN({c}) AS lo_{c}, MAX({c}) AS hi_{c}" for c in MINMAX_COLUMNS)} FROM d)
SELECT source_file, id, frame, {", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
    for c in MINMAX_COLUMNS)}
FROM d, s
"""

FIXED_CLASS_WEIGHTS_SQL = f"""
SELECT source_file, id, lane_change,
  CASE lane_change WHEN 0 THEN 1.0 WHEN 1 THEN 2.0 WHEN 2 THEN 2.0 END AS weight
FROM ({LANE_CHANGE_DIRECTION_SQL})
"""


# ---------------------------------------------------------------------------
# Whole-track lane-change classifier.

def vehicle_features(dataset: DataFrame) -> DataFrame:
    """Per labelled vehicle: mean, std, min, max and last minus first of each motion column."""
    labelled = dataset.filter(F.col("lane_change").isNotNull())
    aggs = []
    for c in HIGHWAY_MOTION:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std"), F.min(c).alias(f"{c}_min"),
                 F.max(c).alias(f"{c}_max"), (F.max_by(c, ORDER) - F.min_by(c, ORDER)).alias(f"{c}_delta")]
    per = labelled.groupBy(*HIGHWAY_KEYS).agg(F.first("lane_change").alias("lane_change"), *aggs)
    return per


def vehicle_feature_columns() -> list[str]:
    return [f"{c}_{s}" for c in HIGHWAY_MOTION for s in ("mean", "std", "min", "max", "delta")]


def train_lane_model(dataset: DataFrame, out_dir: str) -> DataFrame:
    """Split vehicles exactly 80/20 (seed 42), fit a weighted multinomial classifier, report the test set.

    Writes the report, the confusion matrix, the micro F1 over one-hot cells and the model.
    """
    spark = dataset.sparkSession
    feats = vehicle_features(dataset)
    split = O.split_exact(feats, HIGHWAY_KEYS, 0.2, 42)
    cols = vehicle_feature_columns()
    weighted = split.withColumn("weight", N.fixed_weights("lane_change", LANE_CLASS_WEIGHTS))
    data = ML.frame_vectors(weighted, cols).withColumn("label", F.col("lane_change").cast("double"))
    model = ML.fit(ML.logistic("label", "weight", iterations=200, reg=0.01, family="multinomial"),
                   data.filter(F.col("split") == "train"))
    # Scoring sends the model to the tasks.  As loaded it is only its numbers; as fitted it also holds the session.
    ML.save_model(model, f"{out_dir}/model", None, cols, {"kind": "tracks", "classes": [0, 1, 2]})
    model, _, _ = ML.load_model(spark, f"{out_dir}/model")
    scored = ML.score_multiclass(model, data.filter(F.col("split") == "test")).select(
        *HIGHWAY_KEYS, F.col("lane_change").alias("label"), "probs", F.col("prediction").alias("predicted"))
    scored.write.mode("overwrite").parquet(f"{out_dir}/test_scores")
    scored = spark.read.parquet(f"{out_dir}/test_scores").withColumn("model", F.lit("lane"))
    cm = M.confusion_counts(scored, F.array(F.lit(0), F.lit(1), F.lit(2)))
    cm.write.mode("overwrite").parquet(f"{out_dir}/confusion")
    # Every vehicle has one true cell, which is either found or missed.
    M.thresholded_f1(scored).select((F.col("tp") + F.col("fn")).alias("vehicles"), "tp", "fp", "fn", "precision", "recall",
                                    "f1").write.mode("overwrite").parquet(f"{out_dir}/micro_f1")
    report = M.per_class_report(cm).filter(F.col("class").isin("0", "1", "2"))
    report = report.select(F.col("class").try_cast("int").alias("class"), "precision", "recall", "f1", "support")
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def lane_change_training(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Test precision, recall, F1 and support per lane-change class of the whole-track classifier."""
    out_dir = path or work_dir(spark, "lane_model")
    dataset = lane_change_dataset(spark, data_dir, f"{out_dir}/dataset")
    return train_lane_model(dataset, out_dir)


def lane_test_micro_f1(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The micro F1 that training the lane-change model writes beside its report, over one-hot cells of the test vehicles."""
    out_dir = path or work_dir(spark, "lane_model")
    lane_change_training(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/micro_f1")


def lane_unseen_files(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Train on the first 80 % of the pooled highway files and report each of the others, per file and class.

    The classifier tells vehicles that change lanes (weight 3) from those that do
    not.  The report and the model are written.  With a single file there is
    nothing to train on, and the report is empty.
    """
    out_dir = path or work_dir(spark, "unseen_files")
    pool = highway_pool_build(spark, data_dir, f"{out_dir}/pool")
    files = with_row_index(pool.select("source_file").distinct(), ["source_file"], "file_no")
    n = files.count()
    first_test = n - -(-n // 5)  # the last fifth, rounded up
    cols = vehicle_feature_columns()
    vehicles = vehicle_features(pool).join(files, "source_file").withColumns({
        "label": F.col("lane_change").cast("double"), "weight": N.fixed_weights("lane_change", {0: 1.0, 1: 3.0})})
    data = materialize(ML.frame_vectors(vehicles, cols), "lane_vehicles")
    if first_test < 1:
        return spark.createDataFrame([], "source_file string, class int, precision double, recall double, f1 double, support long")
    model = ML.fit(ML.boosted_trees(iterations=30, depth=4), data.filter(F.col("file_no") < first_test))
    ML.save_model(model, f"{out_dir}/model", None, cols, {"kind": "tracks", "classes": [0, 1]})
    scored = ML.score(model, data.filter(F.col("file_no") >= first_test)).withColumn("label", F.col("lane_change"))
    cells = M.confusion_counts(scored, F.array(F.lit(0), F.lit(1)), "source_file", pred="prediction")
    report = M.per_class_report(cells, "source_file", pred="prediction").filter(F.col("class").isin("0", "1"))
    report.select("source_file", F.col("class").try_cast("int").alias("class"), "precision", "recall", "f1",
                  "support").write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")
