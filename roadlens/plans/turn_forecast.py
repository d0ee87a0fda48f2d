"""A model that warns of a turn up to one second before it begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.operators import models as ML
from roadlens.operators import scaling as N
from roadlens.operators import tracks as T
from roadlens.plans.turns import load_tracks
from roadlens.schema import ORDER, TRACK_KEYS
from roadlens.session import materialize, work_dir

WINDOW = 10
HORIZON = 25  # frames in one second
PAST = 50     # rows that the slower averages look back on

# What is known of a row when it is recorded.  Centred means and smoothed columns would show the rows after it.
SIGNALS = ("turning", "total_velocity", "total_acceleration", "lonAcceleration", "latVelocity", "latAcceleration", "curvature")
FEATURES = tuple(f"{s}_{kind}" for s in SIGNALS for kind in ("last", "mean", "std", "max", "past"))


def forecast_windows(frames: DataFrame) -> DataFrame:
    """The runs of ten rows without a turn: features, last frame, and ``lead``, the frames until the next turn.

    ``lead`` is NULL without a turn within the horizon.  Such a window is left out if its track ends
    before the horizon does, as nobody knows what came next.
    """
    track = Window.partitionBy(*TRACK_KEYS)
    ordered = track.orderBy(ORDER)
    window, past = ordered.rowsBetween(1 - WINDOW, 0), ordered.rowsBetween(1 - PAST, 0)
    later = track.orderBy(F.desc(ORDER)).rowsBetween(Window.unboundedPreceding, -1)

    rows = T.trajectory_features(T.kinematic_features(T.label_turns(frames, wrap=True)))
    rows = rows.withColumn("turning", F.abs("heading_change"))
    stats = {}
    for s in SIGNALS:
        stats |= {f"{s}_last": F.col(s), f"{s}_mean": F.avg(s).over(window), f"{s}_std": F.stddev_pop(s).over(window),
                  f"{s}_max": F.max(F.abs(s)).over(window), f"{s}_past": F.avg(s).over(past)}
    next_turn = F.min(F.when(F.col("turn_binary") == 1, F.col(ORDER))).over(later)
    rows = rows.withColumns(stats | {
        "_rows": F.count("*").over(window), "_turns": F.sum("turn_binary").over(window),
        "_end": F.max(ORDER).over(track), "_wait": next_turn - F.col(ORDER)})
    rows = rows.filter((F.col("_rows") == WINDOW) & (F.col("_turns") == 0))
    rows = rows.withColumn("lead", F.when(F.col("_wait") <= HORIZON, F.col("_wait")).cast("int"))
    known = F.col("lead").isNotNull() | (F.col("_end") - F.col(ORDER) >= HORIZON)
    return rows.filter(known).select(*TRACK_KEYS, F.col(ORDER).alias("end_frame"), "lead",
                                     F.col("lead").isNotNull().cast("int").alias("label"), *FEATURES)


def train_forecast(windows: DataFrame, out_dir: str) -> str:
    """Fit scaling, class weights and boosted trees on ``windows``, save them together, and return their path."""
    stats = N.load_stats(windows.sparkSession, N.save_stats(N.fit_standard(windows, FEATURES), f"{out_dir}/scaler"))
    weighted = N.attach_weights(windows, N.balanced_weights(windows, "label"), "label")
    vectors = ML.frame_vectors(N.apply_standard(weighted, stats, FEATURES), FEATURES)
    model = ML.fit(ML.boosted_trees(iterations=20, depth=4), vectors.select("label", "weight", ML.FEATURES))
    return ML.save_model(model, f"{out_dir}/model", stats, FEATURES, {"kind": "turn forecast", "horizon": HORIZON})


def warn(windows: DataFrame, model_path: str) -> DataFrame:
    """Score windows with a saved forecast model; prediction 1 is a warning."""
    model, stats, meta = ML.load_model(windows.sparkSession, model_path)
    order = meta["feature_order"]
    return ML.score(model, ML.frame_vectors(N.apply_standard(windows, stats, order), order))


def turn_forecast(spark: SparkSession, data_dir: str, test_recording: int = 7, path: str | None = None) -> DataFrame:
    """Windows and warnings per lead time in a recording that the model never saw; a NULL lead means no turn came."""
    columns = ["xCenter", "yCenter", "heading", "xVelocity", "yVelocity", "xAcceleration", "yAcceleration",
               "lonAcceleration", "latVelocity", "latAcceleration"]
    windows = materialize(forecast_windows(load_tracks(spark, data_dir, columns)), "forecast_windows")
    model = train_forecast(windows.filter(F.col("recordingId") != test_recording), path or work_dir(spark, "turn_forecast"))
    warned = warn(windows.filter(F.col("recordingId") == test_recording), model)
    return warned.groupBy("lead").agg(F.count("*").alias("windows"), F.sum("prediction").alias("warnings"))
