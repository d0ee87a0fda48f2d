"""The turn workload end to end: labelled dataset, features, windows, models and scoring.

turn_dataset_build writes train and test tables; turn_feature_build starts
from them and writes scaled tables and the scaling statistics; the model jobs
start from the scaled tables.  Each job returns the table its step produces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import file_id_from_path
from roadlens.operators import metrics as M
from roadlens.operators import models as ML
from roadlens.operators import scaling as N
from roadlens.operators import sequences as Q
from roadlens.operators import splits as O
from roadlens.operators import tracks as T
from roadlens.plans.turns import KEY_COLS, labelled_tracks, load_tracks
from roadlens.schema import ORDER, TRACK_KEYS, TRACK_MEASUREMENTS, TURN_FEATURES
from roadlens.session import work_dir
from roadlens.sources.tables import read_table

WINDOW_FEATURES = ("xVelocity", "yVelocity", "heading_change")
SEED = 42
WINDOWS_PER_TASK = 400_000


# ---------------------------------------------------------------------------
# Splits and weights of tracks.

def _track_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tracks(spark, data_dir, []).groupBy(*TRACK_KEYS).agg(F.count(F.lit(1)).cast("long").alias("frames"))


def split_tracks_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly ceil(20 %) of the tracks are test, chosen by a seeded hash ranking."""
    return O.split_exact(_track_units(spark, data_dir), TRACK_KEYS, 0.2, SEED).select(*TRACK_KEYS, "frames", "split")


def split_tracks_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track is test when its seeded hash falls below 0.2, independently of all others."""
    return O.split_hashed(_track_units(spark, data_dir), TRACK_KEYS, 0.2, SEED).select(*TRACK_KEYS, "frames", "split")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights of the per-frame turn flag; the tree variant weights positives only."""
    w = N.balanced_weights(labelled_tracks(spark, data_dir), "turn_binary")
    return w.select(F.col("turn_binary").cast("int").alias("class"), "frames", "weight",
                    F.when(F.col("turn_binary") == 1, F.col("weight")).otherwise(F.lit(1.0)).alias("tree_weight"))


# ---------------------------------------------------------------------------
# Windows over labelled tracks.

def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-frame windows at strides 1 and 2 of [xVelocity, yVelocity, heading_change], last-frame label."""
    df = labelled_tracks(spark, data_dir, ["xVelocity", "yVelocity"])
    return Q.multi_stride_windows(df, WINDOW_FEATURES, "turn_binary", 10, (1, 2))


def _smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    df = load_tracks(spark, data_dir, ["heading", "xVelocity", "yVelocity"])
    return T.smooth_turns(T.heading_change(df))


def smoothed_turn_windows(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Stride-2 windows of usable tracks (10+ frames), labelled by the smoothed turn flag of the last frame.

    The counts of :func:`sequence_summary` are written to ``report_path``.
    """
    report = report_path or work_dir(spark, "smoothed_windows_report")
    sequence_summary(spark, data_dir).write.mode("overwrite").parquet(report)
    df = T.filter_min_length(_smoothed(spark, data_dir), 10)
    return Q.sliding_windows(df, WINDOW_FEATURES, "is_turning", 10, 2).select(
        *TRACK_KEYS, "end_frame", "features", "label")


def sequence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames, turning frames, tracks, usable tracks, windows and turning windows in one row.

    Window counts come from per-track row numbers, without building the windows.
    """
    w = Window.partitionBy(*TRACK_KEYS).orderBy(ORDER)
    df = T.track_length(_smoothed(spark, data_dir)).withColumn("_rn", F.row_number().over(w))
    is_window_end = (F.col("frames") >= 10) & (F.col("_rn") >= 10) & ((F.col("_rn") - 10) % 2 == 0)
    per_track = df.groupBy(*TRACK_KEYS).agg(
        F.count(F.lit(1)).alias("m"), F.sum("is_turning").alias("turning"),
        F.count_if(is_window_end).alias("windows"), F.count_if(is_window_end & (F.col("is_turning") == 1)).alias("tw"))
    agg = per_track.agg(
        F.sum("m").cast("long").alias("frames"), F.sum("turning").cast("long").alias("turn_frames"),
        F.count(F.lit(1)).cast("long").alias("tracks"), F.count_if(F.col("m") >= 10).cast("long").alias("usable_tracks"),
        F.sum("windows").cast("long").alias("windows"), F.sum("tw").cast("long").alias("turn_windows"))
    return agg.select("frames", "turn_frames", (F.col("turn_frames") / F.col("frames")).alias("turn_rate"),
                      "tracks", "usable_tracks", "windows", "turn_windows",
                      F.try_divide(F.col("turn_windows"), F.col("windows")).cast("double").alias("window_turn_rate"))


# ---------------------------------------------------------------------------
# Dataset and features.

@dataclass
class TurnDataset:
    labelled: DataFrame
    train_path: str
    test_path: str
    report_path: str


def build_turn_dataset(tracks: DataFrame, out_dir: str) -> TurnDataset:
    """Label turns per track, split tracks exactly 80/20, write train and test tables and a label report.

    Heading changes are computed on the original doubles; the stored tables
    keep frame and trackLifetime as int and the measurements as float.
    """
    cols = ("trackLifetime", *TRACK_MEASUREMENTS)
    frames = T.nan_as_null(T.distinct_frames(tracks.select(*KEY_COLS, *cols), rows=tracks.count()), TRACK_MEASUREMENTS)
    labelled = T.label_turns(frames)
    files = (tracks.select("recordingId", "source_file").distinct()
             .withColumn("file_id", file_id_from_path("source_file")))
    units = labelled.select(*TRACK_KEYS).distinct()
    split = O.split_exact(units, TRACK_KEYS, 0.2, SEED)
    full = labelled.join(split, list(TRACK_KEYS)).join(files, "recordingId")
    stored = full.withColumns({**{c: F.col(c).cast("float") for c in TRACK_MEASUREMENTS},
                               "frame": F.col("frame").cast("int"), "trackLifetime": F.col("trackLifetime").cast("int")})
    tables, report_path = f"{out_dir}/tables", f"{out_dir}/label_report"
    stored.write.mode("overwrite").partitionBy("split").parquet(tables)
    train_path, test_path = f"{tables}/split=train", f"{tables}/split=test"
    # Label counts per split and file; totals per split or per file are sums of its rows.
    written = full.sparkSession.read.parquet(tables)
    report = written.groupBy("split", "file_id", "turn_label").agg(F.count(F.lit(1)).cast("long").alias("frames"))
    report.write.mode("overwrite").parquet(report_path)
    return TurnDataset(full, train_path, test_path, report_path)


def turn_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled frames with file id and an exact 80/20 track split; train and test tables are written."""
    ds = build_turn_dataset(read_table(spark, data_dir, "track_frames"), work_dir(spark, "turn_dataset"))
    return ds.labelled.select(*KEY_COLS, "file_id", "heading", "heading_change", "turn_label", "turn_binary", "split")


@dataclass
class TurnFeatures:
    scaled: DataFrame
    unscaled: DataFrame
    stats: DataFrame
    stats_path: str
    train_path: str
    test_path: str


def engineer_split(spark: SparkSession, train_path: str, test_path: str) -> DataFrame:
    """Read the stored train and test tables and derive the 16 unscaled turn features per track."""
    train = spark.read.parquet(train_path).withColumn("split", F.lit("train"))
    test = spark.read.parquet(test_path).withColumn("split", F.lit("test"))
    rows = train.unionByName(test).select(*KEY_COLS, "split", "turn_binary", "heading_change",
                                          *[F.col(c).cast("double").alias(c) for c in TRACK_MEASUREMENTS])
    feats = T.engineer_turn_features(T.distinct_frames(rows, rows=rows.count()))
    return feats.select(*KEY_COLS, "split", "turn_binary", *TURN_FEATURES)


def build_turn_features(spark: SparkSession, ds: TurnDataset, out_dir: str) -> TurnFeatures:
    """Features from the stored tables, robust-scaled with train statistics; stats and tables are written."""
    unscaled = engineer_split(spark, ds.train_path, ds.test_path)
    unscaled.write.mode("overwrite").parquet(f"{out_dir}/unscaled")
    unscaled = spark.read.parquet(f"{out_dir}/unscaled")
    stats = N.fit_robust(unscaled.filter(F.col("split") == "train"), TURN_FEATURES, exact=True)
    stats_path = N.save_stats(stats, f"{out_dir}/robust_stats")
    stats = N.load_stats(spark, stats_path)
    path = f"{out_dir}/scaled"
    N.apply_robust(unscaled, stats, TURN_FEATURES).write.mode("overwrite").partitionBy("split").parquet(path)
    return TurnFeatures(spark.read.parquet(path), unscaled, stats, stats_path, f"{path}/split=train", f"{path}/split=test")


def _features(spark: SparkSession, data_dir: str) -> TurnFeatures:
    ds = build_turn_dataset(read_table(spark, data_dir, "track_frames"), work_dir(spark, "turn_dataset"))
    return build_turn_features(spark, ds, work_dir(spark, "turn_features"))


def turn_feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust-scaled turn features of both splits, fitted on the training tracks only."""
    return _features(spark, data_dir).scaled.select(*KEY_COLS, "split", "turn_binary", *TURN_FEATURES)


def training_windows(scaled: DataFrame) -> DataFrame:
    """Stride-1 windows of the 16 scaled features per track, with balanced weights from train windows.

    A window takes ten times the room of its row, so the tracks are dealt to tasks by the number of windows.
    """
    scaled = T.spread_tracks(scaled, scaled.count(), WINDOWS_PER_TASK)
    wins = Q.sliding_windows(scaled, TURN_FEATURES, "turn_binary", 10, 1, keys=(*TRACK_KEYS, "split"))
    weights = N.balanced_weights(wins.filter(F.col("split") == "train"), "label")
    out = N.attach_weights(wins, weights, "label")
    return out.select("split", *TRACK_KEYS, "end_frame", "features", "label", "weight")


def turn_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled 10-frame windows with last-frame labels and balanced weights."""
    return training_windows(_features(spark, data_dir).scaled)


# ---------------------------------------------------------------------------
# Models.

def tree_weights(train: DataFrame, label: str = "turn_binary") -> DataFrame:
    """Positives weighted n / (2 n1) (balanced), negatives 1."""
    w = N.balanced_weights(train, label)
    return w.withColumn("weight", F.when(F.col(label) == 1, F.col("weight")).otherwise(F.lit(1.0)))


def fit_trees(scaled: DataFrame, iterations: int = 100):
    """Boosted trees on the train frames (100 trees, depth 6, rate 0.1, weighted positives)."""
    train = scaled.filter(F.col("split") == "train")
    weighted = N.attach_weights(train, tree_weights(train), "turn_binary")
    data = ML.frame_vectors(weighted, TURN_FEATURES)
    return ML.fit(ML.boosted_trees("turn_binary", "weight", iterations), data)


def save_trees(feats: TurnFeatures, out_dir: str) -> str:
    """Fit the trees model and save it with the statistics that its features are scaled with."""
    return ML.save_model(fit_trees(feats.scaled), f"{out_dir}/trees", feats.stats, TURN_FEATURES, {"kind": "frames"})


def score_frames(model, rows: DataFrame) -> DataFrame:
    scored = ML.score(model, ML.frame_vectors(rows, TURN_FEATURES))
    return scored.select(*KEY_COLS, F.col("turn_binary").cast("int").alias("label"), "score", "prediction")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the test frames from boosted trees fitted on the train frames."""
    feats = _features(spark, data_dir)
    model = fit_trees(feats.scaled)
    return score_frames(model, feats.scaled.filter(F.col("split") == "test"))


def fit_window_model(windows: DataFrame):
    train = ML.window_vectors(windows.filter(F.col("split") == "train"))
    return ML.fit(ML.boosted_trees("label", "weight", iterations=20, depth=5), train)


def score_windows(model, windows: DataFrame) -> DataFrame:
    scored = ML.score(model, ML.window_vectors(windows))
    return scored.select(*TRACK_KEYS, "end_frame", "label", "score", "prediction")


def train_window_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the test windows from weighted boosted trees (20 trees, depth 5) on flattened train windows."""
    windows = training_windows(_features(spark, data_dir).scaled)
    model = fit_window_model(windows)
    return score_windows(model, windows.filter(F.col("split") == "test"))


def training_history(spark: SparkSession, data_dir: str, patience: int = 5, iterations: int = 100) -> DataFrame:
    """Train and validation loss per boosting iteration, stopping 5 iterations past the best.

    Validation rows are the last 20 % of the train rows in (frame, recordingId,
    trackId) order.  MLlib evaluates the loss of every iteration in one pass;
    the stopping rule then runs on those at most 100 numbers.
    """
    scaled = _features(spark, data_dir).scaled
    train = scaled.filter(F.col("split") == "train")
    ranked = O.validation_tail(train, ["frame", *TRACK_KEYS])
    fit_rows = ranked.filter(~F.col("is_validation"))
    valid_rows = ranked.filter(F.col("is_validation"))
    weights = tree_weights(train)
    fit_data = ML.frame_vectors(N.attach_weights(fit_rows, weights, "turn_binary"), TURN_FEATURES)
    valid_data = ML.frame_vectors(N.attach_weights(valid_rows, weights, "turn_binary"), TURN_FEATURES)
    model = ML.fit(ML.boosted_trees("turn_binary", "weight", iterations), fit_data)
    train_loss = ML.iteration_losses(model, fit_data)
    valid_loss = ML.iteration_losses(model, valid_data)
    best_i, stop = 0, len(valid_loss)
    for i, v in enumerate(valid_loss):
        if v < valid_loss[best_i]:
            best_i = i
        if i - best_i >= patience:
            stop = i + 1
            break
    rows = [(i + 1, float(train_loss[i]), float(valid_loss[i]), i == best_i) for i in range(stop)]
    return spark.createDataFrame(rows, "iteration int, train_loss double, validation_loss double, best boolean")


def _class_report(scored: DataFrame, model_name: str) -> DataFrame:
    cm = M.confusion_counts(scored.select(F.lit(model_name).alias("model"), "label",
                                          F.col("prediction").alias("predicted")),
                            F.array(F.lit(0), F.lit(1)))
    rep = M.per_class_report(cm).filter(F.col("class").isin("0", "1"))
    return rep.select("model", F.col("class").try_cast("int").alias("class"), "precision", "recall", "f1", "support"), cm


@dataclass
class TurnModels:
    report: DataFrame
    confusion: DataFrame
    best: str
    model_path: str
    trees_path: str
    window_path: str


def train_turn_models(spark: SparkSession, feats: TurnFeatures, out_dir: str) -> TurnModels:
    """Fit trees and the window model, report both on the test split, save both and mark the better."""
    trees = fit_trees(feats.scaled)
    windows = training_windows(feats.scaled)
    window_model = fit_window_model(windows)
    # Each model scores the test split once; the reports read the written scores.
    score_frames(trees, feats.scaled.filter(F.col("split") == "test")).write.mode("overwrite").parquet(
        f"{out_dir}/trees_scores")
    score_windows(window_model, windows.filter(F.col("split") == "test")).write.mode("overwrite").parquet(
        f"{out_dir}/window_scores")
    t_scores = spark.read.parquet(f"{out_dir}/trees_scores")
    w_scores = spark.read.parquet(f"{out_dir}/window_scores")
    t_rep, t_cm = _class_report(t_scores, "trees")
    w_rep, w_cm = _class_report(w_scores, "window")
    report = t_rep.unionByName(w_rep)
    confusion = t_cm.unionByName(w_cm)
    confusion.write.mode("overwrite").parquet(f"{out_dir}/confusion")
    f1 = {r["model"]: r["f1"] for r in report.filter(F.col("class") == 1).collect()}
    best = "trees" if f1.get("trees", 0.0) >= f1.get("window", 0.0) else "window"
    trees_path = ML.save_model(trees, f"{out_dir}/trees", feats.stats, TURN_FEATURES, {"kind": "frames"})
    window_path = ML.save_model(window_model, f"{out_dir}/window", feats.stats, TURN_FEATURES,
                                {"kind": "windows", "length": 10})
    return TurnModels(report, confusion, best, trees_path if best == "trees" else window_path, trees_path, window_path)


def turn_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test precision, recall, F1 and support per model and class; the better model is saved as best."""
    models = train_turn_models(spark, _features(spark, data_dir), work_dir(spark, "turn_models"))
    return models.report


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test rows with the trees model reloaded from where training saved it."""
    feats = _features(spark, data_dir)
    models = train_turn_models(spark, feats, work_dir(spark, "turn_models"))
    model, _, _ = ML.load_model(spark, models.trees_path)
    return score_frames(model, feats.scaled.filter(F.col("split") == "test"))


def rescale(unscaled: DataFrame, stats: DataFrame, feature_order) -> DataFrame:
    """Rebuild model inputs from unscaled features with stored statistics and feature order."""
    return N.apply_robust(unscaled, stats, list(feature_order))


def save_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the test frames before saving and after reloading in a new session; they agree."""
    feats = _features(spark, data_dir)
    trees = fit_trees(feats.scaled)
    test = feats.scaled.filter(F.col("split") == "test")
    before = score_frames(trees, test).select(*KEY_COLS, F.col("score").alias("score_before"))
    path = ML.save_model(trees, work_dir(spark, "saved_trees"), feats.stats, TURN_FEATURES)
    raw_path = work_dir(spark, "unscaled_test")
    feats.unscaled.filter(F.col("split") == "test").write.mode("overwrite").parquet(raw_path)
    # A new session sees only what was written: the model folder and the unscaled rows.
    fresh = spark.newSession()
    model, stats, meta = ML.load_model(fresh, path)
    rebuilt = rescale(fresh.read.parquet(raw_path), stats, meta["feature_order"])
    after = score_frames(model, rebuilt).select(*KEY_COLS, F.col("score").alias("score_after"))
    return before.join(after, KEY_COLS).select(*KEY_COLS, "score_before", "score_after")


def turn_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames per (split, file id, turn label) of the turn dataset, as its build writes them."""
    ds = build_turn_dataset(read_table(spark, data_dir, "track_frames"), work_dir(spark, "turn_dataset"))
    return spark.read.parquet(ds.report_path).select("split", "file_id", "turn_label", "frames")
