"""The turn dataset, its features and windows, and the models trained, saved and monitored on them."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from roadlens.operators import models as ML
from roadlens.plans import highway, stops, turn_models, turns
from roadlens.schema import HIGHWAY_MOTION, TURN_FEATURES
from roadlens.sources.tables import read_table
from roadlens.streaming import quality_trend

KEYS = ["recordingId", "trackId", "frame"]


@pytest.fixture(scope="module")
def dataset(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("dataset"))
    return turn_models.build_turn_dataset(read_table(spark, sf0001, "track_frames"), out)


@pytest.fixture(scope="module")
def features(spark, dataset, tmp_path_factory):
    return turn_models.build_turn_features(spark, dataset, str(tmp_path_factory.mktemp("features")))


@pytest.fixture(scope="module")
def models(spark, features, tmp_path_factory):
    return turn_models.train_turn_models(spark, features, str(tmp_path_factory.mktemp("models")))


def test_dataset_holds_every_frame_once_with_whole_tracks_split(spark, sf0001, dataset):
    rows = dataset.labelled.select(*KEYS, "turn_label", "split").toPandas()
    labels = turns.label_turns(spark, sf0001).select(*KEYS, "turn_label").toPandas()
    assert sorted(rows[KEYS + ["turn_label"]].values.tolist()) == sorted(labels.values.tolist())
    sides = rows.groupby(["recordingId", "trackId"]).split.agg(["nunique", "first"])
    assert (sides["nunique"] == 1).all() and (sides["first"] == "test").sum() == math.ceil(0.2 * len(sides))
    report = spark.read.parquet(dataset.report_path).toPandas()
    assert report.groupby(["split", "turn_label"]).frames.sum().to_dict() == rows.groupby(["split", "turn_label"]).size().to_dict()


def test_features_are_scaled_by_quartiles_of_the_training_tracks(features):
    raw = features.unscaled.toPandas().sort_values(KEYS)
    scaled = features.scaled.toPandas().sort_values(KEYS)
    assert len(raw) == len(scaled)
    for c in TURN_FEATURES:
        q25, median, q75 = np.nanquantile(raw[raw.split == "train"][c], [0.25, 0.5, 0.75])
        want = (raw[c] - median) / ((q75 - q25) or 1.0)
        np.testing.assert_allclose(scaled[c].to_numpy(float), want.to_numpy(float), rtol=1e-9, atol=1e-9)


def test_training_windows_cover_each_track_and_weigh_classes_equally(features):
    wins = turn_models.training_windows(features.scaled).toPandas()
    rows = features.scaled.toPandas().sort_values("frame")
    lengths = rows.groupby(["recordingId", "trackId"]).size()
    assert len(wins) == (lengths - 9).clip(lower=0).sum()
    labels = rows.set_index(KEYS).turn_binary
    assert all(labels[r.recordingId, r.trackId, r.end_frame] == r.label for r in wins.itertuples())
    train = wins[wins.split == "train"].groupby("label").weight.sum()
    assert train[0] == pytest.approx(train[1])


def test_models_beat_the_larger_class_and_the_better_one_is_marked(spark, features, models):
    report = models.report.toPandas()
    test_rows = features.scaled.filter("split = 'test'").count()
    assert report[report.model == "trees"].support.sum() == test_rows
    for name in ("trees", "window"):
        cells = models.confusion.filter(F.col("model") == name).toPandas()
        right = cells[cells.label == cells.predicted].rows.sum()
        assert right >= cells.groupby("label").rows.sum().max()
    f1 = report[report["class"] == 1].set_index("model").f1
    assert f1[models.best] == f1.max()


def test_reloaded_model_gives_the_same_scores(spark, features, models):
    stored = spark.read.parquet(models.trees_path.replace("/trees", "/trees_scores")).toPandas().sort_values(KEYS)
    model, stats, meta = ML.load_model(spark.newSession(), models.trees_path)
    raw = features.unscaled.filter("split = 'test'")
    again = turn_models.score_frames(model, turn_models.rescale(raw, stats, meta["feature_order"])).toPandas().sort_values(KEYS)
    assert len(stored) > 0 and stored.score.tolist() == again.score.tolist()
    assert ((stored.score > 0.5) == (stored.prediction == 1)).all()


def test_training_stops_after_the_best_iteration(spark, sf0001):
    rows = turn_models.training_history(spark, sf0001, patience=2, iterations=8).toPandas()
    assert rows.iteration.tolist() == list(range(1, len(rows) + 1))
    best = int(rows.validation_loss.argmin())
    assert rows.best.tolist() == [i == best for i in range(len(rows))]
    assert len(rows) == 8 or len(rows) == best + 3
    assert 0 < rows.train_loss.iloc[-1] < rows.train_loss.iloc[0] < math.log(2) * 2


def test_sequence_summary_counts_the_smoothed_windows(spark, sf0001):
    [got] = turn_models.sequence_summary(spark, sf0001).collect()
    frames = turns.label_turns_smoothed(spark, sf0001).toPandas()
    wins = turn_models.smoothed_turn_windows(spark, sf0001).select("label").toPandas()
    lengths = frames.groupby(["recordingId", "trackId"]).size()
    assert tuple(got) == pytest.approx((
        len(frames), frames.is_turning.sum(), frames.is_turning.mean(), len(lengths), (lengths >= 10).sum(),
        len(wins), wins.label.sum(), wins.label.mean()))


def test_lane_sequences_are_ordered_padded_matrices(spark, sf0001):
    got = highway.lane_sequence_export(spark, sf0001).collect()
    frames = highway.lane_change_dataset(spark, sf0001).toPandas().dropna(subset=["lane_change"]).sort_values("frame")
    tracks = {k: g for k, g in frames.groupby(["source_file", "id"])}
    longest = max(map(len, tracks.values()))
    assert len(got) == len(tracks)
    for r in got:
        track = tracks[r.source_file, r.id]
        want = np.zeros((longest, len(HIGHWAY_MOTION)), dtype=np.float32)
        want[:len(track)] = track[list(HIGHWAY_MOTION)].fillna(0).to_numpy(np.float32)
        assert r.length == len(track) and np.array_equal(np.array(r.features, dtype=np.float32), want)
        assert list(r.label) == [float(i == track.lane_change.iloc[0]) for i in range(3)]


def test_stop_curve_ends_at_all_test_blocks_and_agrees_with_the_report(spark, sf0001, tmp_path):
    curve = stops.stop_test_curve(spark, sf0001, str(tmp_path)).toPandas()
    support = {r["class"]: (r.support, r.recall) for r in spark.read.parquet(f"{tmp_path}/report").collect()}
    points = curve.dropna(subset=["threshold"]).sort_values("threshold")
    assert (points.tp.iloc[0], points.fp.iloc[0]) == (support[1][0], support[0][0])
    assert curve[curve.threshold.isna()][["tp", "fp"]].values.tolist() == [[0, 0]]
    above = points[points.threshold > 0.5]
    if len(above) and support[1][0]:
        assert above.tpr.iloc[0] == pytest.approx(support[1][1])
    if support[0][0] and support[1][0]:
        path = curve.sort_values("threshold", ascending=False, na_position="first")
        assert curve.auc.unique() == pytest.approx([np.trapezoid(path.tpr, path.fpr)])


def test_lane_micro_f1_counts_each_test_vehicle(spark, sf0001, tmp_path):
    # A job that observed its rows leaves an object in the session that cannot be sent to tasks.
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get == {"n": 3}
    [row] = highway.lane_test_micro_f1(spark, sf0001, str(tmp_path)).collect()
    labelled = highway.lane_change_direction(spark, sf0001).count()
    assert row.vehicles == row.tp + row.fn == math.ceil(0.2 * labelled) and row.tp + row.fp <= row.vehicles


def test_unseen_files_are_the_last_fifth_and_hold_all_their_vehicles(spark, sf001, tmp_path):
    got = highway.lane_unseen_files(spark, sf001, str(tmp_path)).toPandas()
    pool = spark.read.parquet(f"{tmp_path}/pool/frames").select("source_file", "pool_id", "lane_change").distinct().toPandas()
    files = sorted(pool.source_file.unique())
    unseen = files[len(files) - math.ceil(len(files) / 5):]
    want = {(f, c): ((pool.source_file == f) & (pool.lane_change == c)).sum() for f in unseen for c in (0, 1)}
    assert {(r.source_file, r[2]): r.support for r in got.itertuples()} == want
    right = (got.recall * got.support).sum()
    assert right >= got.groupby("class").support.sum().max() - 1e-9


def test_quality_trend_continues_after_a_restart_and_corrects_late_hours(spark, tmp_path):
    # Log records made up for the test: the second delivery repeats one and adds a late one.
    schema = "log_id long, task string, model string, label long, score double, probs array<double>, scored_at timestamp"
    at = lambda hour: dt.datetime(2026, 3, 2, hour, 30, tzinfo=dt.timezone.utc)
    first = [(1, "turn", "m", 1, 0.9, None, at(6)), (2, "turn", "m", 0, 0.9, None, at(7))]
    second = [first[0], (3, "turn", "m", 1, 0.2, None, at(6)), (4, "turn", "m", 2, 0.2, None, at(6))]
    for rows, want in ((first, [(1, 1.0, None), (1, 0.0, -1.0)]), (second, [(2, 0.5, None), (1, 0.0, -0.5)])):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/prediction_log.parquet")
        got = quality_trend.quality_trend(spark, str(tmp_path), f"{tmp_path}/out").orderBy("hour").collect()
        assert [(r.rows, r.accuracy, r.accuracy_change) for r in got] == want
