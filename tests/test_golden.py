"""Hand-sized cases that pin ties, edges and thresholds of the operators."""

import math

import pytest
from pyspark.sql import functions as F

from roadlens.functions.columns import argmax_first, decide_binary, one_hot
from roadlens.operators import labels as L
from roadlens.operators import metrics as M
from roadlens.operators import profile as P
from roadlens.operators import scaling as N
from roadlens.operators import sequences as Q
from roadlens.operators import tracks as T

HEADINGS = [10.0, 20.0, 31.0, 20.0, 359.0, 1.0]


def track(spark, **cols):
    n = len(next(iter(cols.values())))
    rows = [(1, 1, i) + tuple(cols[c][i] for c in cols) for i in range(n)]
    schema = "recordingId int, trackId bigint, frame int, " + ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema)


def by_frame(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("frame").collect()]


def test_heading_change_and_labels(spark):
    out = T.label_turns(track(spark, heading=HEADINGS))
    assert by_frame(out, "heading_change") == [(0.0,), (10.0,), (11.0,), (-11.0,), (339.0,), (-358.0,)]
    assert [r[0] for r in by_frame(out, "turn_label")] == [
        "straight", "straight", "left_turn", "right_turn", "left_turn", "right_turn"]


def test_wrapped_heading_change(spark):
    out = T.label_turns(track(spark, heading=HEADINGS), wrap=True)
    assert [r[0] for r in by_frame(out, "heading_change")] == [0.0, 10.0, 11.0, -11.0, -21.0, 2.0]


def test_segments_and_summary(spark):
    out = T.turn_segments(T.label_turns(track(spark, heading=HEADINGS)))
    assert [r[0] for r in by_frame(out, "segment")] == [1, 1, 2, 2, 2, 2]
    assert out.filter(F.col("turn_binary") == 1).count() == 4


def test_lane_change_direction_and_any(spark):
    cases = [(3, 2), (2, 3), (6, 5), (5, 6), (2, 3, 2), (2,)]
    rows = [("f", i, frame, lane) for i, lanes in enumerate(cases) for frame, lane in enumerate(lanes)]
    df = spark.createDataFrame(rows, "source_file string, id bigint, frame int, laneId bigint")
    direction = {r["id"]: r["lane_change"] for r in L.lane_change_direction(df).collect()}
    assert [direction[i] for i in range(6)] == [1, 2, 2, 1, 0, 0]
    anyc = {r["id"]: r["lane_change"] for r in L.lane_change_any(df).collect()}
    assert [anyc[i] for i in range(6)] == [1, 1, 1, 1, 1, 0]


def test_annotations_label_frames(spark):
    book = spark.createDataFrame([(1, "1, 2", 2, 3), (1, "2", 3, 4), (1, " 2 ,, x", 9, 8), (1, "3", 1, None)],
                                 "recordingId int, trackId string, initial_frame int, ending_frame int")
    frames = spark.createDataFrame([(1, t, f) for t in (1, 2, 3) for f in range(1, 6)],
                                   "recordingId int, trackId bigint, frame int")
    out = L.label_intervals(frames, L.expand_annotations(book), "stop")
    got = {(r["trackId"], r["frame"]): r["stop"] for r in out.collect()}
    assert out.count() == 15
    assert [got[(1, f)] for f in range(1, 6)] == [0, 1, 1, 0, 0]
    assert [got[(2, f)] for f in range(1, 6)] == [0, 1, 1, 1, 0]
    assert [got[(3, f)] for f in range(1, 6)] == [0, 0, 0, 0, 0]
    assert L.expand_annotations(book).count() == 5


def test_angular_velocity_uses_frame_gaps(spark):
    df = spark.createDataFrame([(1, 1, 0, 0.0), (1, 1, 2, 10.0), (1, 1, 3, 100.0)],
                               "recordingId int, trackId bigint, frame int, heading double")
    df = df.withColumns({"xVelocity": F.lit(1.0), "yVelocity": F.lit(0.0),
                         "xAcceleration": F.lit(0.0), "yAcceleration": F.lit(0.0)})
    out = T.kinematic_features(T.heading_change(df))
    assert [r[0] for r in by_frame(out, "angular_velocity")] == [0.0, 5.0, 50.0]


def test_path_derivatives_and_curvature(spark):
    out = T.trajectory_features(track(spark, xCenter=[0.0, 1.0, 1.0], yCenter=[0.0, 0.0, 1.0]))
    assert [r[0] for r in by_frame(out, "ddx")] == [0.0, 1.0, -1.0]
    assert [r[0] for r in by_frame(out, "curvature")] == [0.0, 0.0, 1.0]


def test_speed_and_turning_radius(spark):
    df = track(spark, heading=[0.0, -2.0], xVelocity=[3.0, 3.0], yVelocity=[4.0, 4.0],
               xAcceleration=[0.0, 0.0], yAcceleration=[0.0, 0.0])
    out = T.kinematic_features(T.heading_change(df))
    assert by_frame(out, "total_velocity", "turning_radius") == [(5.0, 1000.0), (5.0, 2.5)]


def test_clip_keeps_null_and_bounds_infinity(spark):
    df = track(spark, heading=[0.0, 0.0, 0.0], xVelocity=[None, float("inf"), 1.0], yVelocity=[0.0, 0.0, 0.0],
               xAcceleration=[0.0, 0.0, 0.0], yAcceleration=[0.0, 0.0, 0.0])
    out = T.kinematic_features(T.heading_change(df))
    assert [r[0] for r in by_frame(out, "total_velocity")] == [None, 100.0, 1.0]


def test_rolling_stats(spark):
    out = T.rolling_stats(track(spark, v=[1.0, 2.0, 4.0, 8.0]), columns=["v"])
    means = [r[0] for r in by_frame(out, "v_mean")]
    assert means == pytest.approx([7 / 3, 3.75, 3.75, 14 / 3])
    assert [r[0] for r in by_frame(out, "v_max")] == [4.0, 8.0, 8.0, 8.0]
    single = T.rolling_stats(track(spark, v=[7.0]), columns=["v"]).first()
    assert single["v_std"] == 0.0


@pytest.mark.parametrize("values,expected", [
    ([0.0, 0.0, 35.0, 0.0, 0.0], [-3.0, 12.0, 17.0, 12.0, -3.0]),
    ([35.0, 0.0, 0.0, 0.0, 0.0], [26.0, 9.0, -3.0, 0.0, 0.0]),
    ([7.0], [7.0]),
])
def test_savgol(spark, values, expected):
    out = T.savgol_smooth(track(spark, v=values), columns=["v"])
    assert [r[0] for r in by_frame(out, "v")] == pytest.approx(expected)


def test_savgol_null_tap_gives_null(spark):
    out = T.savgol_smooth(track(spark, v=[1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0]), columns=["v"])
    assert [r[0] is None for r in by_frame(out, "v")] == [True, True, True, True, False, False, False]


def test_scalers(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 4.0, 8.0)], "x double")
    std = N.fit_standard(df, ["x"]).first()
    assert std["mean"] == pytest.approx(3.75) and std["std"] == pytest.approx(2.680951, abs=1e-6)
    rob = N.fit_robust(df, ["x"]).first()
    assert rob["median"] == pytest.approx(3.0) and rob["iqr"] == pytest.approx(3.25)


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "y int")
    w = {r["y"]: r["weight"] for r in N.balanced_weights(df, "y").collect()}
    assert w == {0: pytest.approx(0.625), 1: pytest.approx(2.5)}


def test_window_counts(spark):
    df = track(spark, v=[float(i) for i in range(13)]).withColumn("y", F.lit(0))
    assert Q.sliding_windows(df, ["v"], "y", 10, 1).count() == 4
    assert Q.sliding_windows(df, ["v"], "y", 10, 2).count() == 2
    blocks = Q.tumbling_blocks(df, ["v"], "y", 10)
    assert blocks.count() == 1 and blocks.first()["start_frame"] == 0
    both = {r["stride"]: r["n"] for r in Q.multi_stride_windows(df, ["v"], "y", 10, (1, 2))
            .groupBy("stride").count().withColumnRenamed("count", "n").collect()}
    assert both == {1: 4, 2: 2}


def test_anova(spark):
    rows = [(g, float(v)) for g, vals in (("a", (1, 2, 3)), ("b", (2, 3, 4)), ("c", (6, 7, 8))) for v in vals]
    out = P.anova_f(spark.createDataFrame(rows, "g string, x double"), "g", ["x"]).first()
    assert out["f"] == pytest.approx(21.0)
    assert out["p"] == pytest.approx(0.001953125, rel=1e-9)


def test_binary_metrics(spark):
    df = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)],
                               "model string, label int, score double")
    df = df.withColumn("predicted", decide_binary("score"))
    cm = {(r["label"], r["predicted"]): r["rows"] for r in
          M.confusion_counts(df, F.array(F.lit(0), F.lit(1))).collect()}
    assert cm == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}
    rep = {r["class"]: r for r in M.per_class_report(M.confusion_counts(df, F.array(F.lit(0), F.lit(1)))).collect()}
    assert rep["1"]["f1"] == pytest.approx(2 / 3)
    assert M.binary_summary(df, ["model"], "label", "predicted").first()["accuracy"] == 0.75
    assert M.auc_from_groups(M.score_groups(df)).first()["auc"] == pytest.approx(0.75)


def test_decide_class(spark):
    df = spark.createDataFrame([(0.5, [0.4, 0.4, 0.2])], "score double, probs array<double>")
    r = df.select(decide_binary("score").alias("a"), argmax_first("probs").alias("b"),
                  one_hot(F.lit(2), 3).alias("c")).first()
    assert (r["a"], r["b"], list(r["c"])) == (0, 0, [0.0, 0.0, 1.0])


def test_f_survival_matches_closed_form():
    from roadlens.operators.stats import f_survival
    # For 2 and m degrees of freedom the tail is (1 + 2F/m)^(-m/2).
    for f, m in ((21.0, 6.0), (0.5, 10.0), (3.3, 100.0)):
        assert f_survival(f, 2.0, m) == pytest.approx((1 + 2 * f / m) ** (-m / 2), rel=1e-9)
    assert math.isclose(f_survival(0.0, 2.0, 5.0), 1.0)


def test_listed_ids_may_stand_between_tabs(spark):
    from roadlens.operators.labels import expand_annotations
    rows = expand_annotations(spark.createDataFrame([("4,\t7 , x",)], "trackId string")).collect()
    assert [r.trackId for r in rows] == [4, 7]


def test_described_column_without_finite_values_keeps_its_row(spark):
    from roadlens.operators.profile import describe
    df = spark.createDataFrame([(1.0, float("nan")), (3.0, None)], "a double, b double")
    rows = {r["column"]: r for r in describe(df, ["a", "b"]).collect()}
    assert (rows["a"]["count"], rows["a"]["q50"]) == (2, 2.0) and (rows["b"]["count"], rows["b"]["mean"]) == (0, None)


def test_blanks_at_the_ends_of_a_path_survive_csv(spark, tmp_path):
    from roadlens.sources.files import CSV_OPTIONS, write_csv
    write_csv(spark.createDataFrame([(" a ", 1)], "source_file string, frame int"), str(tmp_path / "csv"))
    [row] = spark.read.options(**CSV_OPTIONS).csv(str(tmp_path / "csv")).collect()
    assert row.source_file == " a "


def test_unreadable_output_is_not_taken_for_missing_output(spark, tmp_path):
    from roadlens.session import read_if_written
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path / "damaged"))
