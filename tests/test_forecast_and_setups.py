"""The turn forecast and the comparison of stop setups."""

import os

import pytest
from pyspark.sql import functions as F

from roadlens.operators import models
from roadlens.plans import stop_setups, turn_forecast
from tests.conftest import data_root

MOTION = ("xCenter", "yCenter", "heading", "xVelocity", "yVelocity", "xAcceleration", "yAcceleration", "lonAcceleration",
          "latVelocity", "latAcceleration")


def track(spark, headings: dict[int, float]):
    rows = [(1, 1, f, h) for f, h in headings.items()]
    df = spark.createDataFrame(rows, "recordingId int, trackId long, frame int, heading double")
    return df.withColumns({c: F.lit(1.0) for c in MOTION if c != "heading"})


def test_leads_count_frames_and_open_ends_are_left_out(spark):
    # A turn at frame 40; the track ends at frame 80, so windows that end after frame 55 are left out.
    headings = {f: 0.0 if f < 40 else 30.0 for f in range(81) if f != 20}
    got = {r.end_frame: r.lead for r in turn_forecast.forecast_windows(track(spark, headings)).collect()}
    assert got == {f: 40 - f if f >= 15 else None for f in [*range(9, 20), *range(21, 40)]} | {f: None for f in range(50, 56)}


def test_features_do_not_see_later_rows(spark):
    short = {f: f % 7 * 1.0 for f in range(60)}
    longer = short | {f: f * 25.0 % 360 for f in range(60, 90)}
    columns = ["end_frame", *turn_forecast.FEATURES]
    a, b = ({r.end_frame: r for r in turn_forecast.forecast_windows(track(spark, h)).select(*columns).collect()}
            for h in (short, longer))
    shared = a.keys() & b.keys()
    assert len(shared) > 20
    assert all(a[f] == b[f] for f in shared)


def test_warnings_are_more_frequent_before_turns(spark, tmp_path):
    rows = turn_forecast.turn_forecast(spark, os.path.join(data_root(), "sf0.01"), path=str(tmp_path)).collect()
    before = [r for r in rows if r.lead is not None]
    calm = [r for r in rows if r.lead is None]
    assert all(1 <= r.lead <= 25 and 0 <= r.warnings <= r.windows for r in before)
    assert len(rows) == len({r.lead for r in rows})
    assert sum(r.warnings for r in before) / sum(r.windows for r in before) > calm[0].warnings / calm[0].windows
    _, stats, meta = models.load_model(spark, str(tmp_path / "model"))
    assert meta["feature_order"] == list(turn_forecast.FEATURES)
    assert stats.count() == len(turn_forecast.FEATURES)


def test_stop_quality_is_zero_without_stops(spark):
    scored = spark.createDataFrame([("test", 0, 0), ("test", 1, 0), ("test", 1, 1)], "part string, label int, prediction int")
    got = stop_setups.stop_quality(scored)
    assert got["validation"] == {"precision": 0.0, "recall": 0.0, "f1": 0.0, "support": 0}
    assert got["test"]["precision"] == 1.0 and got["test"]["recall"] == 0.5 and got["test"]["f1"] == pytest.approx(2 / 3)


def test_setups_are_fitted_on_the_same_blocks_and_the_best_is_saved(spark, tmp_path):
    rows = stop_setups.stop_setup_comparison(spark, os.path.join(data_root(), "sf0.01"), str(tmp_path)).collect()
    assert [r.setup for r in rows] == list(stop_setups.SETUPS)
    assert len({r.fitted_on for r in rows[:3]}) == 1 and rows[3].fitted_on > rows[0].fitted_on
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].validation_f1 == max(r.validation_f1 for r in rows)
    assert models.load_model(spark, str(tmp_path / "model"))[2]["setup"] == chosen[0].setup
