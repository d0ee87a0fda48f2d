"""Scoring delivered files with a saved model, and renewing that model."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.operators import models as ML
from roadlens.operators.labels import expand_annotations
from roadlens.plans import  turn_models
from roadlens.schema import TRACK_MEASUREMENTS, TURN_FEATURES
from roadlens.session import work_dir
from roadlens.sources.tables import read_table

COLUMNS = ["recordingId", "trackId", "frame", "trackLifetime", *TRACK_MEASUREMENTS]


@pytest.fixture(scope="module")
def features(spark, sf001, tmp_path_factory):
    data = turn_models.build_turn_dataset(read_table(spark, sf001, "track_frames"), str(tmp_path_factory.mktemp("data")))
    return turn_models.build_turn_features(spark, data, str(tmp_path_factory.mktemp("features")))


def _save(features, scaled, iterations: int) -> str:
    model = turn_models.fit_trees(scaled, iterations)
    return ML.save_model(model, work_dir(scaled.sparkSession, "test_trees"), features.stats, TURN_FEATURES)


def _file(name: str, tracks: dict[int, int], columns: list[str], skip: int = 0) -> list[tuple]:
    """Invented lines of vehicles that drive in circles; every seventh line lacks its heading."""
    lines = [(name, 1, ",".join(columns))]
    for track, frames in tracks.items():
        for frame in range(skip, frames):
            row = {c: f"{math.sin(frame / 7 + i + track):.6f}" for i, c in enumerate(TRACK_MEASUREMENTS)}
            row |= {"recordingId": "900", "trackId": f"{track}.0", "frame": str(frame), "trackLifetime": "1",
                    "heading": "" if frame % 7 == 6 else str(frame * track * 6 % 360)}
            lines.append((name, len(lines) + 1, ",".join(row[c] for c in columns)))
    return lines


def test_annotated_ids_too_long_for_a_track_are_dropped(spark):
    book = spark.createDataFrame([("4, 99999999999999999999 ,15",)], "trackId string")
    assert np.array_equal([r.trackId for r in expand_annotations(book).collect()], [4, 15])
