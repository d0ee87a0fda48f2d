"""Encounters, gaps, filled tracks and stop episodes on small hand-made tracks."""

import math

from roadlens.operators.gaps import fill_gaps
from roadlens.plans import encounters, stops


def test_tracks_meet_only_in_the_same_frame_and_recording(spark):
    rows = [(1, 1, 0, 0.0, 0.0, 1.0, 0.0), (1, 1, 1, 1.0, 0.0, 1.0, 0.0), (1, 1, 2, 2.0, 0.0, 1.0, 0.0),
            (1, 2, 1, 1.0, 3.0, -1.0, None), (1, 2, 2, 2.0, 3.0, -1.0, 0.0),   # equally near twice: the first counts
            (1, 3, 9, 0.0, 0.0, 0.0, 0.0),   # the same spot, later
            (2, 1, 0, 0.0, 0.0, 0.0, 0.0)]   # another recording
    frames = spark.createDataFrame(rows, "recordingId int, trackId long, frame int, xCenter double, yCenter double, "
                                         "xVelocity double, yVelocity double")
    assert [tuple(r) for r in encounters.nearest_approach(frames).collect()] == [(1, 1, 2, 2, 3.0, 1, None)]


def test_a_change_and_return_gives_two_gaps(spark):
    rows = [("f", 1, 1, 2, 50.0, -10.0), ("f", 1, 2, 3, 45.0, -10.0), ("f", 1, 3, 2, 40.0, -10.0),
            ("f", 2, 2, 3, 30.0, -8.0), ("f", 3, 2, 3, 60.0, -12.0), ("f", 4, 2, 3, 45.0, -9.0), ("g", 5, 3, 2, 41.0, -9.0)]
    frames = spark.createDataFrame(rows, "source_file string, id long, frame int, laneId long, x double, xVelocity double")
    got = [tuple(r) for r in encounters.gaps_changed_into(frames).orderBy("frame").collect()]
    assert got == [("f", 1, 2, 2, 3, 2, 15.0, 4, 0.0, -1.0), ("f", 1, 3, 3, 2, None, None, None, None, None)]


def test_gaps_are_filled_on_the_line_and_the_shorter_way_round(spark):
    rows = [(1, 1, 10, 4.0, 359.0), (1, 1, 13, 7.0, 2.0), (1, 1, 14, None, 90.0), (1, 1, 16, None, 270.0), (1, 2, 5, 1.0, None)]
    tracks = spark.createDataFrame(rows, "recordingId int, trackId long, frame int, x double, heading double")
    got = {(r.trackId, r.frame): r for r in fill_gaps(tracks, ["x", "heading"]).collect()}
    assert sorted(got) == [(1, f) for f in range(10, 17)] + [(2, 5)]
    assert [got[1, f].x for f in range(10, 15)] == [4.0, 5.0, 6.0, 7.0, None]
    assert [got[1, f].heading for f in (11, 12, 15)] == [0.0, 1.0, 180.0]
    assert [got[1, f].observed for f in range(10, 17)] == [True, False, False, True, True, False, True]
    assert got[2, 5].heading is None


def test_episodes_ignore_missing_frames_and_bad_speeds(spark):
    speeds = {1: 9.0, 100: 12.0, 130: math.inf, 131: 0.5, 135: 0.0, 136: None, 137: 3.0, 138: 1.0}
    stopped = {131, 135, 136, 138}
    rows = [(1, 1, f, v, int(f in stopped)) for f, v in speeds.items()] + [(1, 2, 1, 5.0, 0), (1, 3, 1, math.nan, 1)]
    labelled = spark.createDataFrame(rows, "recordingId int, trackId long, frame int, lonVelocity double, "
                                           "stopped_before_pedestrian int")
    got = stops.find_stop_episodes(labelled).orderBy("trackId", "start_frame").collect()
    assert [tuple(r) for r in got] == [(1, 1, 131, 136, 3, 0.0, 12.0), (1, 1, 138, 138, 1, 1.0, 12.0),
                                       (1, 3, 1, 1, 1, None, None)]
