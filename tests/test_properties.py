"""Properties checked against brute force on small inputs the tests build themselves."""

import glob
import math
import os
import random
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadlens.operators import ordering as O
from roadlens.operators import splits as S


def test_row_index_is_the_sorted_position(spark):
    rng = random.Random(7)
    # Few distinct leading values, so buckets must split ties on the second key.
    rows = [(rng.randint(0, 3), i) for i in range(500)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "a int, b int").repartition(5)
    want = {k: i for i, k in enumerate(sorted(rows))}
    for buckets in (7, 257):
        got = {(r["a"], r["b"]): r["row_index"] for r in O.with_row_index(df, ["a", "b"], buckets=buckets).collect()}
        assert got == want


def test_running_totals_restart_per_group(spark):
    rng = random.Random(3)
    rows = [(rng.choice("xyz"), rng.random(), rng.randint(0, 5)) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, o double, v int")
    out = O.with_running_totals(df, ["o"], {"run": "v"}, group_cols=["g"], buckets=4).toPandas()
    ref = pd.DataFrame(rows, columns=["g", "o", "v"]).sort_values(["g", "o"])
    ref["run"] = ref.groupby("g")["v"].cumsum()
    merged = out.merge(ref, on=["g", "o", "v"], suffixes=("", "_ref"))
    assert len(merged) == len(rows) and (merged["run"] == merged["run_ref"]).all()


def test_slice_rows(spark):
    df = spark.createDataFrame([(i % 17, i) for i in range(400)], "a int, b int")
    got = sorted((r["row_number"], r["a"], r["b"]) for r in O.slice_rows(df, ["a", "b"], 100, 130).collect())
    want = [(i, *k) for i, k in enumerate(sorted((i % 17, i) for i in range(400)))][100:130]
    assert got == want
    assert O.slice_rows(df, ["a", "b"], 500, 600).count() == 0


def test_exact_split_size_and_repeatability(spark):
    units = spark.createDataFrame([(r, t) for r in range(4) for t in range(37)], "recordingId int, trackId bigint")
    a = S.split_exact(units, ["recordingId", "trackId"], 0.2, 42)
    assert a.filter(F.col("split") == "test").count() == math.ceil(0.2 * 148)
    b = S.split_exact(units.repartition(7), ["recordingId", "trackId"], 0.2, 42)
    assert sorted(a.collect()) == sorted(b.collect())
    h1 = S.split_hashed(units, ["recordingId", "trackId"]).collect()
    h2 = S.split_hashed(units.repartition(3), ["recordingId", "trackId"]).collect()
    assert sorted(h1) == sorted(h2)


def _rounded(pdf):
    return sorted(tuple(round(v, 12) for v in f) for f in pdf.features)


def _segment_distance(s, x, z):
    d = z - x
    if not d.any():
        return float(np.linalg.norm(s - x))
    u = float(np.clip(np.dot(s - x, d) / np.dot(d, d), 0.0, 1.0))
    return float(np.linalg.norm(s - (x + u * d)))


# Track CSV files made up for the test: a good file, one with reordered columns and
# an integral 3.0 id, one with a non-numeric token, one with an extra field, one
# with an id above 32 bits, one with a data line that starts with a letter, a header-only file and a metadata file that the pattern must skip.
HEADER = "recordingId,trackId,frame,trackLifetime,xCenter,yCenter,heading,xVelocity,yVelocity,xAcceleration," \
         "yAcceleration,lonVelocity,latVelocity,lonAcceleration,latAcceleration"
REORDERED = "trackId,recordingId,frame,trackLifetime,xCenter,yCenter,heading,xVelocity,yVelocity,xAcceleration," \
            "yAcceleration,lonVelocity,latVelocity,lonAcceleration,latAcceleration"
FILES = {
    "/in/000001_tracks.csv": [HEADER, "1,1,10,0,1.5,2,3,4,5,6,7,8,,10,11", "1,1,11,1,1.5,2,3,4,5,6,7,8,9,10,11"],
    "/in/000002_tracks.csv": [REORDERED, "3.0,2,10,0,1,2,3,4,5,6,7,8,9,10,11"],
    "/in/000003_tracks.csv": [HEADER, "3,1,10,0,1,2,abc,4,5,6,7,8,9,10,11", "3,1,11,1,1,2,3,4,5,6,7,8,9,10,11"],
    "/in/000004_tracks.csv": [HEADER, "4,1,10,0,1,2,3,4,5,6,7,8,9,10,11,12"],
    "/in/000005_tracks.csv": [HEADER],
    "/in/000007_tracks.csv": [HEADER, "7,3000000000,10,0,1,2,3,4,5,6,7,8,9,10,11"],
    "/in/000008 b_tracks.csv": [HEADER, "x8,1,10,0,1,2,3,4,5,6,7,8,9,10,11", "8,1,10,0,1,2,3,4,5,6,7,8,9,10,11"],
    "/in/000006_recordingMeta.csv": ["id,duration", "6,100"],
}


def test_plan_has_one_exchange_and_no_python(spark, sf0001):
    from roadlens.plans import turns
    plan = turns.rolling_stats(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = turns.label_turns(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "source_file" not in scan


def test_binned_area_is_near_the_exact_one_for_any_spread_of_scores(spark):
    from roadlens.operators import metrics as M
    rng = random.Random(2)
    rows = []
    for i in range(20_000):
        label = int(rng.random() < 0.02)
        rows.append(("tiny", label, (rng.random() + 0.4 * label) / 5000))
        rows.append(("tied", label, 0.5 if rng.random() < 0.6 else rng.random() ** (1 + label)))
    rows += [("one class", 1, 0.2), ("one class", 1, 0.7)]
    df = spark.createDataFrame(rows, "model string, label int, score double")
    exact = {r.model: r.auc for r in M.auc_from_groups(M.score_groups(df)).collect()}
    binned = {r.model: r.auc for r in M.binned_auc(df).collect()}
    assert exact.pop("one class") is None and binned.pop("one class") is None
    assert all(abs(binned[m] - exact[m]) <= 0.005 for m in exact) and len(binned) == 2


def test_exact_quantiles_of_a_mostly_equal_column(spark):
    from roadlens.operators import stats
    rng = random.Random(4)
    values = [0.0] * 900 + [rng.uniform(-1, 1) for _ in range(101)]
    long = spark.createDataFrame([("a", v) for v in values] + [("b", 3.0)], "column string, value double")
    probs = [0.0, 0.01, 0.05, 0.5, 0.951, 1.0]
    got = {(r["column"], r.p): (r.q, r.n) for r in stats.exact_quantiles(long, probs).collect()}
    for p, want in zip(probs, np.quantile(values, probs)):
        assert got["a", p] == (pytest.approx(want, abs=1e-12), 1001) and got["b", p] == (3.0, 1)


def test_order_statistics_narrow_down_to_few_values(spark):
    from roadlens.operators import stats
    rng = np.random.default_rng(8)
    values = {"even": rng.normal(size=6000), "steps": rng.integers(0, 4, 5000).astype(float),
              "tail": np.concatenate([np.zeros(4000), rng.exponential(size=30)]), "one": np.array([2.5])}
    long = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs], "column string, value double")
    wanted = {g: {0, len(vs) // 3, len(vs) // 2, len(vs) - 1} for g, vs in values.items()}
    for sorted_rows in (3, 1_000_000):  # with the smaller one, gaps are searched again and again
        got, sizes = stats.order_statistics(long, lambda g, _: wanted[g], sorted_rows=sorted_rows)
        assert sizes == {g: len(vs) for g, vs in values.items()}
        assert got == {(g, k): np.sort(values[g])[k] for g, places in wanted.items() for k in places}


def test_cells_of_values_between_and_on_cuts(spark):
    from roadlens.operators.stats import _cell
    cuts = {"many": [-1.0, 0.0, 2.5, math.nan], "few": [0.0]}
    cells = {"many": {-2.0: 0, -1.0: 1, -0.5: 2, -0.0: 3, 2.0: 4, 2.5: 5, math.inf: 6, math.nan: 7}, "few": {-3.0: 0, 0.0: 1, 9.0: 2}}
    rows = [(g, v, cuts[g], want) for g, by_value in cells.items() for v, want in by_value.items()]
    table = spark.createDataFrame(rows, "g string, v double, cuts array<double>, want int").repartition(3)
    assert [r for r in table.withColumn("cell", _cell("v", "cuts", 4)).collect() if r.cell != r.want] == []


def test_rows_after_the_first_n(spark):
    from roadlens.operators.ordering import after_first
    rows = [(i % 7, f"{i:03d}", i) for i in range(100)]
    table = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    for n in (0, 1, 33, 99, 100, 101):
        rest = table.withColumn("late", after_first(table, ["a", "b"], n)).filter("late").select("a", "b", "c").collect()
        assert sorted(map(tuple, rest)) == sorted(rows)[n:]


def test_tasks_of_tracks_keep_their_size_when_the_table_grows(spark):
    from roadlens.operators import tracks
    from roadlens.schema import TRACK_KEYS
    rows = spark.range(6000).selectExpr("1 AS recordingId", "id % 300 AS trackId", "CAST(id AS int) AS frame")
    both = rows.union(rows)
    cores = spark.sparkContext.defaultParallelism
    for times in (2, 8):
        spread = tracks.distinct_frames(both, rows=tracks.ROWS_PER_TASK * cores * times)
        assert spread.rdd.getNumPartitions() == cores * times
        assert spread.count() == 6000
        parts = spread.withColumn("part", F.spark_partition_id()).select(*TRACK_KEYS, "part").distinct()
        assert parts.count() == 300
