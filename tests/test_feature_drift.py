"""The hourly feature distance against its definition, on random values with ties and missing ones."""

import datetime
import math

import numpy as np
from pyspark.sql import functions as F

from roadlens.streaming.feature_drift import feature_distance, round_4


def brute_force(live, stored):
    def values(x):
        x = [0.0 if v is not None and math.isinf(v) else v for v in x]
        return np.sort([round(v, 4) for v in x if v is not None and not math.isnan(v)])
    a, b = values(live), values(stored)
    if not len(a) or not len(b):
        return None
    at = np.concatenate([a, b])
    return np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()


def test_distance_is_within_one_percent_of_the_exact_one(spark):
    rng = np.random.default_rng(3)
    start = datetime.datetime(2026, 3, 2, 6, tzinfo=datetime.UTC)
    stored = {"smooth": rng.normal(size=3000).tolist() + [math.nan, math.inf, None],
              "tied": rng.choice([0.0, 1.0, 2.5], size=3003, p=[.7, .2, .1]).tolist(), "unknown": [None] * 3003}
    hours = {}
    for h, shift in enumerate((0.0, 0.3, 5.0)):
        hours[h] = {"smooth": (rng.normal(size=400) + shift).tolist() + [None], "tied": [-0.0, 1.7] * 200 + [0.0],
                    "unknown": [1.0] * 401}
    hours[3] = {"smooth": [math.nan], "tied": [None], "unknown": [None]}
    names = ["smooth", "tied", "unknown"]
    rows = [(start + datetime.timedelta(hours=h, minutes=59), *v) for h, f in hours.items() for v in zip(*[f[n] for n in names])]
    columns = ", ".join(f"{n} double" for n in names)
    got = feature_distance(spark.createDataFrame(rows, f"arrived_at timestamp, {columns}"),
                           spark.createDataFrame(list(zip(*[stored[n] for n in names])), columns), names).collect()
    assert len(got) == 12
    by_key = {(r.feature, int(r.hour.timestamp() - start.timestamp()) // 3600): r for r in got}
    for (name, h), row in by_key.items():
        live = hours[h][name]
        want = brute_force(live, stored[name])
        assert row.frames == len(live)
        assert row.missing == sum(v is None or math.isnan(v) for v in live) / len(live)
        assert (row.distance is None) == (want is None)
        assert want is None or abs(row.distance - want) < 0.01


def test_stored_features_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch
    stored = spark.range(50).select(F.col("id").cast("double").alias("x")).mapInPandas(counted, "x double")
    live = spark.range(10).select(F.timestamp_seconds(F.lit(0)).alias("arrived_at"), F.col("id").cast("double").alias("x"))
    [row] = feature_distance(live, stored, ["x"]).collect()
    assert abs(row.distance - 0.8) < 0.01 and seen.value == 50


def test_fast_rounding_equals_the_exact_one(spark):
    rng = np.random.default_rng(5)
    values = [None, math.nan, 0.0, -0.0, -0.00001, 0.00005, -0.00005, 1.00005, 2.67545, 99999.99995, 1e5, -1e300, 123456789.12345]
    values += (rng.normal(size=2000) * 100).tolist() + (rng.integers(-10**6, 10**6, 2000) / 10**5).tolist()
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(round_4(F.col("x")), F.round("x", 4)).collect()
    assert [repr(r[0]) for r in rows] == [repr(r[1]) for r in rows]
