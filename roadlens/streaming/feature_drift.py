"""How far the live feed's features have moved from the stored tracks, hour by hour.

Drift shows without labels when the turn model needs retraining.  The distance is
the largest difference between the two distributions' shares at or below a value
(the Kolmogorov-Smirnov distance).  Values are counted in bins between quantiles
of the stored tracks, and each quantile has a bin of its own, so a value that many
rows share costs no precision.  No bin between quantiles holds more than about
``1 / CUTS`` of the stored rows, which bounds the error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.clean import sanitize_nonfinite
from roadlens.session import materialize

CUTS = 400


def round_4(value: F.Column) -> F.Column:
    """``F.round(value, 4)``, which goes through decimal text, in plain arithmetic where that gives the same number.

    Large values, and those so near the middle between two results that a product may fall on the wrong side, are left to ``F.round``.
    """
    scaled = value * 10000
    clear = (F.abs(value) < 1e5) & (F.abs(F.abs(scaled - F.rint(scaled)) - 0.5) > 1e-6)
    # Adding 0 turns -0.0 into 0.0.
    return F.when(clear, F.rint(scaled) / 10000 + F.lit(0.0)).otherwise(F.round(value, 4))


def _rounded(df: DataFrame, features: Sequence[str], extra: Sequence[F.Column] = ()) -> DataFrame:
    clean = sanitize_nonfinite(df, features)
    return clean.select(*extra, *[round_4(F.col(c)).alias(c) for c in features])


def _cuts(stored: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Bin borders per feature: each quantile of the stored values, and the next number after it."""
    shares = F.array(*[F.lit(i / CUTS) for i in range(CUTS + 1)])
    # One row with a fixed number of quantiles per feature.
    quantiles = stored.agg(*[F.percentile_approx(c, shares, 10000).alias(c) for c in features]).first()
    borders = {}
    for c in features:
        values = {b for q in quantiles[c] or [0.0] for b in (q, math.nextafter(q, math.inf))}
        borders[c] = [-math.inf, *sorted(values), math.inf]
    return borders


def _bin_counts(df: DataFrame, borders: dict[str, list[float]], keys: Sequence[str] = ()) -> DataFrame:
    """Rows per key, feature and bin; the bin of missing values is NULL."""
    features = list(borders)
    binned = Bucketizer(inputCols=features, outputCols=[f"_{c}" for c in features], splitsArray=list(borders.values()),
                        handleInvalid="keep").transform(df)
    bins = F.array(*[F.struct(F.lit(c).alias("feature"), F.when(F.col(c).isNotNull(), F.col(f"_{c}")).alias("bin"))
                     for c in features])
    return binned.select(*keys, F.inline(bins)).groupBy(*keys, "feature", "bin").agg(F.count("*").alias("n"))


def feature_distance(live: DataFrame, stored: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows, share of missing values and distance from the stored values, per feature and hour of ``arrived_at``.

    The distance is NULL when either side has no value.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("arrived_at") / 3600) * 3600).alias("hour")
    # Read twice: for the borders, and for the counts between them.
    past = materialize(_rounded(stored, features), "stored_features")
    borders = _cuts(past, features)
    now = _bin_counts(_rounded(live, features, [hour]), borders, ["hour"])
    base = _bin_counts(past, borders).filter("bin IS NOT NULL")

    rows = now.groupBy("feature", "hour").agg(
        F.sum("n").alias("frames"), F.coalesce(F.sum(F.when(F.col("bin").isNull(), F.col("n"))), F.lit(0)).alias("_missing"))
    # Every group below has at most one row per bin and side.
    both = now.filter("bin IS NOT NULL").select("feature", "hour", "bin", F.col("n").alias("live"), F.lit(0).alias("stored")).unionByName(
        rows.join(base, "feature").select("feature", "hour", "bin", F.lit(0).alias("live"), F.col("n").alias("stored")))
    both = both.groupBy("feature", "hour", "bin").agg(F.sum("live").alias("live"), F.sum("stored").alias("stored"))
    group = Window.partitionBy("feature", "hour")
    upto = group.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)

    def share(side: str) -> F.Column:
        return F.try_divide(F.sum(side).over(upto), F.sum(side).over(group))

    distance = (both.select("feature", "hour", F.abs(share("live") - share("stored")).alias("d"))
                .groupBy("feature", "hour").agg(F.max("d").alias("distance")))
    return rows.join(distance, ["feature", "hour"], "left").select(
        "feature", "hour", "frames", (F.col("_missing") / F.col("frames")).alias("missing"), "distance")
