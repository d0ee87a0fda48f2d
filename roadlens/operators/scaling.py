"""Scalers and class weights as fit -> statistics table -> transform.

A fitted scaler is a DataFrame with one row per column (its size is the number
of feature columns), so applying it is a broadcast join, and it can be written
beside a model and reloaded to scale new data the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.columns import finite_or_null
from roadlens.operators import stats as S


def fit_standard(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, mean, std) over finite values; population std, 0 replaced by 1."""
    long = S.to_long(df, columns)
    stats = long.groupBy("column").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    return stats.withColumn("std", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def fit_robust(df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = 10000,
               finite: bool = True) -> DataFrame:
    """(column, q25, median, q75, iqr) over the values (finite only by default); iqr 0 becomes 1."""
    long = S.to_long(df, columns, finite=finite)
    probs = {0.25: "q25", 0.5: "median", 0.75: "q75"}
    qs = S.exact_quantiles(long, list(probs)) if exact else \
        S.approx_quantiles(long, list(probs), accuracy)
    wide = S.quantiles_wide(qs, probs)
    iqr = F.col("q75") - F.col("q25")
    return wide.withColumn("iqr", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr))


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, min, max) over non-NULL, non-NaN values."""
    long = S.to_long(df, columns, finite=False).filter(~F.isnan("value"))
    return long.groupBy("column").agg(F.min("value").alias("min"), F.max("value").alias("max"))


def _apply(df: DataFrame, stats: DataFrame, columns: Sequence[str], names: Sequence[str], fn) -> DataFrame:
    """Pivot the per-column statistics into one row and apply ``fn(value, *stats)`` per column."""
    wide = stats.groupBy().agg(*[F.first(F.when(F.col("column") == c, F.col(n)), ignorenulls=True).alias(f"_{c}_{n}")
                                 for c in columns for n in names]).withColumn("_k", F.lit(1))
    joined = df.withColumn("_k", F.lit(1)).join(F.broadcast(wide), "_k")
    out = joined.withColumns({c: fn(finite_or_null(F.col(c).cast("double")), *[F.col(f"_{c}_{n}") for n in names])
                              for c in columns})
    return out.drop("_k", *[f"_{c}_{n}" for c in columns for n in names])


def apply_standard(df: DataFrame, stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x - mean) / std per column; non-finite inputs give NULL."""
    return _apply(df, stats, columns, ("mean", "std"), lambda x, m, s: (x - m) / s)


def apply_robust(df: DataFrame, stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x - median) / iqr per column; non-finite inputs give NULL."""
    return _apply(df, stats, columns, ("median", "iqr"), lambda x, m, s: (x - m) / s)


def apply_minmax(df: DataFrame, stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min), 0 for a constant column; NULL and NaN give NULL."""
    return _apply(df, stats, columns, ("min", "max"),
                  lambda x, lo, hi: F.when(hi == lo, F.when(x.isNotNull(), F.lit(0.0))).otherwise((x - lo) / (hi - lo)))


def save_stats(stats: DataFrame, path: str) -> str:
    """Write fitted statistics (a handful of rows) as one Parquet file."""
    stats.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def load_stats(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Class weights.

def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """(label, n_label, weight = n / (k * n_label)) for each class present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("frames"))
    total = counts.agg(F.sum("frames").alias("_n"), F.count(F.lit(1)).alias("_k")).withColumn("_j", F.lit(1))
    return (counts.withColumn("_j", F.lit(1)).join(F.broadcast(total), "_j")
                  .select(label, F.col("frames").cast("long").alias("frames"),
                          (F.col("_n") / (F.col("_k") * F.col("frames"))).alias("weight")))


def fixed_weights(label, weights: dict[int, float]) -> F.Column:
    """Weight column from a fixed class -> weight map."""
    m = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    lab = F.col(label) if isinstance(label, str) else label
    return m[lab]


def attach_weights(df: DataFrame, weights: DataFrame, label: str, weight: str = "weight",
                   out: str = "weight") -> DataFrame:
    """Join a per-class weight table (one row per class) onto the rows."""
    w = weights.select(F.col(label).alias("_wl"), F.col(weight).alias("_wv"))
    return df.join(F.broadcast(w), F.col(label) == F.col("_wl"), "left").withColumn(out, F.col("_wv")).drop("_wl", "_wv")
