"""Profiling operators: the tables behind the reports and plots.

All of them are aggregations with partial (map-side) combining; wherever a
small statistics table meets the rows again, it has one row per column or per
class, a size fixed by the caller, and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import file_id_from_path, finite_or_null
from roadlens.operators import stats as S
from roadlens.session import materialize


def file_ids(df: DataFrame, keys: Sequence[str] = ("recordingId",), path: str = "source_file") -> DataFrame:
    """One row per distinct (keys, path) with its file id and row count."""
    return (df.groupBy(*keys, path).agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("file_id", file_id_from_path(path)))


def recording_overview(df: DataFrame, keys: Sequence[str] = ("recordingId", "trackId"),
                       path: str = "source_file") -> DataFrame:
    """Rows and distinct tracks per file id, plus an overall row with file_id NULL.

    Rows are first reduced to one per (file, track), so the rollup only sees
    per-track counts.
    """
    per_track = df.groupBy(file_id_from_path(path).alias("file_id"), *keys).agg(F.count(F.lit(1)).alias("_n"))
    return (per_track.rollup("file_id")
            .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("tracks")))


def missing_counts(df: DataFrame, table: str) -> DataFrame:
    """(table, column, missing) for every column with NULL or NaN values; infinity is not missing."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = c.isNull()
        if f.dataType.typeName() in ("double", "float"):
            miss = miss | F.isnan(c)
        exprs.append(F.count_if(miss).cast("long").alias(f.name))
    wide = df.agg(*exprs)
    long = wide.unpivot([], [f.name for f in df.schema.fields], "column", "missing")
    return long.filter(F.col("missing") > 0).select(F.lit(table).alias("table"), "column", "missing")


def describe(df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, q25, q50, q75, max of each column over its finite values.

    The input columns are written once; the moments and the quantile passes
    unpivot that table as they scan it.
    """
    long = S.to_long(materialize(df.select(*columns), "describe_input"), columns)
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).cast("long").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    probs = {0.25: "q25", 0.5: "q50", 0.75: "q75"}
    qs = S.exact_quantiles(long, list(probs)) if exact else \
        S.approx_quantiles(long, list(probs), accuracy)
    wide = S.quantiles_wide(qs, probs)
    # A column without finite values has no statistics, but still its row.
    named = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    found = named.join(moments, "column", "left").join(wide, "column", "left")
    return found.select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max")


def label_distribution(df: DataFrame, label: str = "turn_label") -> DataFrame:
    """Count and share per label, ranked by count (ties by label); one row per label present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast("long").alias("frames"))
    # The counts table has one row per label, so these global windows are tiny.
    everything = Window.partitionBy(F.lit(1))
    ranked = Window.partitionBy(F.lit(1)).orderBy(F.col("frames").desc(), F.col(label))
    return counts.select(label, "frames", (F.col("frames") / F.sum("frames").over(everything)).alias("share"),
                         F.row_number().over(ranked).cast("int").alias("rank"))


def label_crosstab(counts: DataFrame, row: str, label: str, values: Sequence[str]) -> DataFrame:
    """Pivot (row, label, n) counts into one column per label value, 0 where absent."""
    wide = counts.groupBy(row).pivot(label, list(values)).agg(F.sum("n"))
    return wide.select(row, *[F.coalesce(F.col(v), F.lit(0)).cast("long").alias(v) for v in values])


def class_feature_stats(df: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """Mean and sample std per label of each column, NULLs ignored."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    return df.groupBy(label).agg(*aggs)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation and complete-pair count for every ordered pair of columns.

    Each row is exploded into its complete pairs (both values finite) and one
    aggregation per pair follows; it combines map-side, so only one partial
    state per pair leaves each task.  A constant column or fewer than two pairs
    gives NULL; the diagonal is 1 otherwise.
    """
    fin = df.select(*[finite_or_null(F.col(c)).alias(c) for c in columns])
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    cells = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                               F.col(a).alias("x"), F.col(b).alias("y")) for a, b in pairs])
    long = fin.select(F.explode(cells).alias("c")).select("c.*").filter(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = long.groupBy("column_a", "column_b").agg(
        F.count(F.lit(1)).cast("long").alias("pairs"), F.covar_pop("x", "y").alias("_c"),
        F.stddev_pop("x").alias("_sa"), F.stddev_pop("y").alias("_sb"))
    # Pairs with no complete rows still get a row, with 0 pairs and a NULL correlation.
    grid = df.sparkSession.createDataFrame(pairs, "column_a string, column_b string")
    full = grid.join(F.broadcast(agg), ["column_a", "column_b"], "left").withColumn(
        "pairs", F.coalesce("pairs", F.lit(0)).cast("long"))
    defined = (F.col("pairs") >= 2) & (F.col("_sa") > 0) & (F.col("_sb") > 0)
    corr = F.when(defined & (F.col("column_a") == F.col("column_b")), F.lit(1.0)).when(
        defined, F.try_divide(F.col("_c"), F.col("_sa") * F.col("_sb")))
    upper = full.select("column_a", "column_b", "pairs", corr.alias("corr"))
    lower = upper.filter(F.col("column_a") != F.col("column_b")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "pairs", "corr")
    return upper.unionByName(lower)


def anova_f(df: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """One-way ANOVA F and p-value of each column across the label's groups, NULLs ignored."""
    long = S.to_long(df, columns, keep=[label], finite=False, name="feature")
    groups = long.groupBy("feature", label).agg(
        F.count(F.lit(1)).alias("n_g"), F.avg("value").alias("mean_g"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("ss_g"))
    per = groups.groupBy("feature").agg(
        F.count(F.lit(1)).cast("long").alias("groups"), F.sum("n_g").cast("long").alias("n"),
        (F.sum(F.col("n_g") * F.col("mean_g")) / F.sum("n_g")).alias("grand"),
        F.sum("ss_g").alias("ssw"),
        F.collect_list(F.struct("n_g", "mean_g")).alias("_g"))
    ssb = F.aggregate("_g", F.lit(0.0),
                      lambda acc, g: acc + g["n_g"] * (g["mean_g"] - F.col("grand")) * (g["mean_g"] - F.col("grand")))
    valid = (F.col("groups") >= 2) & (F.col("n") > F.col("groups")) & (F.col("ssw") > 0)
    fstat = F.when(valid, (ssb / (F.col("groups") - 1)) / (F.col("ssw") / (F.col("n") - F.col("groups"))))
    out = per.select("feature", "groups", "n", fstat.alias("f"))
    p = S.f_survival_udf(F.col("f"), (F.col("groups") - 1).cast("double"), (F.col("n") - F.col("groups")).cast("double"))
    return out.withColumn("p", F.when(F.col("f").isNotNull(), p))


def class_histogram(df: DataFrame, label: str, bins: dict[str, int]) -> DataFrame:
    """Counts per (column, bin, label) in shared equal-width bins per column (finite values only)."""
    long = S.to_long(df, list(bins), keep=[label])
    ranges = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    nbins = F.create_map(*[x for c, b in bins.items() for x in (F.lit(c), F.lit(b))])
    # One row per column: a table whose size is fixed by ``bins``.
    binned = long.join(F.broadcast(ranges), "column").withColumn("B", nbins[F.col("column")])
    width = (F.col("hi") - F.col("lo")) / F.col("B")
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.col("B")) + 1, F.col("B")))
    binned = binned.withColumn("bin", b.cast("int")).withColumn("w", width)
    return (binned.groupBy("column", "bin", label)
            .agg(F.count(F.lit(1)).cast("long").alias("frames"), F.first("lo").alias("lo"), F.first("w").alias("w"))
            .select("column", "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"), label, "frames"))


def quantile_timeline(df: DataFrame, value: str, label: str, bins: int = 20, exact: bool = True,
                      accuracy: int = 10000) -> DataFrame:
    """Counts per (bin, label) in ``bins`` quantile bins of ``value``, closed on the right.

    A value's bin is 1 plus the number of inner edges strictly below it, so the
    lowest edge belongs to bin 1.  Exact edges interpolate at p (n - 1);
    approximate inner edges are values within rank error n / accuracy, with
    exact end points.
    """
    long = materialize(S.to_long(df, [value], finite=False), "timeline_long")
    probs = [i / bins for i in range(bins + 1)]
    if exact:
        qs = S.exact_quantiles(long, probs)
    else:
        inner = S.approx_quantiles(long, probs[1:-1], accuracy)
        ends = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                          F.count(F.lit(1)).alias("n"))
        qs = inner.unionByName(ends.select("column", F.lit(0.0).alias("p"), F.col("lo").alias("q"), "n")) \
                  .unionByName(ends.select("column", F.lit(1.0).alias("p"), F.col("hi").alias("q"), "n"))
    edges = qs.groupBy("column").agg(F.sort_array(F.collect_list(F.struct("p", "q"))).alias("_e")) \
              .select(F.lit(1).alias("_k"), F.transform("_e", lambda s: s["q"]).alias("_edges"))
    # A single row of bins + 1 edges, joined to every row on a constant key.
    tagged = (df.select(F.col(value).cast("double").alias("_v"), label, F.lit(1).alias("_k"))
              .join(F.broadcast(edges), "_k"))
    inner_edges = F.slice("_edges", 2, bins - 1)
    b = (F.size(F.filter(inner_edges, lambda e: e < F.col("_v"))) + 1).cast("int")
    tagged = tagged.withColumn("bin", b)
    return (tagged.groupBy("bin", label)
            .agg(F.count(F.lit(1)).cast("long").alias("frames"), F.first("_edges").alias("_edges"))
            .select("bin", F.element_at("_edges", F.col("bin")).alias("lower"),
                    F.element_at("_edges", F.col("bin") + 1).alias("upper"), label, "frames"))
