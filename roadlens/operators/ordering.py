"""Global order without a single-task window.

A window with no PARTITION BY puts every row in one task.  These helpers give
row positions and running totals over a global order while the rows stay
spread over many tasks:

1. sample the order keys once and fix ``buckets - 1`` boundary keys as
   literals (the sample is bounded by the bucket count, not by the data),
2. give every row its bucket by comparing its key with the boundaries - a
   pure expression, so every branch of a plan and every retry after a lost
   executor assigns the same bucket,
3. count each bucket - a table with one row per bucket - and prefix-sum it,
4. finish with a window inside each bucket.

Composite keys are compared as structs, so a frequent leading value still
spreads over several buckets when the later key columns differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import materialize

SAMPLE_PER_BUCKET = 20
# A bucket is ranked by one task: aim for about two million rows per bucket,
# never fewer buckets than shuffle partitions, and at most 4096 boundaries
# (the boundaries are literals in the plan, searched in about 12 comparisons).
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 4096


def _buckets(df: DataFrame, buckets: int | None, n: int = 0) -> int:
    if buckets:
        return buckets
    floor = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return min(MAX_BUCKETS, max(floor, -(-n // ROWS_PER_BUCKET)))


def _key(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def _sort_key(row):
    return tuple((v is not None, v) for v in row)


def range_bounds(df: DataFrame, order: Sequence[str], buckets: int, n: int, seed: int = 17) -> list[tuple]:
    """Up to ``buckets - 1`` increasing boundary keys from a sample of about 20 keys per bucket."""
    if buckets <= 1 or n == 0:
        return []
    fraction = min(1.0, SAMPLE_PER_BUCKET * buckets / n)
    sample = [tuple(r) for r in df.select(*order).sample(False, fraction, seed).collect()]
    sample.sort(key=_sort_key)
    if not sample:
        return []
    bounds = []
    for i in range(1, buckets):
        b = sample[min(len(sample) - 1, (i * len(sample)) // buckets)]
        if not bounds or _sort_key(b) > _sort_key(bounds[-1]):
            bounds.append(b)
    return bounds


def bucket_expr(order: Sequence[str], bounds: list[tuple], types: Sequence) -> Column:
    """Number of boundaries strictly below the row's key, by binary search over literal boundaries."""
    key = _key(order)

    def lit_key(b):
        return F.struct(*[F.lit(v).cast(t).alias(c) for v, t, c in zip(b, types, order)])

    def build(lo: int, hi: int) -> Column:
        # Rows reaching this subtree have between lo and hi boundaries below them.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key <= lit_key(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def with_buckets(df: DataFrame, order: Sequence[str], buckets: int | None = None,
                 out: str = "_rl_bucket", written: bool = False) -> tuple[DataFrame, int]:
    """Add a range bucket over ``order``; also return the row count.

    Unless the caller says it is already ``written``, the input is written
    once first, so that the count, the sample and the ranking pass read files
    instead of recomputing its plan three times.
    """
    if not written:
        df = materialize(df, "ranked_input")
    n = df.count()
    bounds = range_bounds(df, order, _buckets(df, buckets, n), n)
    types = [df.schema[c].dataType for c in order]
    return df.withColumn(out, bucket_expr(order, bounds, types).cast("int")), n


def with_row_index(df: DataFrame, order: Sequence[str], index_col: str = "row_index",
                   buckets: int | None = None, written: bool = False) -> DataFrame:
    """Add the 0-based position of each row in the order given by ``order`` (a total order)."""
    tagged, _ = with_buckets(df, list(order), buckets, written=written)
    sizes = tagged.groupBy("_rl_bucket").agg(F.count(F.lit(1)).alias("_rl_n"))
    # One row per bucket: the bucket count is ours, so the table is safe to broadcast.
    offsets = sizes.select("_rl_bucket", F.coalesce(
        F.sum("_rl_n").over(Window.partitionBy(F.lit(1)).orderBy("_rl_bucket")
                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_rl_offset"))
    local = Window.partitionBy("_rl_bucket").orderBy(*order)
    ranked = tagged.withColumn("_rl_local", F.row_number().over(local))
    out = ranked.join(F.broadcast(offsets), "_rl_bucket")
    return (out.withColumn(index_col, (F.col("_rl_offset") + F.col("_rl_local") - 1).cast("long"))
               .drop("_rl_bucket", "_rl_local", "_rl_offset"))


def with_running_totals(df: DataFrame, order: Sequence[str], sums: dict[str, Column | str], group_cols=(),
                        buckets: int | None = None) -> DataFrame:
    """Add running totals ``sums`` (name -> expression) over ``order``, restarting per ``group_cols``.

    The total on a row includes the row itself.  Buckets are ranges of
    (group_cols, order); each bucket computes its own running sums, and the
    totals of all earlier buckets of the same group are added from a table
    with at most one row per (bucket, group).
    """
    groups = list(group_cols)
    named = {k: (F.col(v) if isinstance(v, str) else v) for k, v in sums.items()}
    base = df.withColumns({f"_rl_v_{k}": v for k, v in named.items()})
    tagged, _ = with_buckets(base, [*groups, *order])
    local_w = (Window.partitionBy("_rl_bucket", *groups).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = tagged.withColumns({f"_rl_local_{k}": F.sum(f"_rl_v_{k}").over(local_w) for k in named})
    totals = tagged.groupBy("_rl_bucket", *groups).agg(*[F.sum(f"_rl_v_{k}").alias(f"_rl_tot_{k}") for k in named])
    prior_w = (Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(1))).orderBy("_rl_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rl_bucket", *groups, *[
        F.coalesce(F.sum(f"_rl_tot_{k}").over(prior_w), F.lit(0)).alias(f"_rl_off_{k}") for k in named])
    out = tagged.join(F.broadcast(offsets) if not groups else offsets, ["_rl_bucket", *groups])
    out = out.withColumns({k: F.col(f"_rl_off_{k}") + F.col(f"_rl_local_{k}") for k in named})
    return out.drop("_rl_bucket", *[f"_rl_{p}_{k}" for k in named for p in ("v", "local", "off")])


def slice_rows(df: DataFrame, order: Sequence[str], start: int, end: int, index_col: str = "row_number",
               buckets: int | None = None, written: bool = False) -> DataFrame:
    """Rows start <= position < end in ``order`` (0-based), with their position.

    Only the buckets that overlap the slice are ranked: their list is found
    from the per-bucket counts (one row per bucket) and applied as a filter
    before the window, so the rest of the table is never sorted.
    """
    tagged, _ = with_buckets(df, list(order), buckets, written=written)
    sizes = tagged.groupBy("_rl_bucket").agg(F.count(F.lit(1)).alias("_rl_n"))
    offsets = sizes.select("_rl_bucket", "_rl_n", F.coalesce(
        F.sum("_rl_n").over(Window.partitionBy(F.lit(1)).orderBy("_rl_bucket")
                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_rl_offset"))
    # At most one row per bucket reaches the driver.
    wanted = {r["_rl_bucket"]: r["_rl_offset"] for r in offsets.collect()
              if r["_rl_offset"] < end and r["_rl_offset"] + r["_rl_n"] > start}
    if not wanted:
        return tagged.limit(0).drop("_rl_bucket").withColumn(index_col, F.lit(0).cast("long"))
    offset_of = F.create_map(*[x for b, o in wanted.items() for x in (F.lit(b), F.lit(o))])
    picked = tagged.filter(F.col("_rl_bucket").isin(list(wanted)))
    local = Window.partitionBy("_rl_bucket").orderBy(*order)
    ranked = picked.withColumn(index_col, (offset_of[F.col("_rl_bucket")] + F.row_number().over(local) - 1)
                               .cast("long"))
    return ranked.filter((F.col(index_col) >= start) & (F.col(index_col) < end)).drop("_rl_bucket")


def after_first(stored: DataFrame, order: Sequence[str], n: int) -> Column:
    """True for all but the first ``n`` rows of a stored table in ``order`` (a total order).

    Only the range that holds the ``n``-th row is sorted; every row is then compared with that row's key.
    """
    if n <= 0:
        return F.lit(True)
    last = slice_rows(stored.select(*order), order, n - 1, n, written=True).select(*order).first()
    if last is None:
        return F.lit(False)
    return bucket_expr(order, [tuple(last)], [stored.schema[c].dataType for c in order]) == 1
