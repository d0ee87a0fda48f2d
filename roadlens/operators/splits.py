"""Train / test splits: by unit hash, exact-size random, chronological, by recording, validation tail.

Units are tracks (or rows or windows).  Every split is a pure function of the
seed and the unit keys, so it is the same on every run and for any input order
or partitioning.  Exact-size splits rank units with the range-partitioned row
index instead of a single-task window; splits by time look for the one key at
which they part.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.ordering import after_first, with_row_index
from roadlens.session import materialize

_MASK53 = (1 << 53) - 1


def unit_hash(keys: Sequence[str], seed: int = 42) -> F.Column:
    """Seeded 64-bit hash of the key columns mapped uniformly to [0, 1)."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(float(1 << 53))


def split_hashed(units: DataFrame, keys: Sequence[str], test_share: float = 0.2, seed: int = 42,
                 out: str = "split") -> DataFrame:
    """'test' when the seeded hash of the unit key is below ``test_share``; independent per unit."""
    return units.withColumn(out, F.when(unit_hash(keys, seed) < F.lit(test_share), "test").otherwise("train"))


def split_exact(units: DataFrame, keys: Sequence[str], test_share: float = 0.2, seed: int = 42,
                out: str = "split") -> DataFrame:
    """Exactly ceil(test_share * n) units are 'test': those with the smallest seeded hashes.

    Ties of the hash are broken by the keys, so the order is total.
    """
    ranked = with_row_index(units.withColumn("_u", unit_hash(keys, seed)), ["_u", *keys], "_rank")
    n = units.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    joined = ranked.withColumn("_k", F.lit(1)).join(F.broadcast(n), "_k")
    return (joined.withColumn(out, F.when(F.col("_rank") < F.ceil(F.lit(test_share) * F.col("_n")), "test")
                              .otherwise("train"))
                  .drop("_u", "_rank", "_k", "_n"))


def split_chronological(rows: DataFrame, order: Sequence[str], train_share: float = 0.8,
                        out: str = "split") -> DataFrame:
    """The first floor(train_share * n) rows in ``order`` (a total order) train, the rest test."""
    stored = materialize(rows, "chronological")
    test = after_first(stored, order, math.floor(train_share * stored.count()))
    return stored.withColumn(out, F.when(test, "test").otherwise("train"))


def validation_tail(train: DataFrame, order: Sequence[str], share: float = 0.2,
                    out: str = "is_validation") -> DataFrame:
    """Flag the last ceil(share * m) of m training rows in ``order`` (a total order)."""
    stored = materialize(train, "training_rows")
    m = stored.count()
    return stored.withColumn(out, after_first(stored, order, m - math.ceil(share * m)))


def split_by_values(units: DataFrame, column: str, train_values: Sequence, out: str = "split") -> DataFrame:
    """'train' when ``column`` is one of ``train_values``, else 'test'."""
    return units.withColumn(out, F.when(F.col(column).isin(list(train_values)), "train").otherwise("test"))
