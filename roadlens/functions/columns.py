"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  They are written to be NULL-safe: Spark's ``least`` and
``greatest`` skip NULL, and NaN compares greater than every number, so the
obvious forms would silently turn missing values into bounds or turns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL and an infinite value goes to the near bound."""
    c = _col(c)
    if lo is not None and hi is not None:
        return F.when(c < F.lit(lo), F.lit(float(lo))).when(c > F.lit(hi), F.lit(float(hi))).otherwise(c)
    if lo is not None:
        return F.when(c < F.lit(lo), F.lit(float(lo))).otherwise(c)
    if hi is not None:
        return F.when(c > F.lit(hi), F.lit(float(hi))).otherwise(c)
    return c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that it is treated as missing rather than as a huge number."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def finite_or_null(c) -> Column:
    """NULL for NaN and for +-Infinity; other values unchanged."""
    c = _col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def wrap_degrees(d) -> Column:
    """Map an angle difference in degrees into [-180, 180)."""
    return F.pmod(_col(d) + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def file_id_from_path(path) -> Column:
    """Base name of a path up to its first dot: '/a/07_tracks.v2.csv' -> '07_tracks'."""
    base = F.substring_index(_col(path), "/", -1)
    return F.substring_index(base, ".", 1)


def decide_binary(score, threshold: float = 0.5) -> Column:
    """1 when score > threshold (so exactly the threshold gives 0), NULL for a NULL score."""
    s = _col(score)
    return F.when(s.isNull(), F.lit(None).cast("int")).otherwise((s > F.lit(threshold)).cast("int"))


def argmax_first(arr) -> Column:
    """0-based position of the largest entry, the first one on ties; NULL for NULL or empty."""
    a = _col(arr)
    return F.when(a.isNull() | (F.size(a) == 0), F.lit(None).cast("int")).otherwise(
        (F.array_position(a, F.array_max(a)) - 1).cast("int"))


def one_hot(label, num_classes: int) -> Column:
    """Class index -> list of floats with 1.0 at the index and 0.0 elsewhere."""
    lab = _col(label)
    return F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)),
                       lambda i: F.when(i == lab, F.lit(1.0)).otherwise(F.lit(0.0)).cast("float"))
