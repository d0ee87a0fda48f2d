"""Hard negatives against a comparison of all pairs, and the score bounds of the codes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm.hard_negatives import Anchors, Codes, coded_vectors, hard_negatives


def _vectors(size: int, n: int = 300) -> list[tuple]:
    """Invented vectors around a few centres, with copies, short ones, zeros, nulls and values that are not finite."""
    rng = np.random.default_rng(size)
    centres = rng.standard_normal((6, size))
    rows = [(i, i % 3, (centres[i % 6] + rng.standard_normal(size)).tolist()) for i in range(n)]
    rows += [(n + i, (i + 1) % 3, rows[i][2]) for i in range(0, 60, 3)]
    rows += [(n + 100, 1, [0.0] * size), (n + 101, 2, [1.0]), (n + 102, 0, []), (-5, 1, rows[0][2]), rows[7]]
    odd = [(None, 1, rows[1][2]), (1000, None, rows[1][2]), (1010, 1, None), (1020, 1, [None] * size),
           (1030, 1, [float("nan")] + [0.0] * (size - 1)), (1040, 1, [float("-inf")]), (1050, 1, [1e300] * size)]
    return rows + odd


def _expected(rows: list[tuple]) -> set[tuple]:
    rows = list({row[0]: row for row in rows[:-7]}.values())
    size = max(len(row[2]) for row in rows)
    parts = [[int(np.floor(256 * x)) for x in row[2]] + [0] * (size - len(row[2])) for row in rows]
    parts = np.array(parts)
    out = set()
    for (anchor, label, _), mine in zip(rows, parts):
        if anchor % 10:
            continue
        ranked = sorted((-int(score), row[0], row[1]) for score, row in zip(parts @ mine, rows))
        for p, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            out |= {(anchor, positive, k + 1, r[1], -p, -r[0]) for k, r in enumerate(fits)}
    return out


@pytest.mark.parametrize("size", [5, 70])
def test_negatives_equal_a_comparison_of_all_pairs(spark, size):
    rows = _vectors(size)
    table = spark.createDataFrame([(*row, "x") for row in rows],
                                  "vec_id long, label int, embedding array<double>, parts string").repartition(4)
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, block=20)
    expected = _expected(rows)
    assert len(expected) > 100
    assert found.count() == len(expected) and {tuple(row) for row in found.collect()} == expected


def test_no_rows_without_anchors_or_vectors(spark):
    table = spark.createDataFrame(_vectors(4)[:9], "vec_id long, label int, embedding array<double>")
    assert hard_negatives(table, F.col("vec_id") < 0).count() == 0
    assert hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_bounds_hold_and_are_narrow(spark):
    coded, size = coded_vectors(spark.createDataFrame(_vectors(64)[:300], "vec_id long, label int, embedding array<double>"))
    codes = Codes.of(coded.toArrow(), size)
    low, high = Anchors(codes).bounds(codes)
    exact = codes.parts @ codes.parts.T
    assert (low <= exact).all() and (exact <= high).all()
    lengths = np.linalg.norm(codes.parts, axis=1)
    assert np.median((high - low) / np.outer(lengths, lengths)) < 0.6
