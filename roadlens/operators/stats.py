"""Quantiles and distribution tails that scale.

``exact_quantiles`` sorts only the values next to the quantiles: a sketch says
about where they lie, and counts narrow that down.  ``approx_quantiles``
is Spark's Greenwald-Khanna sketch with a stated rank error.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.columns import finite_or_null
from roadlens.session import materialize

# Cuts of a sketch per group, and the values that are sorted in the end.
CUTS = 1000
SORTED_ROWS = 4_000_000


def to_long(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), finite: bool = True,
            name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` into (name, value) rows as doubles, dropping NULL (and non-finite) values."""
    cast = df.select(*keep, *[(finite_or_null(F.col(c).cast("double")) if finite else F.col(c).cast("double")).alias(c)
                              for c in columns])
    long = cast.unpivot(list(keep), list(columns), name, value)
    return long.filter(F.col(value).isNotNull())


def exact_quantiles(long: DataFrame, probs: Sequence[float], group: str = "column",
                    value: str = "value") -> DataFrame:
    """Interpolated quantiles per group: position p (n - 1) of the sorted values.

    Returns one row per (group, p) with columns group, p, q, n.  ``long`` should be stored, as it is scanned three times.
    Groups are few: their quantiles are put together on the driver.
    """
    def places(n: int) -> list[float]:
        return [p * (n - 1) for p in probs]

    found, sizes = order_statistics(long, lambda _, n: {f(x) for x in places(n) for f in (math.floor, math.ceil)}, group, value)
    rows = []
    for g, n in sizes.items():
        for p, place in zip(probs, places(n)):
            low, high = found[g, math.floor(place)], found[g, math.ceil(place)]
            rows.append((g, float(p), low + (place - math.floor(place)) * (high - low), n))
    return long.sparkSession.createDataFrame(rows, f"{group} {long.schema[group].dataType.simpleString()}, p double, q double, n long")


def _cell(value: str, cuts: str, most: int) -> F.Column:
    """Where a value lies among its group's ``most`` cuts or fewer: twice the number below it, and one more if it is a cut itself.

    Plain comparisons run as compiled code; a function over the array would be interpreted for every value.
    """
    def passed(i: int) -> F.Column:
        cut = F.get(cuts, F.lit(i))
        return F.when(F.col(value) > cut, 2).when(F.col(value) == cut, 1).otherwise(0)

    return sum((passed(i) for i in range(1, most)), passed(0))


def order_statistics(long: DataFrame, wanted: Callable[[object, int], set[int]], group: str = "column",
                     value: str = "value", sorted_rows: int = SORTED_ROWS) -> tuple[dict, dict]:
    """The values at some positions of each group's sorted values, by (group, position), and the size of each group.

    ``wanted`` gives the 0-based positions for a group and its size.

    A sketch proposes cuts around each wanted position.  Counting the values
    between the cuts shows exactly where the position falls: on a cut, which is
    then the answer, or into one gap.  Only values in such gaps are kept, a few
    in a thousand, until at most ``sorted_rows`` are left to be sorted.
    """
    found: dict = {}
    # Each gap under search is a group of its own: its name, and which position inside it answers which question.
    rows = long.select(F.col(group).alias("_g"), F.col(value).alias("_v"))
    sizes = {r["_g"]: r["n"] for r in rows.groupBy("_g").agg(F.count("*").alias("n")).collect()}
    asked = {g: {k: [(g, k)] for k in wanted(g, n)} for g, n in sizes.items()}
    left = sum(sizes.values())
    while asked and left > sorted_rows:
        sketch = rows.groupBy("_g").agg(F.count("*").alias("n"), F.percentile_approx(
            "_v", [i / CUTS for i in range(CUTS + 1)], 10 * CUTS).alias("cuts"))
        cuts = {}
        for r in sketch.collect():
            at = [k / max(r["n"] - 1, 1) * CUTS for k in asked.get(r["_g"], ())]
            cuts[r["_g"]] = sorted({r["cuts"][min(max(i, 0), CUTS)] for x in at for i in (math.floor(x) - 1, math.ceil(x) + 1)})
        table = rows.sparkSession.createDataFrame(
            list(cuts.items()), f"_g {rows.schema['_g'].dataType.simpleString()}, _cuts array<double>")
        cell = _cell("_v", "_cuts", max(map(len, cuts.values())))
        tagged = rows.join(F.broadcast(table), "_g").select("_g", "_v", cell.alias("_cell"))
        gaps, left = {}, 0
        before: dict = {}
        for g, c, n in sorted(map(tuple, tagged.groupBy("_g", "_cell").agg(F.count("*")).collect())):
            start = before.get(g, 0)
            before[g] = start + n
            inside = {k - start: questions for k, questions in asked.get(g, {}).items() if start <= k < start + n}
            if inside and c % 2:
                found |= {question: cuts[g][c // 2] for questions in inside.values() for question in questions}
            elif inside:
                gaps[g, c] = (len(gaps), inside)
                left += n
        asked = dict(gaps.values())
        if gaps:
            names = rows.sparkSession.createDataFrame(
                [(g, c, name) for (g, c), (name, _) in gaps.items()],
                f"_g {rows.schema['_g'].dataType.simpleString()}, _cell int, _gap int")
            rows = materialize(tagged.join(F.broadcast(names), ["_g", "_cell"]).select(F.col("_gap").alias("_g"), "_v"), "gaps")
    places = [(g, k) for g, inside in asked.items() for k in inside]
    if places:
        ranked = rows.withColumn("_k", F.row_number().over(Window.partitionBy("_g").orderBy("_v")) - 1)
        wanted_rows = rows.sparkSession.createDataFrame(places, f"_g {rows.schema['_g'].dataType.simpleString()}, _k int")
        picked = ranked.join(F.broadcast(wanted_rows), ["_g", "_k"])
        found |= {question: r["_v"] for r in picked.collect() for question in asked[r["_g"]][r["_k"]]}
    return found, sizes


def approx_quantiles(long: DataFrame, probs: Sequence[float], accuracy: int = 10000,
                     group: str = "column", value: str = "value") -> DataFrame:
    """Approximate quantiles per group, each an actual value with rank error at most n / accuracy."""
    agg = long.groupBy(group).agg(
        F.percentile_approx(value, list(map(float, probs)), accuracy).alias("_qs"),
        F.count(F.lit(1)).alias("n"))
    return agg.select(group, F.posexplode("_qs").alias("_i", "q"), "n").select(
        group, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"), "q", "n")


def quantiles_wide(qs: DataFrame, names: dict[float, str], group: str = "column") -> DataFrame:
    """Pivot (group, p, q) rows into one column per probability."""
    return qs.groupBy(group).agg(*[F.max(F.when(F.abs(F.col("p") - F.lit(p)) < 1e-12, F.col("q"))).alias(n)
                                   for p, n in names.items()])


# ---------------------------------------------------------------------------
# F distribution tail for ANOVA, evaluated on the small result table.

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(x: float, a: float, b: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def f_survival(f: float, d1: float, d2: float) -> float:
    """P(F(d1, d2) > f)."""
    if f is None or d1 is None or d2 is None or math.isnan(f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


@F.pandas_udf(T.DoubleType())
def f_survival_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    out = []
    for a, b, c in zip(f, d1, d2):
        if pd.isna(a) or pd.isna(b) or pd.isna(c):
            out.append(None)
        else:
            out.append(f_survival(float(a), float(b), float(c)))
    return pd.Series(out, dtype="float64")
