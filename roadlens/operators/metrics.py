"""Evaluation of (label, score or prediction) tables, grouped by model.

All metrics are aggregations; curves first reduce the rows to one per
(model, distinct score) and then take running totals over the scores with the
range-bucketed helper, so no model's scores are ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.ordering import with_running_totals

EPS = 1e-7


def confusion_counts(df: DataFrame, classes: F.Column, group: str = "model", label: str = "label",
                     pred: str = "predicted") -> DataFrame:
    """Counts per (group, label, predicted) over the full class grid, zero cells included.

    ``classes`` is an array column giving each group's classes.
    """
    counts = df.groupBy(group, label, pred).agg(F.count(F.lit(1)).alias("rows"), F.first(classes).alias("_c"))
    # The grid comes from the counts (a few rows per group), not from another pass over the rows.
    grid = (counts.select(group, "_c").dropDuplicates([group])
              .select(group, F.explode("_c").alias(label), "_c")
              .select(group, label, F.explode("_c").alias(pred)))
    counts = counts.drop("_c")
    return (grid.join(counts, [group, label, pred], "left")
                .select(group, F.col(label).cast("int").alias(label), F.col(pred).cast("int").alias(pred),
                        F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def per_class_report(confusion: DataFrame, group: str = "model", label: str = "label",
                     pred: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted averages (0/0 gives 0)."""
    tp = confusion.filter(F.col(label) == F.col(pred)).select(group, F.col(label).alias("c"), F.col("rows").alias("tp"))
    actual = confusion.groupBy(group, F.col(label).alias("c")).agg(F.sum("rows").alias("support"))
    predicted = confusion.groupBy(group, F.col(pred).alias("c")).agg(F.sum("rows").alias("pred_n"))
    per = tp.join(actual, [group, "c"]).join(predicted, [group, "c"])
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("pred_n")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                       F.col("precision") + F.col("recall")), F.lit(0.0)))
    classes = per.select(group, F.col("c").cast("string").alias("class"), "precision", "recall", "f1",
                         F.col("support").cast("long").alias("support"))
    avgs = per.groupBy(group).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        F.sum("support").cast("long").alias("total"))
    macro = avgs.select(group, F.lit("macro avg").alias("class"), F.col("mp").alias("precision"),
                        F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("total").alias("support"))
    weighted = avgs.select(group, F.lit("weighted avg").alias("class"),
                           F.coalesce("wp", F.lit(0.0)).alias("precision"), F.coalesce("wr", F.lit(0.0)).alias("recall"),
                           F.coalesce("wf", F.lit(0.0)).alias("f1"), F.col("total").alias("support"))
    return classes.unionByName(macro).unionByName(weighted)


def binary_summary(df: DataFrame, group: Sequence[str] = ("model",), label: str = "label",
                   pred: str = "prediction") -> DataFrame:
    """n, accuracy and class-1 precision, recall and F1 per group (0 when a denominator is 0)."""
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg((F.col(label) == F.col(pred)).cast("double")).alias("accuracy"),
        F.count_if((F.col(label) == 1) & (F.col(pred) == 1)).alias("_tp"),
        F.count_if((F.col(label) == 0) & (F.col(pred) == 1)).alias("_fp"),
        F.count_if((F.col(label) == 1) & (F.col(pred) == 0)).alias("_fn"))
    p = F.coalesce(F.try_divide(F.col("_tp"), F.col("_tp") + F.col("_fp")), F.lit(0.0)).cast("double")
    r = F.coalesce(F.try_divide(F.col("_tp"), F.col("_tp") + F.col("_fn")), F.lit(0.0)).cast("double")
    out = agg.withColumn("precision", p).withColumn("recall", r)
    out = out.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                       F.col("precision") + F.col("recall")), F.lit(0.0)))
    return out.drop("_tp", "_fp", "_fn")


def score_groups(df: DataFrame, group: str = "model", label: str = "label", score: str = "score") -> DataFrame:
    """One row per (group, distinct score): positives, negatives, and the running totals of
    both over scores from the highest down (including the score itself), with the group's P and N."""
    per = df.groupBy(group, score).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                       F.count_if(F.col(label) != 1).alias("neg"))
    per = per.withColumn("_desc", -F.col(score))
    run = with_running_totals(per, ["_desc"], {"cum_pos": "pos", "cum_neg": "neg"}, group_cols=[group])
    totals = per.groupBy(group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return run.join(totals, group).drop("_desc")


def roc_points(groups: DataFrame, group: str = "model", score: str = "score") -> DataFrame:
    """(threshold, fpr, tpr) per distinct score, NULL rates when a class is absent, plus the origin."""
    valid = (F.col("P") > 0) & (F.col("N") > 0)
    pts = groups.select(group, F.col(score).alias("threshold"),
                        F.when(valid, F.col("cum_neg") / F.col("N")).cast("double").alias("fpr"),
                        F.when(valid, F.col("cum_pos") / F.col("P")).cast("double").alias("tpr"))
    start = groups.select(group).distinct().select(group, F.lit(None).cast("double").alias("threshold"),
                                                   F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return pts.unionByName(start)


def roc_with_counts(groups: DataFrame, score: str = "score") -> DataFrame:
    """The ROC curve of one model: counts and rates at every distinct score and at the origin, and the area on each row.

    A rate is NULL when its class is absent, and the area when either is.
    """
    # One row of totals, also when nothing was scored.
    p, n, area = groups.agg(F.coalesce(F.max("P"), F.lit(0)), F.coalesce(F.max("N"), F.lit(0)),
                            F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0))).first()
    origin = groups.sparkSession.createDataFrame([(None, 0, 0)], "threshold double, tp long, fp long")
    points = groups.select(F.col(score).alias("threshold"), F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"))
    return points.unionByName(origin).withColumns({
        "tpr": F.try_divide(F.col("tp").cast("double"), F.lit(float(p))),
        "fpr": F.try_divide(F.col("fp").cast("double"), F.lit(float(n))),
        "auc": F.lit(area / (p * n) if p and n else None).cast("double")})


def pr_points(groups: DataFrame, group: str = "model", score: str = "score") -> DataFrame:
    pts = groups.select(group, F.col(score).alias("threshold"),
                        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).cast("double").alias("precision"),
                        F.try_divide(F.col("cum_pos"), F.col("P")).cast("double").alias("recall"))
    end = groups.select(group).distinct().select(group, F.lit(None).cast("double").alias("threshold"),
                                                 F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(end)


def auc_from_groups(groups: DataFrame, group: str = "model") -> DataFrame:
    """Trapezoid area = P(random positive outscores random negative), ties counting half."""
    part = groups.groupBy(group).agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_a"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return part.select(group, F.when((F.col("P") > 0) & (F.col("N") > 0),
                                     F.col("_a") / (F.col("P") * F.col("N"))).cast("double").alias("auc"))


def binned_auc(df: DataFrame, bins: int = 1000, group: str = "model", label: str = "label",
               score: str = "score") -> DataFrame:
    """AUC after grouping scores into at most ``bins`` ordered bins, ties within a bin counting half.

    The edges are approximate quantiles of the positives' and of the
    negatives' scores, so no bin holds more than about ``2 / bins`` of either
    class beside the rows of one repeated score, however scores are spread.
    The binned table has at most ``bins`` rows per model, so its per-model
    window is small whatever the size of the log.
    """
    per_class = bins // 2
    probs = [i / per_class for i in range(1, per_class)]
    positive = (F.col(label) == 1)
    edges = (df.groupBy(group, positive.alias("_c")).agg(F.percentile_approx(score, probs, 20 * per_class).alias("_e"))
             .groupBy(group).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_e")))).alias("_edges")))
    steps = F.array(*[F.lit(1 << k) for k in range(bins.bit_length() - 1, -1, -1)])

    def halve(found, step):
        # Binary search for the number of edges below the score.
        past = (found + step <= F.size("_edges")) & (F.get("_edges", found + step - 1) < F.col(score))
        return F.when(past, found + step).otherwise(found)

    b = F.aggregate(steps, F.lit(0), halve)
    per = df.select(group, label, score).join(edges, group).groupBy(group, b.alias("bin")).agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg"))
    w = Window.partitionBy(group).orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumn("cum_pos", F.sum("pos").over(w))
    totals = per.groupBy(group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return auc_from_groups(per.join(totals, group), group)


def thresholded_f1(df: DataFrame, group: str = "model", label: str = "label", probs: str = "probs",
                   threshold: float = 0.5) -> DataFrame:
    """Micro precision, recall and F1 over one-hot cells; a cell is positive when p > threshold."""
    cells = df.select(group, label, F.posexplode(probs).alias("i", "p"))
    pos = F.col("p") > F.lit(threshold)
    act = F.col("i") == F.col(label)
    agg = cells.groupBy(group).agg(F.count_if(pos & act).cast("long").alias("tp"),
                                   F.count_if(pos & ~act).cast("long").alias("fp"),
                                   F.count_if(~pos & act).cast("long").alias("fn"))
    precision = F.col("tp") / (F.col("tp") + F.col("fp") + F.lit(EPS))
    recall = F.col("tp") / (F.col("tp") + F.col("fn") + F.lit(EPS))
    out = agg.withColumn("precision", precision).withColumn("recall", recall)
    return out.withColumn("f1", 2 * F.col("precision") * F.col("recall") /
                          (F.col("precision") + F.col("recall") + F.lit(EPS)))


def log_loss(df: DataFrame, p_true: F.Column, group: str = "model") -> DataFrame:
    """Mean -ln(clip(p_true, 1e-7, 1 - 1e-7)) per group."""
    p = F.least(F.greatest(p_true, F.lit(EPS)), F.lit(1 - EPS))
    return df.groupBy(group).agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg(-F.log(p)).alias("loss"))
