"""Quality of logged model scores (prediction_log), per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.columns import argmax_first, decide_binary
from roadlens.operators import metrics as M
from roadlens.sources.tables import read_table

BINARY_TASKS = ("turn", "stop")


def predicted_class() -> F.Column:
    """The class that a log record decides for: the first largest lane probability, or whether the score is above 0.5."""
    return F.when(F.col("task") == "lane", argmax_first("probs")).otherwise(decide_binary("score"))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log record once (repeated deliveries are identical) with its predicted class."""
    log = read_table(spark, data_dir, "prediction_log").dropDuplicates(["log_id"])
    return log.withColumn("predicted", predicted_class())


def decide_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class per record: score above 0.5, or the first largest lane probability."""
    return predictions(spark, data_dir).select("log_id", "task", "model", "predicted")


def _classes() -> F.Column:
    return F.when(F.col("task") == "lane", F.array(F.lit(0), F.lit(1), F.lit(2))).otherwise(F.array(F.lit(0), F.lit(1)))


def _decided(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(spark, data_dir).filter(F.col("label").isNotNull() & F.col("predicted").isNotNull())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per model and (label, predicted) over the task's class grid."""
    return M.confusion_counts(_decided(spark, data_dir), _classes())


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, and macro and weighted averages, per model."""
    return M.per_class_report(confusion_matrix(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of correct predictions per model."""
    return _decided(spark, data_dir).groupBy("model").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"))


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy of the probability given to the true class, per model."""
    log = predictions(spark, data_dir).filter(F.col("label").isNotNull())
    lane = F.col("task") == "lane"
    usable = F.when(lane, F.col("probs").isNotNull() & (F.size("probs") > F.col("label")) & (F.col("label") >= 0)) \
              .otherwise(F.col("score").isNotNull())
    rows = log.filter(usable)
    p_true = F.when(lane, F.element_at("probs", (F.col("label") + 1).cast("int"))) \
              .when(F.col("label") == 1, F.col("score")).otherwise(1 - F.col("score"))
    return M.log_loss(rows, p_true)


def thresholded_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro precision, recall and F1 over one-hot cells of the lane probabilities."""
    lane = predictions(spark, data_dir).filter(
        (F.col("task") == "lane") & F.col("label").isNotNull() & F.col("probs").isNotNull() & (F.size("probs") == 3))
    return M.thresholded_f1(lane).select("model", "tp", "fp", "fn", "precision", "recall", "f1")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(spark, data_dir).filter(
        F.col("task").isin(*BINARY_TASKS) & F.col("label").isNotNull() & F.col("score").isNotNull())


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """(fpr, tpr) at every distinct score per binary model, plus the origin."""
    return M.roc_points(M.score_groups(_scored(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve per binary model."""
    return M.auc_from_groups(M.score_groups(_scored(spark, data_dir)))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve from 1,000 score bins per binary model."""
    return M.binned_auc(_scored(spark, data_dir), 1000)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score per binary model, plus the end point."""
    return M.pr_points(M.score_groups(_scored(spark, data_dir)))


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, class-1 precision, recall, F1 and AUC per binary model; the best F1 per task."""
    scored = _scored(spark, data_dir)
    summary = M.binary_summary(scored, ("task", "model"), "label", "predicted")
    auc = M.auc_from_groups(M.score_groups(scored))
    out = summary.join(auc, "model", "left")
    # One row per model: the per-task window is tiny.
    best = Window.partitionBy("task").orderBy(F.col("f1").desc(), F.col("model"))
    return out.withColumn("best", F.row_number().over(best) == 1).select(
        "task", "model", "n", "accuracy", "precision", "recall", "f1", "auc", "best")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_PRED_SQL = """
p AS (
  SELECT *, CASE WHEN task = 'lane' THEN
           CASE WHEN probs IS NULL OR len(probs) = 0 THEN NULL
                ELSE CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) END
         WHEN score IS NULL THEN NULL ELSE CAST(score > 0.5 AS INTEGER) END AS predicted
  FROM (SELECT DISTINCT ON (log_id) * FROM prediction_log)
)"""

DECIDE_CLASS_SQL = f"WITH {_PRED_SQL} SELECT log_id, task, model, predicted FROM p"

CONFUSION_MATRIX_SQL = f"""
WITH {_PRED_SQL}, d AS (SELECT * FROM p WHERE label IS NOT NULL AND predicted IS NOT NULL),
m AS (SELECT DISTINCT model, task FROM d),
g AS (SELECT model, CAST(l AS INTEGER) AS label, CAST(q AS INTEGER) AS predicted
      FROM m, unnest(CASE WHEN task = 'lane' THEN [0, 1, 2] ELSE [0, 1] END) AS t1(l),
              unnest(CASE WHEN task = 'lane' THEN [0, 1, 2] ELSE [0, 1] END) AS t2(q)),
c AS (SELECT model, label, predicted, COUNT(*) AS n FROM d GROUP BY ALL)
SELECT g.model, g.label, g.predicted, CAST(COALESCE(c.n, 0) AS BIGINT) AS rows
FROM g LEFT JOIN c ON g.model = c.model AND g.label = c.label AND g.predicted = c.predicted
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH cm AS ({CONFUSION_MATRIX_SQL}),
per AS (
  SELECT model, label AS c,
    SUM(rows) FILTER (WHERE label = predicted) AS tp, SUM(rows) AS support
  FROM cm GROUP BY model, label
), pred AS (SELECT model, predicted AS c, SUM(rows) AS pn FROM cm GROUP BY model, predicted),
m AS (
  SELECT per.model, per.c, per.support,
    CASE WHEN pred.pn = 0 THEN 0.0 ELSE per.tp / pred.pn END AS precision,
    CASE WHEN per.support = 0 THEN 0.0 ELSE per.tp / per.support END AS recall
  FROM per JOIN pred USING (model, c)
), f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END
         AS f1 FROM m)
SELECT model, CAST(c AS VARCHAR) AS class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT model, 'macro avg', AVG(precision), AVG(recall), AVG(f1), CAST(SUM(support) AS BIGINT) FROM f GROUP BY model
UNION ALL
SELECT model, 'weighted avg', COALESCE(SUM(precision * support) / SUM(support), 0),
  COALESCE(SUM(recall * support) / SUM(support), 0), COALESCE(SUM(f1 * support) / SUM(support), 0),
  CAST(SUM(support) AS BIGINT) FROM f GROUP BY model
"""

ACCURACY_SQL = f"""
WITH {_PRED_SQL}
SELECT model, CAST(COUNT(*) AS BIGINT) AS n, AVG(CAST(label = predicted AS DOUBLE)) AS accuracy
FROM p WHERE label IS NOT NULL AND predicted IS NOT NULL GROUP BY model
"""

LOG_LOSS_SQL = f"""
WITH {_PRED_SQL}, r AS (
  SELECT model, CASE WHEN task = 'lane' THEN probs[label + 1] WHEN label = 1 THEN score ELSE 1 - score END AS pt
  FROM p WHERE label IS NOT NULL AND
    CASE WHEN task = 'lane' THEN probs IS NOT NULL AND len(probs) > label AND label >= 0 ELSE score IS NOT NULL END
)
SELECT model, CAST(COUNT(*) AS BIGINT) AS n, AVG(-ln(LEAST(GREATEST(pt, 1e-7), 1 - 1e-7))) AS loss FROM r GROUP BY model
"""

THRESHOLDED_F1_SQL = f"""
WITH {_PRED_SQL}, cells AS (
  SELECT model, label, i - 1 AS i, probs[i] AS pv
  FROM p, range(1, 4) AS t(i)
  WHERE task = 'lane' AND label IS NOT NULL AND probs IS NOT NULL AND len(probs) = 3
), s AS (
  SELECT model, CAST(COUNT(*) FILTER (WHERE pv > 0.5 AND i = label) AS BIGINT) AS tp,
    CAST(COUNT(*) FILTER (WHERE pv > 0.5 AND i <> label) AS BIGINT) AS fp,
    CAST(COUNT(*) FILTER (WHERE NOT pv > 0.5 AND i = label) AS BIGINT) AS fn
  FROM cells GROUP BY model
), q AS (SELECT *, tp / (tp + fp + 1e-7) AS precision, tp / (tp + fn + 1e-7) AS recall FROM s)
SELECT *, 2 * precision * recall / (precision + recall + 1e-7) AS f1 FROM q
"""

_SCORE_GROUPS_SQL = f"""
{_PRED_SQL}, s AS (SELECT * FROM p WHERE task IN ('turn', 'stop') AND label IS NOT NULL AND score IS NOT NULL),
g AS (SELECT model, score, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY model, score),
c AS (SELECT *, SUM(pos) OVER w AS cum_pos, SUM(neg) OVER w AS cum_neg,
        SUM(pos) OVER (PARTITION BY model) AS P, SUM(neg) OVER (PARTITION BY model) AS N
      FROM g WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

ROC_CURVE_SQL = f"""
WITH {_SCORE_GROUPS_SQL}
SELECT model, score AS threshold,
  CASE WHEN P = 0 OR N = 0 THEN NULL ELSE cum_neg / N END AS fpr,
  CASE WHEN P = 0 OR N = 0 THEN NULL ELSE cum_pos / P END AS tpr FROM c
UNION ALL SELECT DISTINCT model, NULL, 0.0, 0.0 FROM c
"""

ROC_AUC_SQL = f"""
WITH {_SCORE_GROUPS_SQL}
SELECT model, CASE WHEN ANY_VALUE(P) = 0 OR ANY_VALUE(N) = 0 THEN NULL
  ELSE SUM(neg * (cum_pos - pos / 2.0)) / (ANY_VALUE(P) * ANY_VALUE(N)) END AS auc
FROM c GROUP BY model
"""

PRECISION_RECALL_CURVE_SQL = f"""
WITH {_SCORE_GROUPS_SQL}
SELECT model, score AS threshold, cum_pos / (cum_pos + cum_neg) AS precision,
  CASE WHEN P = 0 THEN NULL ELSE cum_pos / P END AS recall FROM c
UNION ALL SELECT DISTINCT model, NULL, 1.0, 0.0 FROM c
"""
