"""Hourly quality of deployed models, followed as their scores are logged.

The log is read as a stream, and each micro-batch appends its decided rows to a
table.  Spark's file sink records which batches it holds, so a restart neither
loses nor repeats rows.  The report is counted from that table, so a late row
corrects the hour it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.plans.evaluation import predicted_class
from roadlens.session import work_dir
from roadlens.sources.tables import read_table, table_path

DECIDED = "log_id long, task string, model string, hour timestamp, label long, predicted int"


def follow_log(log: DataFrame, out_dir: str) -> DataFrame:
    """Append what is new in the streamed ``log`` to the decided rows under ``out_dir``, and return all of them."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("scored_at") / 3600) * 3600)
    classes = F.when(F.col("task") == "lane", 3).otherwise(2)
    decided = (log.select("log_id", "task", "model", hour.alias("hour"), "label", predicted_class().alias("predicted"))
               .where(F.col("label").between(0, classes - 1) & F.col("predicted").isNotNull()))
    query = (decided.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/progress")
             .trigger(availableNow=True).start(f"{out_dir}/decided"))
    query.awaitTermination()
    return log.sparkSession.read.schema(DECIDED).parquet(f"{out_dir}/decided")


def hourly_quality(decided: DataFrame) -> DataFrame:
    """Rows, accuracy, macro F1 and change of accuracy per task, model and hour; a repeated log record counts once."""
    label, predicted, lane = F.col("label"), F.col("predicted"), F.col("task") == "lane"

    def f1(c: int):
        hits = F.count_if((label == c) & (predicted == c))
        return F.coalesce(F.try_divide(2 * hits, F.count_if(label == c) + F.count_if(predicted == c)), F.lit(0.0))

    hours = decided.dropDuplicates(["log_id"]).groupBy("task", "model", "hour").agg(
        F.count("*").alias("rows"), F.avg((label == predicted).cast("double")).alias("accuracy"),
        *[f1(c).alias(f"f1_{c}") for c in range(3)])
    macro_f1 = F.when(lane, (F.col("f1_0") + F.col("f1_1") + F.col("f1_2")) / 3).otherwise((F.col("f1_0") + F.col("f1_1")) / 2)
    before = F.lag("accuracy").over(Window.partitionBy("task", "model").orderBy("hour"))
    return hours.select("task", "model", "hour", "rows", "accuracy", macro_f1.alias("macro_f1"),
                        (F.col("accuracy") - before).alias("accuracy_change"))


def quality_trend(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Hourly quality of every model in the prediction log; with the same ``path`` a later call reads only new files."""
    schema = read_table(spark, data_dir, "prediction_log").schema
    # A stream takes a plain path for a folder; a pattern also finds a table that is a single file.
    source = table_path(data_dir, "prediction_log").removesuffix(".parquet") + "[.]parquet"
    log = spark.readStream.schema(schema).parquet(source)
    return hourly_quality(follow_log(log, path or work_dir(spark, "quality_trend")))


# Reference SQL (DuckDB).
QUALITY_TREND_SQL = """
WITH p AS (
  SELECT task, model, date_trunc('hour', scored_at AT TIME ZONE 'UTC') AS hour, label,
    CASE WHEN task <> 'lane' THEN CAST(score > 0.5 AS INTEGER)
         WHEN len(probs) > 0 THEN list_position(probs, list_max(probs)) - 1 END AS predicted
  FROM (SELECT DISTINCT ON (log_id) * FROM prediction_log)
), d AS (
  SELECT * FROM p WHERE predicted IS NOT NULL AND label BETWEEN 0 AND CASE WHEN task = 'lane' THEN 2 ELSE 1 END
), f AS (
  SELECT task, model, hour, c, COUNT(*) FILTER (WHERE label = c AND predicted = c) AS hits,
    COUNT(*) FILTER (WHERE label = c) + COUNT(*) FILTER (WHERE predicted = c) AS total
  FROM d, range(0, 3) AS t(c) WHERE c < 2 OR task = 'lane' GROUP BY ALL
), m AS (SELECT task, model, hour, AVG(CASE WHEN total = 0 THEN 0 ELSE 2 * hits / total END) AS macro_f1 FROM f GROUP BY ALL),
a AS (SELECT task, model, hour, COUNT(*) AS rows, AVG(CAST(label = predicted AS DOUBLE)) AS accuracy FROM d GROUP BY ALL)
SELECT task, model, hour, rows, accuracy, macro_f1,
  accuracy - LAG(accuracy) OVER (PARTITION BY task, model ORDER BY hour) AS accuracy_change
FROM a JOIN m USING (task, model, hour)
"""
