"""MLlib training, scoring and persistence.

The learners are MLlib's distributed ones: gradient-boosted trees for frames,
flattened turn windows and stop blocks (a turn flag is a two-sided threshold,
which a linear model cannot draw), and logistic regression for per-track
lane-change aggregates.
A saved model folder holds the fitted pipeline, the scaling statistics and
the feature order, so a new session can rebuild the exact model input.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.columns import decide_binary
from roadlens.session import read_if_written

FEATURES = "features_vec"


def frame_vectors(df: DataFrame, columns: Sequence[str], fill: float = 0.0) -> DataFrame:
    """Assemble feature columns (NULL as ``fill``) into one vector column."""
    filled = df.withColumns({f"_fv_{c}": F.coalesce(F.col(c).cast("double"), F.lit(fill)) for c in columns})
    out = VectorAssembler(inputCols=[f"_fv_{c}" for c in columns], outputCol=FEATURES).transform(filled)
    return out.drop(*[f"_fv_{c}" for c in columns])


def window_vectors(df: DataFrame, column: str = "features", fill: float = 0.0) -> DataFrame:
    """Flatten an array-of-rows column in row order (NULL as ``fill``) into one vector column."""
    flat = F.transform(F.flatten(column), lambda v: F.coalesce(v.cast("double"), F.lit(fill)))
    return df.withColumn(FEATURES, array_to_vector(flat))


def boosted_trees(label: str = "label", weight: str | None = "weight", iterations: int = 100, depth: int = 6,
                  step: float = 0.1, seed: int = 42, validation: str | None = None) -> GBTClassifier:
    gbt = GBTClassifier(featuresCol=FEATURES, labelCol=label, maxIter=iterations, maxDepth=depth, stepSize=step,
                        lossType="logistic", seed=seed)
    if weight:
        gbt.setWeightCol(weight)
    if validation:
        gbt.setValidationIndicatorCol(validation)
    return gbt


def logistic(label: str = "label", weight: str | None = "weight", iterations: int = 100,
             reg: float = 0.01, family: str = "auto") -> LogisticRegression:
    lr = LogisticRegression(featuresCol=FEATURES, labelCol=label, maxIter=iterations, regParam=reg,
                            elasticNetParam=0.0, family=family, standardization=True)
    if weight:
        lr.setWeightCol(weight)
    return lr


def fit(estimator, train: DataFrame) -> PipelineModel:
    """Fit a one-stage pipeline, so that any model saves and loads the same way."""
    return Pipeline(stages=[estimator]).fit(train)


def score(model: PipelineModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add score (probability of class 1) and prediction (score > threshold)."""
    out = model.transform(df)
    out = out.withColumn("score", vector_to_array("probability")[1])
    return out.withColumn("prediction", decide_binary("score", threshold)).drop(
        "rawPrediction", "probability", FEATURES)


def score_multiclass(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add probs (class probabilities) and prediction (first largest probability)."""
    out = model.transform(df).withColumn("probs", vector_to_array("probability"))
    pos = F.array_position("probs", F.array_max("probs")) - 1
    return out.withColumn("prediction", pos.cast("int")).drop("rawPrediction", "probability", FEATURES)


def save_model(model: PipelineModel, path: str, stats: DataFrame | None = None,
               feature_order: Sequence[str] = (), extra: dict | None = None) -> str:
    """Save the pipeline, its scaling statistics and its feature order under one folder."""
    model.write().overwrite().save(f"{path}/model")
    if stats is not None:
        stats.coalesce(1).write.mode("overwrite").parquet(f"{path}/stats")
    spark = stats.sparkSession if stats is not None else SparkSession.getActiveSession()
    meta = {"feature_order": list(feature_order), **(extra or {})}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
        f"{path}/meta")
    return path


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, DataFrame | None, dict]:
    """Load what :func:`save_model` wrote: (pipeline, statistics or None, metadata)."""
    model = PipelineModel.load(f"{path}/model")
    stats = read_if_written(spark, f"{path}/stats")
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    return model, stats, meta


def publish(spark: SparkSession, name: str, path: str) -> None:
    """Make the model saved at ``path`` the current one of the folder ``name``; earlier ones stay listed."""
    row = spark.createDataFrame([(path,)], "path string").withColumn("published_at", F.current_timestamp())
    row.coalesce(1).write.mode("append").parquet(name)


def published(spark: SparkSession, name: str) -> str:
    """The path of the model that was published last under ``name``."""
    return spark.read.parquet(name).agg(F.max_by("path", "published_at")).first()[0]


def iteration_losses(model: PipelineModel, df: DataFrame) -> list[float]:
    """Mean logistic loss after each boosting iteration on ``df``, in one distributed pass.

    MLlib reports twice the logistic loss, as its margins are half the log odds.
    """
    gbt = model.stages[-1]
    return [loss / 2 for loss in gbt.evaluateEachIteration(df)]
