"""Ways of handling rare stops, compared on equal terms: no weights, balanced or fixed weights, oversampling."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import models as ML
from roadlens.operators import scaling as N
from roadlens.operators import smote as SM
from roadlens.operators import splits as O
from roadlens.plans import stops
from roadlens.schema import STOP_FEATURES
from roadlens.session import materialize, work_dir

SETUPS = ("none", "balanced", "fixed", "smote")
FIXED_WEIGHTS = {0: 1.0, 1: 10.0}
RESULT = ("setup string, fitted_on long, validation_f1 double, precision double, recall double, f1 double, support long, "
          "chosen boolean")


def weighted_blocks(fitted: DataFrame, setup: str) -> DataFrame:
    """The blocks (label, features, weight) that a setup fits its model on."""
    if setup == "smote":
        fitted = SM.oversample(fitted, "label", "features", k=5, seed=42, exact=True)
    if setup == "balanced":
        return N.attach_weights(fitted, N.balanced_weights(fitted, "label"), "label")
    weight = N.fixed_weights("label", FIXED_WEIGHTS) if setup == "fixed" else F.lit(1.0)
    return fitted.withColumn("weight", weight)


def stop_quality(scored: DataFrame) -> dict[str, dict]:
    """Precision, recall, F1 and support of the stops in each part, 0 where a denominator is 0."""
    label, predicted = F.col("label") == 1, F.col("prediction") == 1
    hits, found, support = F.count_if(label & predicted), F.count_if(predicted), F.count_if(label)
    share = {"precision": F.try_divide(hits, found), "recall": F.try_divide(hits, support),
             "f1": F.try_divide(2 * hits, found + support)}
    rows = scored.groupBy("part").agg(*[F.coalesce(v, F.lit(0.0)).alias(k) for k, v in share.items()], support.alias("support"))
    # At most two rows: validation and test.
    found_parts = {r["part"]: r.asDict() for r in rows.collect()}
    nothing = {"precision": 0.0, "recall": 0.0, "f1": 0.0, "support": 0}
    return {part: found_parts.get(part, nothing) for part in ("validation", "test")}


def compare_setups(blocks: DataFrame, stats: DataFrame, out_dir: str) -> DataFrame:
    """Fit every setup on the earliest 80 % of the training blocks, choose by F1 on the rest, report on the test blocks.

    The chosen model is saved under ``out_dir`` with the scaling statistics ``stats``.
    """
    spark = blocks.sparkSession
    flat = F.transform(F.flatten("features"), lambda v: F.coalesce(v, F.lit(0.0))).alias("features")
    train = O.split_chronological(blocks.filter("split = 'train'"), ("start_frame", "recordingId", "trackId"), out="part")
    fitted = materialize(train.filter("part = 'train'").select("label", flat), "stop_setup_blocks")
    judged = train.filter("part = 'test'").select(F.lit("validation").alias("part"), "label", flat).unionByName(
        blocks.filter("split = 'test'").select(F.lit("test").alias("part"), "label", flat))
    judged = judged.withColumn(ML.FEATURES, array_to_vector("features"))
    rows, best, best_f1 = [], None, -1.0
    for setup in SETUPS:
        used = materialize(weighted_blocks(fitted, setup), f"stop_setup_{setup}")
        vectors = used.select("label", "weight", array_to_vector("features").alias(ML.FEATURES))
        model = ML.fit(ML.boosted_trees(iterations=30, depth=4), vectors)
        quality = stop_quality(ML.score(model, judged))
        validation, test = quality["validation"]["f1"], quality["test"]
        rows.append((setup, used.count(), validation, test["precision"], test["recall"], test["f1"], test["support"]))
        if validation > best_f1:
            best, best_f1 = (setup, model), validation
    ML.save_model(best[1], f"{out_dir}/model", stats, STOP_FEATURES, {"kind": "blocks", "setup": best[0]})
    return spark.createDataFrame([(*r, r[0] == best[0]) for r in rows], RESULT)


def stop_setup_comparison(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Quality of the stop model under each way of handling rare stops; the best one is saved."""
    out_dir = path or work_dir(spark, "stop_setups")
    blocks = stops.training_blocks(stops._labelled_distinct(spark, data_dir), f"{out_dir}/scaler")
    return compare_setups(materialize(blocks, "stop_blocks"), N.load_stats(spark, f"{out_dir}/scaler"), out_dir)
