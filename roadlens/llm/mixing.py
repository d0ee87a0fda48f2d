"""Mix sources to target weights by Pareto order sampling.

A source whose target is 2.3 times its size gives two whole copies of every
document for certain.  The missing 0.3 is a sample of fixed size: documents are
ranked by their random odds divided by their inclusion odds, and the first ones
are taken until the target is met.  Everything here is built from Spark's own
column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.operators.ordering import with_row_index
from roadlens.session import materialize

# The most copies of one document.
MAX_COPIES = 3
# The ranks of a source are dealt over so many ranges; only the range in which the target is met is sorted.
RANGES = 1 << 12
# Weights of the sources, in the order of their names, from the start again after the last.
CYCLE = (5, 2, 1)


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share the total size out to the sources by weight, none above ``max_copies`` times its own size.

    ``sizes`` has ``source``, ``source_size`` and ``weight``.  What a source cannot take goes to the
    others by weight, until none is above.  Adds ``target``.
    """
    share = F.col("weight") * F.lit(0.0)
    capped = -1
    while True:
        full = share > max_copies * F.col("source_size")
        now = sizes.agg(
            F.sum("source_size").alias("total"), F.count_if(full).alias("capped"),
            F.sum(F.when(full, max_copies * F.col("source_size")).otherwise(0)).alias("given"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weights")).first()
        if now["capped"] == capped or not now["weights"]:
            break
        capped = now["capped"]
        share = F.col("weight") * F.lit((now["total"] - now["given"]) / now["weights"])
    return sizes.withColumn("target", F.least(share, (max_copies * F.col("source_size")).cast("double")))


def mix_sources(docs: DataFrame, weights: DataFrame, preference: str | None = None, max_copies: int = MAX_COPIES,
                seed: int = 11) -> DataFrame:
    """How many words of each document a mix takes that is as large as all documents together.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``weights`` has ``source`` and a positive ``weight`` (a source
    without one gets nothing).  A document with twice the ``preference`` (a column of positive numbers; null: 1) has
    twice the odds to be in the sample.  Each source meets its target to the word: of the last document
    sampled, the mix takes the beginning.  The choice depends on the rows and the ``seed`` alone.

    Null sources are a source of their own.  Documents without words, and a null text, take nothing.  Rows without
    ``doc_id`` and repeated rows are documents like any other.  An empty table gives no rows.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (both of the source) and ``taken``.
    """
    chance = (F.xxhash64("doc_id", "text", F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5) / (1 << 52)
    liked = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = materialize(docs.select("doc_id", "source", words.alias("size"),
                                    (chance / (1 - chance) / liked).alias("odds")), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("of"), "weight")
    sizes = materialize(sizes.join(weights, F.col("source").eqNullSafe(F.col("of")), "left")
                        .select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")), "source-sizes")
    goal = F.round("target").cast("long")
    targets = materialize(
        source_targets(sizes, max_copies)
        .withColumn("copies", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0))
        .select(F.col("source").alias("of"), "source_size", "target", "copies",
                (goal - F.col("copies") * F.col("source_size")).alias("rest")), "targets")

    inclusion = F.col("rest") / F.col("source_size")
    rank = F.when(F.col("rest") > 0, F.col("odds") / (inclusion / (1 - inclusion)))
    ranked = (sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("rank", rank).withColumn("range", F.floor(F.col("rank") / (1 + F.col("rank")) * RANGES)))
    # One row per source: the range in which its sample is complete, and the words of all ranges before.
    ranges = ranked.where("rest > 0").groupBy("of", "range", "rest").agg(F.sum("size").alias("words"))
    until = F.sum("words").over(Window.partitionBy("of").orderBy("range"))
    edges = (ranges.withColumn("until", until).where("until >= rest and until - words < rest")
             .select(F.col("of").alias("edge_of"), F.col("range").alias("edge"), (F.col("until") - F.col("words")).alias("before")))
    edges = materialize(edges, "sample-edges")
    placed = ranked.join(edges, F.col("of").eqNullSafe(F.col("edge_of")), "left")
    on_edge = F.coalesce(F.col("range") == F.col("edge"), F.lit(False))
    clear = placed.where(~on_edge).withColumn("more", F.when(F.col("range") < F.col("edge"), F.col("size")).otherwise(0))
    running = F.sum("size").over(Window.partitionBy("of").orderBy("rank", "doc_id", "size")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    room = F.col("rest") - F.col("before") - F.coalesce(running, F.lit(0))
    partly = placed.where(on_edge).withColumn("more", F.greatest(F.lit(0), F.least("size", room)))
    return clear.union(partly).select("doc_id", "source", "size", "source_size", "target",
                                      (F.col("copies") * F.col("size") + F.col("more")).cast("long").alias("taken"))


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = CYCLE) -> DataFrame:
    """A weight for each source: those of ``cycle``, over and over, in the order of the names, null last."""
    names = docs.select(F.col("source").isNull().alias("missing"), "source").distinct()
    turn = F.col("row_index") % len(cycle) + 1
    return with_row_index(names, ["missing", "source"]).select(
        "source", F.element_at(F.array(*map(F.lit, cycle)), turn.cast("int")).alias("weight"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table mixed with sources weighing 5, 2 and 1 in turn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs, cycled_weights(docs))
