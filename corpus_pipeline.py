"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages to a documents table.  Each stage gets what the one
before it kept and returns the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.llm.batches import broadcast_if_small
from roadlens.llm.decontamination import without_benchmark
from roadlens.llm.near_duplicates import near_duplicates
from roadlens.llm.packing import pack_documents
from roadlens.llm.quality import good_documents
from roadlens.llm.repeated_passages import without_repeats
from roadlens.llm.tokens import read_ranks
from roadlens.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learnt from the labels table, rejects."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates (five-word shingles, similarity of 0.8 or more)."""
    dropped = broadcast_if_small(near_duplicates(docs).where("not kept").select("doc_id"), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    return without_repeats(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return pack_documents(docs, read_ranks())


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing the result of each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
