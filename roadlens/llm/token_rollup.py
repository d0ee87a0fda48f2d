"""Token totals of a changing corpus, kept up to date by the changes alone.

Totals are additive, so a batch of changes is summed into signed amounts: an
insert adds a document and its tokens, a delete takes them away, and a revision
does both.  Each batch is stored once under its name; delivering it again, or
running it again after a failure, changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.tokens import TOKENIZER, count_tokens

KEYS = ["source", "lang", "tokenizer"]


def signed_totals(changes: DataFrame, ranks: bytes, tokenizer: str = TOKENIZER) -> DataFrame:
    """Signed ``documents`` and ``tokens`` of a batch of changes by source, language and tokenizer.

    A change has ``kind`` (insert, delete or revise), ``source``, ``lang``,
    ``old_text`` (what goes; for deletes and revisions) and ``new_text`` (what
    comes; for inserts and revisions).  Null texts have no tokens, null sources
    and languages are groups of their own, and other kinds are ignored.
    """
    def version(sign: int, text: str, unless: str) -> Column:
        return F.struct(F.lit(sign).alias("sign"), F.col(text).alias("text"), F.lit(unless).alias("unless"))

    versions = F.array(version(-1, "old_text", "insert"), version(1, "new_text", "delete"))
    texts = (changes.where("kind in ('insert', 'delete', 'revise')")
             .select("kind", "source", "lang", F.explode(versions).alias("v")).where("kind <> v.unless")
             .select("source", "lang", "v.sign", "v.text"))
    return (count_tokens(texts, ranks).withColumn("tokenizer", F.lit(tokenizer)).groupBy(*KEYS)
            .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")))


class TokenRollup:
    """Token totals stored as one small table of signed amounts per batch, in a shared folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def batches(self) -> dict[str, str]:
        """The stored batches and their folders.

        A batch counts once one attempt to write it has finished.  If two did,
        the first by name counts, for every reader.
        """
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/*/*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = sorted((f.getPath().getParent().toString() for f in found), reverse=True)
        return {folder.split("/")[-2]: folder for folder in folders}

    def commit(self, batch: str, totals: DataFrame) -> bool:
        """Store the signed totals of a batch; False if the batch was stored before."""
        if not batch.replace("-", "").isalnum():
            raise ValueError(f"a batch name has letters, digits and hyphens only: {batch!r}")
        if batch in self.batches():
            return False
        totals.coalesce(1).write.parquet(f"{self.path}/{batch}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Current documents and tokens by source, language and tokenizer; groups without documents are left out."""
        folders = list(self.batches().values())
        if not folders:
            return self.spark.createDataFrame([], "source string, lang string, tokenizer string, documents long, tokens long")
        return (self.spark.read.parquet(*folders).groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0"))
