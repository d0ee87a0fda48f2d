"""Sinks and staging: headed CSV files and recording-partitioned Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.columns import nan_to_null

# Standard CSV quoting: a quote inside a value is doubled, and values holding
# a comma, quote or line break are quoted.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
               "positiveInf": "Infinity", "negativeInf": "-Infinity",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, order: Sequence[str] | None = None,
              partitions: int | None = None) -> str:
    """Write a headed CSV folder with no index column; replaces what is at ``path``.

    With ``order`` the rows are range-partitioned and sorted, so reading the
    part files in name order gives the rows in that order.  NaN is written as
    an empty cell, like NULL.
    """
    out = df.withColumns({f.name: nan_to_null(f.name) for f in df.schema.fields
                          if isinstance(f.dataType, (T.DoubleType, T.FloatType))})
    if order:
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, *order).sortWithinPartitions(*order)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV written by :func:`write_csv` with a declared schema."""
    return spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)


def stage_table(df: DataFrame, path: str, partition_by: Sequence[str] = ("recordingId",)) -> str:
    """Store a table as Parquet partitioned by recording; a rerun replaces it.

    Rows of a recording are brought together first, so that few files are
    written; Spark splits a recording that is too large for one task.
    """
    df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return path


def read_staged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a staged table back with its original column order and types.

    Filters on the partition columns prune whole folders.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
