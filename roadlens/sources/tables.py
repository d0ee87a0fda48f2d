"""Readers for the Parquet tables a job receives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("track_frames", "stop_book", "highway_frames", "feed_rows", "prediction_log", "track_csv_lines")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))
