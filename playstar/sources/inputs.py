"""Input tables of a source folder: one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def input_path(source_dir: str, name: str) -> str:
    base = source_dir[:-1] if source_dir.endswith("/") else source_dir
    return f"{base}/{name}.parquet"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one input table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(input_path(source_dir, name))
