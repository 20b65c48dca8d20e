"""JSON lines exports of result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def sink_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON lines files, one object per row; null fields are left out.

    An existing path is an error unless ``mode`` says otherwise.
    """
    df.write.mode(mode).json(path)


def scan_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines back with an explicit schema (no inference pass over the files)."""
    return spark.read.schema(schema).json(path)
