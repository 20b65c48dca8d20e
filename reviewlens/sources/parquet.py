"""Parquet stage tables: every stage boundary of the batch job is a Parquet table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_parquet(spark: SparkSession, *paths: str, schema: StructType | None = None) -> DataFrame:
    """Read the first of ``paths`` that exists.

    Serving code looks for a table in several places (cluster storage first, a local copy
    next); only a missing path moves on to the next candidate, every other error propagates.
    """
    if not paths:
        raise ValueError("scan_parquet needs at least one path")
    missing = []
    for path in paths:
        reader = spark.read if schema is None else spark.read.schema(schema)
        try:
            df = reader.parquet(path)
            if schema is not None:
                # With a schema Spark defers the listing; force it so a missing path is seen here.
                df.inputFiles()
            return df
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            missing.append(path)
    raise FileNotFoundError(f"none of the table paths exist: {missing}")


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table at ``path``.

    By default an existing table is an error; ``mode="overwrite"`` replaces it, which deletes
    what is there, so callers pass it only for tables they own.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
