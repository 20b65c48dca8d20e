"""Ingesting the review export from CSV and keeping a current-version review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.cleaning import flatten_column_names
from reviewlens.operators.upsert import CurrentTable
from reviewlens.sources.csv import count_text_lines, scan_large_csv


def ingest_csv_export(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Read a multi-line CSV export with the 22-column string schema and store it as Parquet.

    All tasks read the export, which is converted once; every later job reads the Parquet copy.
    """
    raw = scan_large_csv(spark, csv_path)
    raw.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def raw_line_report(spark: SparkSession, csv_path: str) -> DataFrame:
    """Physical lines of a CSV export against its records; the difference is line breaks in texts."""
    records = scan_large_csv(spark, csv_path).agg(F.count(F.lit(1))).scalar()
    lines = count_text_lines(spark, csv_path)
    return lines.select(
        "physical_lines",
        records.alias("records"),
        (F.col("physical_lines") - 1 - records).alias("extra_lines"),
    )


def merge_review_batches(spark: SparkSession, target_path: str, batches: list[DataFrame]) -> DataFrame:
    """Merge raw batches, in order, into the current-version table at ``target_path``.

    Each batch is merged by ``review_id``; a newer ``timestamp_updated`` replaces an older one
    and replaying a batch changes nothing.  Returns the final current table.
    """
    table = CurrentTable(spark, target_path)
    current = None
    for batch in batches:
        current = table.merge(flatten_column_names(batch))
    return current
