"""Incremental stage one: clean raw review files as they arrive and append them.

The file sink records every committed batch in its own metadata log together with the
checkpoint, so after a stop or a crash the restarted query resumes at the first uncommitted
batch and no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators.cleaning import clean_reviews, flatten_column_names


def raw_review_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw review files under ``source`` as a stream.

    Columns are those of the files already there, so at least one must have arrived; dots in
    their names become underscores.
    """
    stored = spark.read.format(fmt).option("header", True).option("multiLine", True).option("escape", '"').load(source)
    reader = spark.readStream.schema(stored.schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("multiLine", True).option("escape", '"')
    return flatten_column_names(reader.load(source))


def start_clean_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the cleaning stream; with ``available_now`` it stops once all present files are done."""
    cleaned = clean_reviews(raw_review_stream(spark, source, fmt, max_files_per_trigger), "standard")
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)


def read_clean_table(spark: SparkSession, sink: str) -> DataFrame:
    """The committed rows of the clean table (the sink's log hides uncommitted files)."""
    return spark.read.parquet(sink)
