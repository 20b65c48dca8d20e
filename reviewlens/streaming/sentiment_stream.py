"""A per-game sentiment summary kept up to date while scored reviews arrive.

The aggregation state (per game: score sum and count, rows, rows above the threshold) lives in
the checkpoint's state store, so restarts continue from the last committed batch without
counting a row twice.  Every batch publishes the complete summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators.sentiment import summarize_scores
from reviewlens.schemas import SCORED_SCHEMA
from reviewlens.streaming.versions import publish_each_batch, read_newest


def start_sentiment_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the summary stream over scored-review Parquet files under ``source``."""
    reader = spark.readStream.schema(SCORED_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return publish_each_batch(summarize_scores(reader.load(source)), table, checkpoint, available_now)


def read_published_summary(spark: SparkSession, table: str) -> DataFrame:
    """The newest published summary."""
    return read_newest(spark, table)
