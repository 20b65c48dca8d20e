"""Publishing the complete result of a stream after every batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewlens.operators.publishing import PublishedTables
from reviewlens.workspace import Workspace

TABLE = "summary"


def publish_each_batch(result: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``result`` in complete mode; readers of ``table`` find the newest whole version.

    A version is named only once it is written in full, so a stop at any point leaves the one before.  A batch
    that is run again after a restart publishes the same rows again.
    """
    root = table.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        run = Workspace(batch.sparkSession, f"{root}/versions/{batch_id:09d}-{uuid.uuid4().hex}")
        run.write(batch, TABLE)
        PublishedTables(batch.sparkSession, TABLE, root).publish(run)

    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_newest(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of ``table`` that was written in full."""
    return PublishedTables(spark, TABLE, table).read(TABLE)
