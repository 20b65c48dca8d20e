"""Where jobs write their tables.

Every job run writes into a fresh folder below the shared folder the cluster names in
``spark.checkpoint.dir``, so stage outputs and lineage cuts survive the loss of any
executor.  Only when that setting is absent and Spark runs in local mode (tests, a laptop)
does the workspace fall back to a new temporary folder, which it then also registers as the
checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="reviewlens-")
        sc.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise ValueError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach "
        "(for example an HDFS or object-store path)"
    )


class Workspace:
    """A folder of one job run; ``path(name)`` gives the location of one table.

    Run folders are named by UTC time, Spark application id and a random suffix, so stored
    tables can be traced back to the application that wrote them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, job: str) -> "Workspace":
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        app = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in spark.sparkContext.applicationId)
        run = f"{stamp}-{app}-{uuid.uuid4().hex[:8]}"
        return cls(spark, f"{shared_root(spark)}/reviewlens/{job}/{run}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as Parquet under ``name`` and return the stored table.

        Run folders are new, so a name that already exists is an error, never a deletion.
        """
        path = self.path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)


def workspace_for(df_or_spark, job: str = "scratch", workspace: Workspace | None = None) -> Workspace:
    """The given workspace, or a fresh one for the session of ``df_or_spark``."""
    if workspace is not None:
        return workspace
    spark = df_or_spark if isinstance(df_or_spark, SparkSession) else df_or_spark.sparkSession
    return Workspace.create(spark, job)
