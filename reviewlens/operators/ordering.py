"""Positions in a global order without sending every row through one task.

A window ``row_number() OVER (ORDER BY k)`` with no partition moves the whole table into a
single task.  Instead, rows are range-partitioned on the order and sorted within their
partition; the partition and the position inside it are stored (so a retried task can never
see different boundaries), each partition counts its rows, and every row adds the sizes of the
partitions before its own.  The only small table is the list of partition sizes, one row per
partition, which is broadcast.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.workspace import Workspace, workspace_for


def _range_partitioned(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition ``df`` on ``order``.

    Without an explicit count, adaptive execution sizes the shuffle from the data; it only ever
    merges adjacent range partitions, so partition order still follows the global order.
    """
    if num_partitions:
        return df.repartitionByRange(num_partitions, *order)
    return df.repartitionByRange(*order)


def with_global_position(
    df: DataFrame,
    order: list[Column],
    out: str = "position",
    weight: str | None = None,
    num_partitions: int | None = None,
    workspace: Workspace | None = None,
    name: str = "ordered",
) -> DataFrame:
    """Add ``out``, the 1-based position of each row in ``order``.

    Without ``weight`` the position is the row number (ties broken by the order as given, so
    the order should end in a unique key).  With ``weight`` it is the running total of the
    weight column up to and including the row, i.e. a global cumulative count.
    """
    ws = workspace_for(df, "ordering", workspace)
    ranged = _range_partitioned(df, order, num_partitions)
    if weight is None:
        # Within each range partition, sort locally and take the documented layout of
        # monotonically_increasing_id: partition id in the upper 31 bits, row number within the
        # partition in the lower 33.  Stored once, the numbering needs no further shuffle.
        numbered = ranged.sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
        stored = ws.write(numbered, f"ranked-{name}-{uuid.uuid4().hex[:8]}")
        stored = stored.withColumn("_part", F.shiftright("_mid", 33).cast("int")).withColumn(
            "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1
        ).drop("_mid")
        sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    else:
        ranged = ranged.withColumn("_part", F.spark_partition_id())
        stored = ws.write(ranged, f"ranked-{name}-{uuid.uuid4().hex[:8]}")
        amount = F.col(weight).cast("long")
        sizes = stored.groupBy("_part").agg(F.sum(amount).alias("_size"))
        in_part = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        stored = stored.withColumn("_local", F.sum(amount).over(in_part))
    # At most one row per partition: a single-partition window here is bounded.
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    return (
        stored.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_part", "_offset", "_local")
    )


def dense_index(
    keys: DataFrame,
    order: list[Column],
    out: str,
    num_partitions: int | None = None,
    workspace: Workspace | None = None,
    name: str = "index",
) -> DataFrame:
    """Number the rows of ``keys`` (distinct already) 0..n-1 in ``order`` as int ``out``."""
    positioned = with_global_position(keys, order, "_pos", None, num_partitions, workspace, name)
    return positioned.withColumn(out, (F.col("_pos") - 1).cast("int")).drop("_pos")


def exact_quantiles(
    df: DataFrame,
    col: str,
    probs: list[float],
    num_partitions: int | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """One row of exact discrete quantiles ``q0, q1, ...`` of the non-null values of ``col``.

    The p-quantile is the smallest value v with at least p*n values <= v.  Values are first
    counted per distinct value (partial aggregation), then a global running count over the
    distinct values finds each quantile; no task holds more than its range of values.
    """
    x = F.col(col)
    counts = df.where(x.isNotNull()).groupBy(x.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    cum = with_global_position(counts, [F.col("_v")], "_cum", "_n", num_partitions, workspace, "quantiles")
    total = cum.agg(F.max("_cum")).scalar()
    return cum.agg(
        *[
            F.min(F.when(F.col("_cum") >= F.ceil(F.lit(p) * total), F.col("_v"))).alias(f"q{i}")
            for i, p in enumerate(probs)
        ]
    )
