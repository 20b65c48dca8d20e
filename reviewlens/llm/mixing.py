"""Mixing sources to target weights by whole copies of documents.

A source that should give ``f`` times its words takes every document ``floor(f)`` times, and once
more with probability ``f - floor(f)``.  Pivotal rounding settles these fractions without losing
the total: of two documents, one hands words of its fraction to the other until one of them is
all in or all out; chance decides the direction, so every document keeps its expectation.  Groups
of a few thousand documents are settled side by side, and what each leaves open is settled in
groups of groups, up to one per source.  Documents of similar length are paired, so what stays
open at the top is one document of each order of length; these are rounded, longest first, to
whichever side brings the source nearer to its target.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ordering import with_global_position
from reviewlens.workspace import Workspace, workspace_for

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP = 4096
#: Groups that meet in one group of the next level; each has at most some thirty documents open.
FAN_IN = 128
BREAKS = " \t\n\x0b\f\r"


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    bare = F.btrim(text, F.lit(BREAKS))
    return F.when(F.length(bare) > 0, F.size(F.split(bare, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def _source_targets(sized: DataFrame, weights: tuple[float, ...], most: int, ws: Workspace) -> DataFrame:
    """``source, number, source_size, n, target``: sources in code point order, null last.

    Each takes its weight's share of all words, at most ``most`` times its own; what is above
    that goes to the others by weight.  Each step reads three sums from the table of sources.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    numbered = with_global_position(sums, [F.col("source").isNull(), F.col("source")], "number", workspace=ws, name="sources")
    of = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    table = ws.write(numbered.withColumn("weight", of), "sources")
    limit = most * F.col("source_size")
    level = -1.0
    while True:
        above = F.col("weight") * level > limit
        total, full, free = table.agg(F.sum("source_size"), F.sum(F.when(above, limit)), F.sum(F.when(~above, F.col("weight")))).first()
        raised = ((total or 0) - (full or 0)) / free if free else level
        if raised <= level:
            break
        level = raised
    share = F.col("weight") * max(level, 0.0)
    return table.withColumn("target", F.when(share > limit, limit).otherwise(share).cast("double")).drop("weight")


def _settle(seed: int, last: bool):
    """Settles the fractions of one group, but for one document of each order of length."""

    def run(key: tuple, group: pa.Table) -> pa.Table:
        ids, sizes, chances = (group.column(c).to_pylist() for c in ("doc_id", "size", "chance"))
        order = sorted(range(len(ids)), key=lambda i: (-sizes[i], ids[i] is None, ids[i]))
        draw = random.Random(f"{seed} {key[0].as_py()} {key[1].as_py()} {last}").random
        left: dict[int, int] = {}
        for j in order:
            kind = sizes[j].bit_length()
            i = left.pop(kind, None)
            if i is not None and 0 < chances[j] < 1:
                to_i = min(sizes[i] * (1 - chances[i]), sizes[j] * chances[j])
                to_j = min(sizes[i] * chances[i], sizes[j] * (1 - chances[j]))
                moved = to_i if draw() * (to_i + to_j) < to_j else -to_j
                for k, words in ((i, moved), (j, -moved)):
                    chance = chances[k] + words / sizes[k]
                    chances[k] = float(round(chance)) if abs(chance - round(chance)) < 1e-9 else chance
            for k in (i, j):
                if k is not None and 0 < chances[k] < 1:
                    left[kind] = k
        if last:
            off = 0.0
            for i in sorted(left.values(), key=order.index):
                more, less = off + sizes[i] * (1 - chances[i]), off - sizes[i] * chances[i]
                chances[i], off = (1.0, more) if abs(more) < abs(less) else (0.0, less)
        return group.set_column(group.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))

    return run


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    most: int = MOST_COPIES,
    seed: int = 7,
    workspace: Workspace | None = None,
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    ``size`` counts the words of the whole text; null and blank texts have size 0 and are taken
    as often as their source's fraction rounds to.  A null source is a source of its own.  The
    result depends on the rows and the seed only, not on how they are stored.
    """
    ws = workspace_for(docs, "mixing", workspace)
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), count_words(F.col("text").cast("string")).alias("size"))
    sized = ws.write(sized, "sizes")
    sources = ws.write(_source_targets(sized, weights, most, ws), "targets")

    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    base = F.floor(times + 1e-9)
    chance = F.greatest(times - base, F.lit(0.0))
    same = sized.source.eqNullSafe(sources.source)
    groups = F.ceil(F.col("n") / GROUP)
    rows = sized.join(sources, same).select(
        "number",
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), groups).alias("part"),
        "doc_id",
        "size",
        F.when(F.col("size") > 0, chance).otherwise(F.round(chance)).alias("chance"),
    )
    parts = sources.agg(F.max(groups)).first()[0] or 1
    level, settled = 0, None
    while True:
        last = parts <= 1
        rows = ws.write(rows.groupBy("number", "part").applyInArrow(_settle(seed + level, last), rows.schema), f"level-{level}")
        closed = rows if last else rows.where("chance in (0, 1)")
        settled = closed if settled is None else settled.union(closed)
        if last:
            break
        rows = rows.where("chance not in (0, 1)").withColumn("part", F.floor(F.col("part") / FAN_IN))
        parts, level = -(-parts // FAN_IN), level + 1
    return settled.join(sources, "number").select(
        "doc_id", "source", "size", "source_size", "target", (base + F.col("chance")).cast("int").alias("copies")
    )


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.  Rows that share a doc_id, or have none, share one number of copies."""
    copies = mix_sources(docs, **how).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0").toDF("_id", "_copies")
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("_id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*")
