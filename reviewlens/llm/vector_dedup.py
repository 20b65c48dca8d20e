"""Near-duplicate vectors by sorted projection passes.

The signs of a vector's projections on random directions form a bit string; vectors at a small
angle share most bits.  Each pass orders all vectors by a string of its own and compares vectors that
come to lie near each other, first by the bits of a common signature, then exactly.  A pair that one
pass tears apart is caught by another.  A window holds a fixed number of neighbours but goes on for as
long as neighbours keep matching, so a dense group of any size is compared in full.

The more vectors there are, and the more alike they usually are, the longer a string two of them must
share to meet.  A first pass measures this length for every vector, and as many passes follow as keep the
chance to miss a pair at the least cosine below ``MISS``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components
from reviewlens.workspace import Workspace, workspace_for

BITS = 512
KEY_BITS = 64
LEAST_PASSES = 32
MISS = 0.001
WINDOW = 64
LEAST_COSINE = 0.95
#: At the least cosine a tenth of the bits differ, 52 with a deviation of 7; unrelated vectors differ in 256.
MOST_BITS_OFF = 85
ROWS_PER_PARTITION = 100_000


@lru_cache(4)
def _directions(size: int, n_bits: int) -> np.ndarray:
    return np.random.default_rng((size, n_bits)).standard_normal((size, n_bits), np.float32)


def _signs(n_bits: int):
    """Adds ``signs``, the ``n_bits`` signs of each vector's projections; null for one that can't be compared."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            signs: list[bytes | None] = [None] * len(vectors)
            by_size: dict[int, list[int]] = {}
            for i, v in enumerate(vectors):
                if v and None not in v:
                    by_size.setdefault(len(v), []).append(i)
            for size, found in by_size.items():
                for rows in np.array_split(found, len(found) // 1024 + 1):
                    held = np.array([vectors[i] for i in rows], np.float64).reshape(-1, size)
                    usable = np.isfinite(held).all(axis=1) & held.any(axis=1)
                    held[~usable] = 0
                    held /= np.maximum(np.abs(held).max(axis=1, keepdims=True), 1e-300)
                    packed = np.packbits(held.astype(np.float32) @ _directions(size, n_bits) > 0, axis=1)
                    for i, ok, p in zip(rows, usable, packed):
                        signs[i] = p.tobytes() if ok else None
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(signs, pa.binary())], [*batch.schema.names, "signs"])

    return run


def _words(column: pa.Array) -> np.ndarray:
    """Bit strings of equal length as rows of 64-bit words, first bits highest."""
    held = np.frombuffer(b"".join(column.to_pylist()), ">u8")
    return held.reshape(len(column), -1)


def _ordered(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, ...] | None:
    """A partition's passes, ids, signatures and keys."""
    parts = [(b.column("pass").to_numpy(), b.column("vec_id").to_numpy(), _words(b.column("bits")), _words(b.column("key"))) for b in batches if b.num_rows]
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else None


def _matches(step: np.ndarray, bits: np.ndarray, matched: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Rows with few bits other than the row ``k`` places on, and ``k``; ``matched`` keeps each row's last ``k``."""
    active, k = np.arange(len(step)), 0
    while True:
        k += 1
        active = active[(active + k < len(step)) & (k <= matched[active] + WINDOW)]
        if not len(active):
            return
        for rows in np.array_split(active, len(active) // 65536 + 1):
            off = np.bitwise_count(bits[rows] ^ bits[rows + k]).sum(axis=1)
            near = rows[(off <= MOST_BITS_OFF) & (step[rows] == step[rows + k])]
            matched[near] = k
            if len(near):
                yield near, k


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs with few differing bits among rows near each other in one partition of the order."""
    held = _ordered(batches)
    if held:
        step, ids, bits, _ = held
        for near, k in _matches(step, bits, np.zeros(len(ids), np.int64)):
            a, b = ids[near], ids[near + k]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _shared_lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many vectors share how many first key bits with the last row that their window reaches."""
    held = _ordered(batches)
    if held:
        step, _, bits, keys = held
        matched = np.zeros(len(step), np.int64)
        for _ in _matches(step, bits, matched):
            pass
        rows = np.arange(len(step))
        last = rows + matched + WINDOW
        rows, last = rows[last < len(step)], last[last < len(step)]
        differ = (keys[rows, 0] ^ keys[last, 0]).astype(np.uint64)
        # The exponent of a float is the place of its highest bit; shifting first keeps it from rounding up.
        places = np.frexp((differ >> np.uint64(11)).astype(np.float64))[1] + 11
        lengths, counts = np.unique(KEY_BITS - np.where(differ >> np.uint64(11) > 0, places, 0), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(lengths.astype(np.int64)), pa.array(counts.astype(np.int64))], ["length", "rows"])


def passes_needed(lengths: dict[int, int], miss: float = MISS) -> int:
    """Passes after which a pair at the least cosine is missed with a chance of ``miss`` at most.

    ``lengths`` says for how many vectors a partner must share how many first bits to lie in the window.
    """
    if not lengths:
        return LEAST_PASSES
    bits, rows = (np.array(x, np.float64) for x in zip(*lengths.items()))
    met = (1 - math.acos(LEAST_COSINE) / math.pi) ** bits
    passes = LEAST_PASSES
    while ((1 - met) ** passes @ rows) / rows.sum() > miss:
        passes += max(1, passes // 16)
    return passes


def _close(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose cosine in double precision reaches the threshold."""
    for batch in batches:
        sides = [batch.column(c) for c in ("vector_a", "vector_b")]
        sizes, others = (pc.list_value_length(side).to_numpy() for side in sides)
        kept = np.zeros(len(sizes), bool)
        for size in np.unique(sizes[sizes == others]):
            rows = np.flatnonzero((sizes == size) & (others == size))
            x, y = (side.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size) for side in sides)
            x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
            product, x2, y2 = (np.einsum("ij,ij->i", *pair) for pair in ((x, y), (x, x), (y, y)))
            kept[rows] = product / np.sqrt(x2 * y2) >= LEAST_COSINE
        yield batch.select(["a", "b"]).filter(pa.array(kept))


def near_vectors(vectors: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors (vec_id, embedding, ...)``.

    Vectors link at a cosine of 0.95 or more.  ``component_id`` is the smallest vec_id that links
    lead to; ``kept`` marks that vector.  Null, empty and zero vectors, and vectors with null or
    non-finite components, link with nothing; nor do vectors of different lengths.  Equal vectors
    are compared once and count as often as they occur.  Rows without a vec_id are returned as
    kept, with no links and a null component.  Other columns are ignored.
    """
    ws = workspace_for(vectors, "vector-dedup", workspace)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    signed = rows.mapInArrow(_signs(BITS), "vec_id long, vector array<double>, signs binary").withColumnRenamed("signs", "bits")
    signed = ws.write(signed.withColumn("class", F.when(F.col("bits").isNotNull() & F.col("vec_id").isNotNull(), F.sha2(F.to_json("vector").cast("binary"), 256))), "signed")
    classes = ws.write(signed.where("class is not null").groupBy("class").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n")), "classes")
    heads = ws.write(signed.join(classes.select("class", "vec_id"), ["class", "vec_id"], "left_semi").dropDuplicates(["vec_id"]), "heads")
    n_heads = heads.count()

    def ordered(passes: int) -> DataFrame:
        keyed = heads.select("vec_id", "bits", "vector").mapInArrow(_signs(KEY_BITS * passes), "vec_id long, bits binary, vector array<double>, signs binary")
        dealt = keyed.select("vec_id", "bits", "signs", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("pass"))
        dealt = dealt.select("pass", "vec_id", "bits", F.expr(f"substring(signs, {KEY_BITS // 8} * pass + 1, {KEY_BITS // 8})").alias("key"))
        parts = n_heads * passes // ROWS_PER_PARTITION + 1
        return dealt.repartitionByRange(parts, "pass", "key", "vec_id").sortWithinPartitions("pass", "key", "vec_id")

    lengths = ordered(1).mapInArrow(_shared_lengths, "length long, rows long").groupBy("length").agg(F.sum("rows")).collect()
    passes = passes_needed({r[0]: r[1] for r in lengths})
    pairs = ws.write(ordered(passes).mapInArrow(_neighbours, "a long, b long").distinct(), "pairs")
    exact = pairs.join(heads.select(F.col("vec_id").alias("b"), F.col("vector").alias("vector_b")), "b").join(
        heads.select(F.col("vec_id").alias("a"), F.col("vector").alias("vector_a")), "a"
    )
    links = ws.write(exact.mapInArrow(_close, "a long, b long"), "links")

    groups = connected_components(links, ws, "vectors").toDF("vec_id", "found")
    sizes = classes.select(F.col("vec_id").alias("b"), "n")
    others = links.union(links.select("b", "a")).join(sizes, "b").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("others"))
    of_class = classes.join(groups, "vec_id", "left").join(others, "vec_id", "left").select(
        "class", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("found", "vec_id").alias("component")
    )
    return (
        signed.select("vec_id", "class")
        .join(of_class, "class", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
