"""A text quality classifier on random-indexing word vectors.

Texts are cut into pieces: runs of letters, digits or symbols.  A piece counts as its hash bucket
and as its shape, so unseen words still tell something.  Every bucket and shape has a fixed sparse
random vector, and its word vector is the sum of the random vectors of its neighbours over all
documents.  A document is the mean and the spread of its word vectors; a network of two layers
turns these into a probability, whose temperature is set on labelled texts kept from the training.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import Words, text_slices, utf8, word_hashes
from reviewlens.workspace import Workspace, workspace_for

BUCKETS, SHAPES, SIZE, NONZERO = 4096, 64, 32, 4
ROWS = BUCKETS + SHAPES
#: Rows of the vector table that travel and are summed together.
BLOCK = 130
#: The most labelled texts that the network learns from.
MOST_LABELLED = 20_000
HIDDEN, EPOCHS, SEED = 32, 60, 5

_KIND = np.full(256, 3, np.uint8)
_KIND[[32, *range(9, 14)]] = 0
_KIND[48:58] = 2
_KIND[65:91] = _KIND[97:123] = _KIND[128:] = 1
_rng = np.random.default_rng(SEED)
_PLACES = _rng.integers(0, SIZE, (ROWS, NONZERO))
_SIGNS = _rng.choice([-1.0, 1.0], (ROWS, NONZERO))


def _pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and shape of every piece, and the first piece of each text."""
    data, offsets = utf8(texts)
    kind = _KIND[data]
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = kind[1:] != kind[:-1]
    begins[offsets] = True
    edges = np.flatnonzero(begins)
    starts, ends = edges[:-1], edges[1:]
    seen = kind[starts] > 0
    starts, ends = starts[seen], ends[seen]
    words = Words(data, starts, ends, np.searchsorted(starts, offsets))
    big = (data[np.minimum(starts + 1, ends - 1)] >= 65) & (data[np.minimum(starts + 1, ends - 1)] < 91)
    shape = BUCKETS + kind[starts].astype(np.int64) * 16 + big * 8 + np.minimum(ends - starts, 8) - 1
    return (word_hashes(words) % np.uint64(BUCKETS)).astype(np.int64), shape, words.bounds


def _contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the neighbours' random vectors over all texts of a task."""
    sums = np.zeros(ROWS * SIZE)
    for part in text_slices(batches, "text"):
        bucket, shape, bounds = _pieces(part.column("text"))
        inside = np.ones(max(len(bucket) - 1, 0), bool)
        inside[bounds[(bounds > 0) & (bounds < len(bucket))] - 1] = False
        pairs = np.flatnonzero(inside)
        for own in (bucket, shape):
            for a, b in ((pairs, pairs + 1), (pairs + 1, pairs)):
                # The neighbour's bucket and shape each stand for it.
                for other in (bucket[b], shape[b]):
                    for k in range(NONZERO // 2):
                        sums += np.bincount(own[a] * SIZE + _PLACES[other, k], _SIGNS[other, k], ROWS * SIZE)
    blocks = sums.astype(np.float32).reshape(-1, BLOCK * SIZE)
    yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks))), pa.array([b.tobytes() for b in blocks], pa.binary())], ["block", "sums"])


def _totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums")):
            totals[block] = totals.get(block, 0) + np.frombuffer(sums.as_py(), np.float32).astype(np.float64)
    if totals:
        yield pa.RecordBatch.from_arrays([pa.array(totals), pa.array([t.astype(np.float32).tobytes() for t in totals.values()], pa.binary())], ["block", "sums"])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all buckets and shapes, from every text; a table of fixed size."""
    sums = texts.select("text").mapInArrow(_contexts, "block long, sums binary")
    rows = sums.repartition("block").mapInArrow(_totals, "block long, sums binary").collect()
    table = np.zeros((ROWS // BLOCK, BLOCK * SIZE), np.float32)
    for row in rows:
        table[row.block] = np.frombuffer(row.sums, np.float32)
    table = table.reshape(ROWS, SIZE)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def _pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, and the logarithm of its length."""
    bucket, shape, bounds = _pieces(texts)
    features = np.zeros((len(texts), 2 * SIZE + 1), np.float32)
    sizes = np.diff(bounds)
    held = np.flatnonzero(sizes)
    if len(held):
        of_pieces = vectors[bucket] + vectors[shape]
        n = sizes[held, None]
        mean = np.add.reduceat(of_pieces, bounds[held], axis=0) / n
        square = np.add.reduceat(of_pieces**2, bounds[held], axis=0) / n
        features[held] = np.hstack([mean, np.sqrt(np.maximum(square - mean**2, 0)), np.log1p(n) / 10])
    return features


class Network(NamedTuple):
    """Two layers over standardised features, and a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float = 1.0

    def odds(self, x: np.ndarray) -> np.ndarray:
        return (np.tanh((x - self.centre) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2) / self.temperature

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.odds(x), -30, 30)))


def train(x: np.ndarray, y: np.ndarray) -> Network:
    """Fits the network with Adam on four fifths of the rows and the temperature on the rest."""
    rng = np.random.default_rng(SEED)
    x, y = x.astype(np.float64), y.astype(np.float64)
    order = rng.permutation(len(x))
    kept, held = order[len(x) // 5 :], order[: len(x) // 5]
    centre, scale = x[kept].mean(axis=0), x[kept].std(axis=0) + 1e-3
    z = (x - centre) / scale
    params = [rng.standard_normal((x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(HIDDEN), rng.standard_normal(HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(kept), len(kept) // 256 + 1):
            w1, b1, w2, b2 = params
            hidden = np.tanh(z[rows] @ w1 + b1)
            off = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(off, w2) * (1 - hidden**2)
            slopes = [z[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ off + 1e-4 * w2, off.sum(keepdims=True)]
            step += 1
            for p, m, v, g in zip(params, first, second, slopes):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    network = Network(centre, scale, *params)
    odds = network.odds(x[held])

    def loss(temperature: float) -> float:
        return float(np.logaddexp(0, np.where(y[held] > 0, -odds, odds) / temperature).mean())

    return network._replace(temperature=min((2 ** (k / 4) for k in range(-8, 17)), key=loss) if len(held) else 1.0)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, workspace: Workspace | None = None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs (doc_id, text, ...)``: how likely its quality is 1.

    ``labels`` has ``doc_id, quality``; ``learn_from`` is a condition on them that says which may be
    learned from.  Of these, at most ``MOST_LABELLED`` are used, chosen by a hash of their id.  Only
    the text enters a score.  Null and empty texts get a score like any other.  With labels of one
    kind only, all scores are that kind's value, and with none 0.5.
    """
    ws = workspace_for(docs, "quality-classifier", workspace)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.where(learn_from & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = ws.write(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED), "labelled")
    vectors = word_vectors(texts)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            features = [x.tobytes() for x in _pooled(part.column("text"), shared.value)]
            yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(features, pa.binary())], ["quality", "features"])

    # At most MOST_LABELLED ids are sent to all executors.
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("long").alias("quality"))
    rows = sample.select("text", "quality").mapInArrow(pool, "quality long, features binary").toArrow()
    y = rows.column("quality").to_numpy()
    if len(set(y.tolist())) < 2:
        return texts.select("doc_id", F.lit(float(y[0]) if len(y) else 0.5).alias("score"))
    x = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(len(y), -1)
    order = np.lexsort([*x.T[:4], y])  # the same order however the rows arrive
    network = docs.sparkSession.sparkContext.broadcast(train(x[order], y[order]))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            scores = network.value.score(_pooled(part.column("text"), shared.value))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double")
