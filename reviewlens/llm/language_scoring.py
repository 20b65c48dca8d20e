"""Log-probabilities of whole texts under a small attention model and under word counts.

A text is a sequence of lower-case (A-Z) words.  The word model needs the count of every word of the
corpus.  The table of counts grows with the corpus and stays distributed: only its most frequent words,
up to a fixed number, travel to every task, and the rest are looked up with a join.

The attention model reads subword ids.  It predicts the class of the next id from those before it:
frequent ids are classes of their own, rarer ones share some.  How likely an id is within its class
follows from the counts of the whole corpus, by way of the words.  The attention weights are fitted on
all texts learned from: some texts give weights to start with, then every task counts what these receive
from its own part of the corpus, and the sums over all parts set the final weights.  Long texts are cut
into overlapping windows, so that every id is scored once and has ids before it to look at.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import Words, split_words, text_slices, word_hashes
from reviewlens.workspace import Workspace, workspace_for

SMOOTHING = 0.1
#: Texts that the attention weights start from, and how often these are gone through.
SAMPLE_TEXTS, STEPS = 1000, 8
#: How far the pass over the corpus moves the weights to what it asks for.
PASS_RATE = 1.0
#: Words whose counts every task holds, and words whose ids a task remembers.
SHARED_WORDS, REMEMBERED_WORDS = 1 << 20, 1 << 19
#: Ids scored by each window, and those before them that it also reads.
SCORED, READ_BEFORE = 64, 48
CLASSES, SHARED_CLASSES, END = 512, 64, 511
#: Places before a prediction with a table of their own, and predictions that each row of a table starts with.
NEAR, USUAL = 2, 5.0
SLICE_BYTES, WINDOWS_AT_ONCE = 1 << 21, 64


class Subwords:
    """Ids of words, each with the space before it."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[int, list[int]] = {}

    def of(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids, one after the other, and how many each word has."""
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        data, known = words.data.tobytes(), self.known
        found = []
        for key, a, b in zip(distinct.tolist(), words.starts[first].tolist(), words.ends[first].tolist()):
            ids = known.get(key)
            if ids is None:
                ids = known[key] = self.encoding.encode_ordinary(" " + data[a:b].decode("utf-8", "replace"))
            found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))
        counts = sizes[which]
        begins = (np.cumsum(sizes) - sizes)[which]
        return flat[np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())], counts


def windows_of(classes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over the classes of several texts: what they read, what they predict, and whose they are.

    Each text ends with ``END``, which also stands for all that is before it.  Predictions past the end
    of a text are -1.
    """
    counts = -(-(sizes + 1) // SCORED)
    text = np.repeat(np.arange(len(sizes)), counts)
    first = (np.arange(counts.sum()) - (np.cumsum(counts) - counts)[text]) * SCORED
    begins, lengths = (np.cumsum(sizes) - sizes)[text][:, None], sizes[text][:, None]
    padded = np.append(classes, END)

    def at(place: np.ndarray) -> np.ndarray:
        return np.where((place >= 0) & (place < lengths), padded[np.minimum(begins + np.maximum(place, 0), len(classes))], END)

    reads = at(first[:, None] + np.arange(-READ_BEFORE - 1, SCORED - 1))
    places = first[:, None] + np.arange(SCORED)
    return reads, np.where(places <= lengths, at(places), -1), text


class AttentionModel:
    """Causal attention over classes: each prediction is a weighted mean of what the classes before it tell.

    The nearest classes each have a table of what follows at their distance; all others share one, and are
    attended to by what they are and how far away they are.  The last class decides how much each counts.
    Weights are logarithms.  As predictions are means of probabilities, one pass over texts finds what every
    weight should have received, and such findings add up over any parts of a corpus.
    """

    def __init__(self, prior: np.ndarray, seed: int = 0):
        draw = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) * 0.1).astype(np.float32)

        self.prior, usual = prior, np.log(prior).astype(np.float32)
        self.weights = {
            "near": start(NEAR, CLASSES, CLASSES) + usual,
            "far": start(CLASSES, CLASSES) + usual,
            "share": start(CLASSES, NEAR + 1),
            "key": start(CLASSES),
            "distance": start(READ_BEFORE + 1 - NEAR),
        }
        self.findings = sum(w.size for w in self.weights.values()) + CLASSES + READ_BEFORE + 1 - NEAR
        self.ready()

    def ready(self) -> None:
        """Lay out the weights for scoring."""
        tables = {k: np.exp(w - w.max(axis=-1, keepdims=True)) for k, w in self.weights.items()}
        for k in ("near", "far", "share"):
            tables[k] /= tables[k].sum(axis=-1, keepdims=True)
        self.tables, self.told = tables, tables["key"][:, None] * tables["far"]
        away = np.arange(READ_BEFORE + SCORED)[:, None] - np.arange(SCORED)
        within = (away >= 0) & (away < len(tables["distance"]))
        self.away = np.where(within, away + 1, 0)
        self.reach = np.where(within, tables["distance"][np.where(within, away, 0)], 0).astype(tables["distance"].dtype)

    def _forward(self, reads: np.ndarray, predicts: np.ndarray) -> tuple:
        """The parts of each prediction's probability, and what the part of the far classes is made of."""
        t, wanted, rows = self.tables, np.maximum(predicts, 0), reads * CLASSES
        share = t["share"].take(reads[:, READ_BEFORE:], axis=0)
        near = [rows[:, READ_BEFORE - h : READ_BEFORE - h + SCORED] + wanted for h in range(NEAR)]
        parts = [share[:, :, h] * t["near"][h].take(at) for h, at in enumerate(near)]
        far = sliding_window_view(rows, len(t["distance"]), axis=1)[:, :SCORED] + wanted[:, :, None]
        told, keys = self.told.take(far, mode="clip"), t["key"].take(reads)
        scale = share[:, :, NEAR] / (keys @ self.reach)
        parts.append(scale * (told @ t["distance"]))
        return near, far, told, keys, scale, parts

    def log_probabilities(self, reads: np.ndarray, predicts: np.ndarray) -> np.ndarray:
        """Natural logarithms, 0 where nothing is predicted."""
        return np.where(predicts >= 0, np.log(sum(self._forward(reads, predicts)[-1])), 0)

    def received(self, reads: np.ndarray, predicts: np.ndarray) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
        """How much of the predictions each weight accounts for, and how much keys and distances were expected to."""
        got = {k: np.zeros_like(w) for k, w in self.weights.items()}
        expected = {k: np.zeros_like(self.weights[k]) for k in ("key", "distance")}
        for at in range(0, len(reads), WINDOWS_AT_ONCE):
            self._add(reads[at : at + WINDOWS_AT_ONCE], predicts[at : at + WINDOWS_AT_ONCE], got, expected)
        got["key"] = got["far"].sum(axis=1)
        return got, expected

    def _add(self, reads: np.ndarray, predicts: np.ndarray, got: dict[str, np.ndarray], expected: dict[str, np.ndarray]) -> None:
        t = self.tables
        near, far, told, keys, scale, parts = self._forward(reads, predicts)
        each = ((predicts >= 0) / sum(parts)).astype(told.dtype)
        parts = [p * each for p in parts]
        told *= t["distance"]
        told *= (scale * each)[:, :, None]
        for table, at, part in [*zip(got["near"], near, parts), (got["far"], far, told)]:
            np.add.at(table.reshape(-1), at.ravel(), part.ravel())
        last = reads[:, READ_BEFORE:].ravel()
        got["share"] += np.stack([np.bincount(last, p.ravel(), CLASSES) for p in parts], axis=1)
        got["distance"] += np.ones(predicts.size, told.dtype) @ told.reshape(predicts.size, -1)
        spread = parts[NEAR] / (keys @ self.reach)
        together = keys.T @ spread
        expected["key"] += np.bincount(reads.ravel(), (keys * (spread @ self.reach.T)).ravel(), CLASSES)
        expected["distance"] += t["distance"] * np.bincount(self.away.ravel(), together.ravel())[1 : len(t["distance"]) + 1]

    def _gradients(self, reads: np.ndarray, predicts: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean loss: a weight that received more than expected should grow."""
        got, expected = self.received(reads, predicts)
        expected |= {k: self.tables[k] * got[k].sum(axis=-1, keepdims=True) for k in ("near", "far", "share")}
        return {k: (expected[k] - got[k]) / max(1, (predicts >= 0).sum()) for k in self.weights}

    def go_through(self, parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What all weights received from the windows in ``parts``, then what keys and distances should have, in a row."""
        total = [np.zeros(w.shape) for w in (*self.weights.values(), self.weights["key"], self.weights["distance"])]
        for reads, predicts in parts:
            got, expected = self.received(reads, predicts)
            for sums, found in zip(total, (*got.values(), *expected.values())):
                sums += found
        return np.concatenate([sums.ravel() for sums in total])

    def learn(self, total: np.ndarray, rate: float = 1.0) -> None:
        """Move the weights to what ``total``, a sum of findings of :meth:`go_through`, asks for."""
        sizes = [*(w.size for w in self.weights.values()), CLASSES]
        *got, key, distance = np.split(total, np.cumsum(sizes))
        got = {k: g.reshape(w.shape) for (k, w), g in zip(self.weights.items(), got)}
        wanted = {k: np.log(got[k] + USUAL * self.prior) - np.log(got[k].sum(axis=-1, keepdims=True) + USUAL) for k in ("near", "far")}
        wanted["share"] = np.log(got["share"] + 1) - np.log(got["share"].sum(axis=-1, keepdims=True) + NEAR + 1)
        wanted["key"] = self.weights["key"] + np.log((got["key"] + 1) / (key + 1))
        wanted["distance"] = self.weights["distance"] + np.log((got["distance"] + 1) / (distance + 1))
        for k, w in self.weights.items():
            self.weights[k] = (w + rate * (wanted[k] - w)).astype(np.float32)
        self.ready()


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their hashes and counts; the null word counts texts, as each has an end."""
    for part in text_slices(batches, "text", SLICE_BYTES):
        words = split_words(part.column("text"), lower=True)
        keys, first, counts = np.unique(word_hashes(words), return_index=True, return_counts=True)
        data = words.data.tobytes()
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array([*keys.view(np.int64).tolist(), None], pa.int64()), pa.array([*texts, None], pa.string()), pa.array([*counts.tolist(), part.num_rows], pa.int64())], ["key", "word", "n"])


def _subword_counts(ranks: dict[bytes, int], pattern: str):
    """How often the words' ids occur in the corpus."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(ranks, pattern)
        total = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        for batch in batches:
            found = subwords.encoding.encode_ordinary
            ids = [found(" " + w) for w in batch.column("word").to_pylist()]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum()))
            np.add.at(total, flat, np.repeat(batch.column("n").to_numpy(), sizes))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["id", "n"])

    return run


def _id_classes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each id, and its log10 probability within the class.

    The most frequent ids have a class each; the others share some, dealt out by how frequent they are.
    """
    order = np.argsort(-counts, kind="stable")
    classes = np.empty(len(counts), np.int64)
    own = min(END - SHARED_CLASSES, len(counts))
    classes[order[:own]] = np.arange(own)
    rest = np.cumsum(counts[order[own:]] + SMOOTHING)
    classes[order[own:]] = own + np.minimum((rest * SHARED_CLASSES / rest[-1]).astype(np.int64) if len(rest) else 0, SHARED_CLASSES - 1)
    smooth = counts + SMOOTHING
    return classes, np.log10(smooth / np.bincount(classes, smooth, CLASSES)[classes])


def _read(shared):
    """What is known of each text before the attention model: its words' counts and its ids' classes.

    ``score`` is the log10 probability of the ids within their classes; ``rest`` holds the words whose
    counts aren't shared.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, pattern, id_classes, within, keys, counts = shared.value
        subwords, word_logs = Subwords(ranks, pattern), np.log10(counts + SMOOTHING)
        for part in text_slices(batches, "text", SLICE_BYTES):
            words = split_words(part.column("text"), lower=True)
            hashes = word_hashes(words)
            n_words = np.diff(words.bounds)
            of = np.repeat(np.arange(part.num_rows), n_words)
            ids, sizes = subwords.of(words, hashes)
            score = np.bincount(np.repeat(of, sizes), within[ids], part.num_rows)
            ends = np.cumsum(np.bincount(of, sizes, part.num_rows).astype(np.int64)) * 2
            classes = [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(id_classes[ids].astype(np.int16))]
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
            logs = np.bincount(of[known], word_logs[at[known]], part.num_rows)
            bounds = np.concatenate([[0], np.cumsum(np.bincount(of[~known], minlength=part.num_rows))])
            rest = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes[~known].view(np.int64)))
            columns = {"n_words": pa.array(n_words), "known": pa.array(np.bincount(of[known], minlength=part.num_rows)), "logs": pa.array(logs, pa.float64()), "rest": rest, "score": pa.array(score, pa.float64())}
            columns["classes"] = pa.Array.from_buffers(pa.binary(), part.num_rows, classes)
            kept = [c for c in part.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *columns.values()], [*kept, *columns])

    return run


def _stored_windows(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over the texts whose ``classes`` are stored."""
    texts = part.column("classes").to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) // 2
    return windows_of(np.frombuffer(b"".join(texts), np.int16).astype(np.int64), sizes)


def _scored(shared):
    """Add the log10 probability of each text's classes to its score."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: AttentionModel = shared.value
        for part in text_slices(batches, "classes", SLICE_BYTES):
            reads, predicts, text = _stored_windows(part)
            score = part.column("score").to_numpy().copy()
            for at in range(0, len(reads), WINDOWS_AT_ONCE):
                some = slice(at, at + WINDOWS_AT_ONCE)
                found = model.log_probabilities(reads[some], predicts[some]).sum(axis=1, dtype=np.float64)
                np.add.at(score, text[some], found / np.log(10))
            kept = [c for c in part.schema.names if c not in ("classes", "score")]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(score)], [*kept, "score"])

    return run


def fit_scorer(sample: Iterable[str], ranks: dict[bytes, int], pattern: str, id_counts: np.ndarray, texts: int) -> tuple[AttentionModel, np.ndarray, np.ndarray]:
    """The attention model with the class and within-class probability of each id."""
    classes, within = _id_classes(id_counts)
    prior = np.bincount(classes, id_counts, CLASSES) + 1.0
    prior[END] += texts
    model = AttentionModel(prior / prior.sum())
    words = split_words(pa.array(sample, pa.string()), lower=True)
    ids, counts = Subwords(ranks, pattern).of(words, word_hashes(words))
    of = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    reads, predicts, _ = windows_of(classes[ids], np.bincount(of, counts, len(words.bounds) - 1).astype(np.int64))
    for _ in range(STEPS):
        model.learn(model.go_through([(reads, predicts)]))
    return model, classes, within


def _passed(start):
    """What the shared weights receive from the texts of a task, as far as it isn't zero."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = start.value.go_through(_stored_windows(part)[:2] for part in text_slices(batches, "classes", SLICE_BYTES))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["place", "received"])

    return run


def fit_to_all(model: AttentionModel, texts: DataFrame) -> None:
    """Fit the weights of ``model`` to all ``texts (classes)``, every task going through its own part."""
    start = texts.sparkSession.sparkContext.broadcast(model)
    found = texts.mapInArrow(_passed(start), "place long, received double").groupBy("place")
    found = found.agg(F.sum("received").alias("received")).toArrow()  # a row for each weight at most
    if found.num_rows:
        places = found.column("place").to_numpy()
        model.learn(np.bincount(places, found.column("received").to_numpy(), model.findings), PASS_RATE)


def score_texts(docs: DataFrame, learn_from: Column, ranks: dict[bytes, int], pattern: str, workspace: Workspace | None = None) -> DataFrame:
    """How probable each text of ``docs (doc_id, text, ...)`` is, as log10.

    ``learn_from`` is a condition on the rows to learn from; ``ranks`` and ``pattern`` define the subwords.
    Columns: ``doc_id, learned, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are the
    words and one end.  ``base_score`` adds ``(c + 0.1) / (N + 0.1 * (V + 1))`` over them, where ``c``
    counts the token, ``N`` all tokens and ``V`` the different ones among the rows learned from;
    ``n_known`` are those with ``c > 0``.  ``score`` is that of the attention model.

    Null and empty texts are an end only.  Rows are scored one by one, so repeated rows and null or
    repeated ids have a score each.  An empty table gives an empty one; where nothing can be learned, all
    tokens are unknown and the model is close to uniform.
    """
    ws = workspace_for(docs, "language-scoring", workspace)
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learned"))
    learned = texts.where("learned")
    words = learned.select("text").mapInArrow(_distinct_words, "key long, word string, n long").groupBy("key", "word").agg(F.sum("n").alias("n"))
    words = ws.write(words, "words")
    ends = words.where("key is null").agg(F.sum("n")).first()[0] or 0
    words = words.where("key is not null")

    # Words by the power of two below their count: a few rows tell which fit into the shared table.
    powers = words.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    total = sum(r.n for r in powers) + ends
    distinct = sum(r.words for r in powers) + (ends > 0)
    fits, least = 0, 64
    for row in sorted(powers, reverse=True):
        fits += row.words
        if fits > SHARED_WORDS:
            break
        least = row.power
    frequent = words.where(F.col("n") >= F.lit(2 ** min(least, 62))).select("key", "n").toArrow()
    keys = frequent.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)

    counted = words.select("word", "n").mapInArrow(_subword_counts(ranks, pattern), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    id_counts = np.zeros(max(ranks.values(), default=0) + 1)
    id_counts[counted.column("id").to_numpy()] = counted.column("n").to_numpy()
    sample = learned.orderBy(F.xxhash64("text"), "doc_id").limit(SAMPLE_TEXTS).select("text").toArrow()
    model, classes, within = fit_scorer(sample.column("text").to_pylist(), ranks, pattern, id_counts, ends)
    shared = spark.sparkContext.broadcast((ranks, pattern, classes, within, keys[order], frequent.column("n").to_numpy()[order]))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    results = f"row long, doc_id {id_type}, learned boolean, n_words long, known long, logs double, rest array<long>, score double"
    read = texts.select(F.monotonically_increasing_id().alias("row"), "*").mapInArrow(_read(shared), f"{results}, classes binary")
    read = ws.write(read, "read")
    fit_to_all(model, read.where("learned").select("classes"))
    scored = ws.write(read.mapInArrow(_scored(spark.sparkContext.broadcast(model)), results), "scored")
    rare = scored.select("row", F.explode("rest").alias("key")).join(words.select("key", "n"), "key")
    rare = rare.groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + SMOOTHING)).alias("found_logs"))
    found, n_tokens = F.coalesce("found", F.lit(0)), F.col("n_words") + 1
    unknown = (F.size("rest") - found) * float(np.log10(SMOOTHING))
    logs = F.col("logs") + F.coalesce("found_logs", F.lit(0.0)) + unknown + float(np.log10(ends + SMOOTHING))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "learned",
        n_tokens.alias("n_tokens"),
        (F.col("known") + found + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - n_tokens * float(np.log10(total + SMOOTHING * (distinct + 1)))).alias("base_score"),
        "score",
    )
