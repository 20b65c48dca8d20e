"""Phrases whose words occur together far more often than apart, by language.

A corpus has about as many different word groups as words, nearly all of them rare, so the groups are
not counted exactly at once.  They are dealt into partitions by hash, and each partition keeps a
Misra-Gries summary: a bounded number of counters which, when too many groups arrive, all fall by the
same amount.  Slices of text send summaries of their own, which merge in any order.  A partition has
more counters than its word groups divided by the least count asked for, so every group that
frequent has one left.  A second pass over the texts then counts the groups that are left exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.words import Words, mix, text_slices, utf8, window_hashes, word_hashes
from reviewlens.workspace import Workspace, workspace_for

SLICE_BYTES = 1 << 20
#: Counters of a partition's summary, and the most bits of the filter for the second pass.  A partition's
#: word groups arrive together, so their memory follows the number of counters.  A corpus with more
#: frequent phrases than the filter can tell apart sends more rare ones along, to be dropped after they
#: are counted.
COUNTERS, FILTER_BITS = 1 << 19, 1 << 29
FILTER_PART = 1 << 20
UNKNOWN = "und"

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_TAB, _SPACE = 9, 32
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_COUNT = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class Phrases:
    """Which phrases to look for.

    ``longest`` is their length in words, ``least`` how often they occur at least.  A phrase within a
    longer one that has at least ``covered`` percent of its count is left out.  ``best`` is how many
    each language keeps.
    """

    longest: int = 4
    least: int = 30
    covered: int = 80
    best: int = 2000


def _words(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words with a single space between them, the piece of text each is in, and the text."""
    data, offsets = utf8(part.column("text"))
    data = _LOWER[data]
    data[data == _TAB] = _SPACE
    stays = np.ones(len(data), bool)
    stays[1:] = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
    offsets = np.concatenate([[0], np.cumsum(stays)])[offsets]
    data = data[stays]
    ends_piece = _ENDS_PIECE[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~ends_piece & (data != _SPACE)
    edges = np.diff(inside.view(np.int8))
    first = offsets[:-1][(offsets[:-1] < offsets[1:])]
    joined = first[1:][inside[first[1:]] & inside[first[1:] + 1]]  # a text that goes on where the last one ended
    starts = np.sort(np.concatenate([np.flatnonzero(edges == 1), joined]))
    ends = np.sort(np.concatenate([np.flatnonzero(edges == -1), joined]))
    bounds = np.searchsorted(starts, offsets)
    of = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Words(data, starts, ends, bounds), np.cumsum(ends_piece)[starts] + of if len(starts) else starts, of


def _groups(part: pa.RecordBatch, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, Words, np.ndarray]]:
    """For each length: the first words of all groups within a piece, and their hashes by language."""
    words, piece, of = _words(part)
    names = pc.fill_null(part.column("lang"), UNKNOWN).dictionary_encode()
    salts = [hashlib.blake2b(n.encode("utf-8"), digest_size=8).digest() for n in names.dictionary.to_pylist()]
    salts = np.frombuffer(b"".join(salts), np.uint64)
    lang = salts[names.indices.to_numpy()][of] if len(of) else np.zeros(0, np.uint64)
    hashes = word_hashes(words)
    for length in range(1, longest + 1):
        n = max(0, len(hashes) - length + 1)
        whole = np.flatnonzero(piece[:n] == piece[length - 1 :][:n])
        yield length, whole, mix(window_hashes(hashes, length)[whole] ^ lang[whole] ^ np.uint64(length)), words, of


def _summed(packed: np.ndarray) -> np.ndarray:
    """Distinct keys with their summed counts; both packed into one number, keys above counts."""
    packed = np.sort(packed)
    keys = packed >> np.uint64(32)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    counts = np.add.reduceat(packed & _COUNT, first) if len(first) else packed
    return keys[first] << np.uint64(32) | np.minimum(counts, _COUNT)


class Summary:
    """Misra-Gries counters: no count is too low by more than ``error``, and none too high."""

    def __init__(self, least: int, counters: int):
        self.least, self.counters, self.error = least, counters, 0
        self.held = np.zeros(0, np.uint64)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, packed: np.ndarray) -> None:
        self.waiting.append(packed)
        self.n_waiting += len(packed)
        if self.n_waiting > self.counters:
            self.merge()

    def merge(self) -> None:
        self.held = _summed(np.concatenate([self.held, *self.waiting]))
        self.waiting, self.n_waiting = [], 0
        counts = self.held & _COUNT
        while len(self.held) > self.counters:
            less = int(np.partition(counts, len(counts) - self.counters - 1)[len(counts) - self.counters - 1])
            if self.error + less < self.least:
                self.error += less
                self.held = self.held[counts > less] - np.uint64(less)
                break
            self.counters *= 2  # the partition has more word groups than expected

    def survivors(self) -> np.ndarray:
        """Keys that may occur ``least`` times."""
        self.merge()
        return (self.held[(self.held & _COUNT) + np.uint64(self.error) >= self.least] >> np.uint64(32)).astype(np.uint32)


def _sliced(how: Phrases, buckets: int):
    """Counts of each slice's word groups, by partition of their hashes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            found = np.sort(np.concatenate([hashes for _, _, hashes, _, _ in _groups(part, how.longest)]))
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
            counts = np.diff(np.append(first, len(found))).astype(np.uint64)
            found = found[first]
            bucket = found % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            keys, counts = (found >> np.uint64(32))[order], counts[order]
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            rows = []
            for b in np.flatnonzero(np.diff(edges)).tolist():
                k, c = keys[edges[b] : edges[b + 1]], counts[edges[b] : edges[b + 1]]
                rows.append((b, k[c == 1].astype(np.uint32).tobytes(), (k << np.uint64(32) | c)[c > 1].tobytes()))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "once", "more"])

    return run


def _merged(how: Phrases):
    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(how.least, COUNTERS)
        for batch in batches:
            for once, more in zip(batch.column("once"), batch.column("more")):
                summary.add(np.frombuffer(once.as_buffer(), np.uint32).astype(np.uint64) << np.uint64(32) | np.uint64(1))
                summary.add(np.frombuffer(more.as_buffer(), np.uint64))
        keys = summary.survivors()
        for at in range(0, max(1, len(keys)), FILTER_PART):
            some = keys[at : at + FILTER_PART]
            yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([some.tobytes()], pa.binary()), pa.array([len(some)], pa.int64())], ["bucket", "keys", "n"])

    return run


def _places(keys: np.ndarray, bucket: np.ndarray | int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bits of the filter for each key."""
    mixed = mix(keys.astype(np.uint64) << np.uint64(32) | np.asarray(bucket, np.uint64))
    return mixed & np.uint64(bits - 1), (mixed >> np.uint64(32)) & np.uint64(bits - 1)


def _filter_bits(bits: int):
    """Which bits the surviving keys set, by part of the filter."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, keys in zip(batch.column("bucket").to_pylist(), batch.column("keys")):
                places = np.unique(np.concatenate(_places(np.frombuffer(keys.as_buffer(), np.uint32), bucket, bits)))
                edges = np.searchsorted(places, np.arange(0, bits + FILTER_PART, FILTER_PART, dtype=np.uint64))
                rows = [(p, (places[a:b] % np.uint64(FILTER_PART)).astype(np.uint32).tobytes()) for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
                columns = zip(*rows) if rows else ([], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary()))], ["part", "places"])

    return run


def _filter_part(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = np.zeros(FILTER_PART, bool)
    for batch in batches:
        for places in batch.column("places"):
            held[np.frombuffer(places.as_buffer(), np.uint32)] = True
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(held).tobytes()], pa.binary())], ["part", "bits"])


def _phrase_texts(words: Words, first: np.ndarray, length: int) -> pa.Array:
    """The words from each of ``first`` on, as text."""
    begin, end = words.starts[first], words.ends[first + length - 1]
    sizes = end - begin
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = words.data[np.repeat(begin - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def _recounted(how: Phrases, buckets: int, bits: int, filter_bits):
    """Exact counts per slice of the phrases that pass the filter; the null phrase counts all words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = np.frombuffer(filter_bits.value, np.uint8)

        def is_set(places: np.ndarray) -> np.ndarray:
            return packed[places >> np.uint64(3)] >> (np.uint8(7) - (places & np.uint64(7)).astype(np.uint8)) & 1 == 1

        for part in text_slices(batches, "text", SLICE_BYTES):
            langs = pc.fill_null(part.column("lang"), UNKNOWN)
            for length, first, hashes, words, of in _groups(part, how.longest):
                if length == 1:
                    n = pa.table({"lang": langs, "n": np.diff(words.bounds)}).group_by("lang").aggregate([("n", "sum")])
                    yield pa.RecordBatch.from_arrays([n.column("lang").combine_chunks(), pa.nulls(n.num_rows, pa.string()), n.column("n_sum").combine_chunks()], ["lang", "phrase", "n"])
                one, two = _places(hashes >> np.uint64(32), hashes % np.uint64(buckets), bits)
                passes = is_set(one)
                passes[passes] = is_set(two[passes])
                first, hashes = first[passes], hashes[passes]
                order = np.argsort(hashes)
                new = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0)) if len(order) else order
                at = first[order[new]]
                counts = np.diff(np.append(new, len(order)))
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(of[at])), _phrase_texts(words, at, length), pa.array(counts, pa.int64())], ["lang", "phrase", "n"])

    return run


def frequent_phrases(docs: DataFrame, how: Phrases = Phrases(), workspace: Workspace | None = None) -> DataFrame:
    """``lang, phrase, n``: exact counts of all words and phrases that occur ``least`` times.

    The row of each language whose phrase is null counts all its words.
    """
    ws = workspace_for(docs, "phrases", workspace)
    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"))
    # Every group of words takes two bytes of text at least.
    groups = how.longest * (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 2
    buckets = groups // (COUNTERS * how.least) + 1
    sliced = texts.mapInArrow(_sliced(how, buckets), "bucket int, once binary, more binary")
    merged = ws.write(sliced.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_merged(how), "bucket int, keys binary, n long"), "survivors")
    left = merged.agg(F.sum("n")).first()[0] or 0
    bits = min(FILTER_BITS, max(FILTER_PART, 1 << (32 * left).bit_length()))
    parts = merged.mapInArrow(_filter_bits(bits), "part int, places binary").groupBy("part").applyInArrow(_filter_part, "part int, bits binary")
    held = bytearray(bits // 8)  # of bounded size, whatever the corpus
    for row in parts.toLocalIterator():
        held[row.part * FILTER_PART // 8 : (row.part + 1) * FILTER_PART // 8] = row.bits
    shared = docs.sparkSession.sparkContext.broadcast(bytes(held))
    counts = texts.mapInArrow(_recounted(how, buckets, bits, shared), "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return ws.write(counts.where((F.col("n") >= how.least) | F.col("phrase").isNull()), "counts")


def collocations(docs: DataFrame, how: Phrases = Phrases(), workspace: Workspace | None = None) -> DataFrame:
    """Each language's best phrases of ``docs (text, lang, ...)``, of two words or more.

    Columns: ``lang, rank, phrase, a, l, r, n, score``.  A phrase is cut in two where that makes its
    score lowest: ``2,000,000 * a // (l + r)``, where ``a`` counts the phrase, ``l`` and ``r`` its two
    parts; ``n`` counts all words of the language.  Of equal cuts, the first counts; equal scores are
    ranked by count, then text.  Texts are in lower case (A-Z); ``.,;:!?`` and line ends part them into
    pieces that no phrase spans.  A null ``lang`` is ``und``; null and empty texts have no words, and an
    empty table has no phrases.
    """
    ws = workspace_for(docs, "phrases", workspace)
    counts = frequent_phrases(docs, how, ws)
    total = counts.where("phrase is null").select("lang", F.col("n").alias("total"))
    words = counts.where("phrase is not null").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ", -1).alias("words"))
    phrases = words.where(F.size("words") > 1)

    def part(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    sizes = F.filter(F.sequence(F.lit(2), F.greatest(F.lit(2), F.size("words") - 1)), lambda m: m < F.size("words"))
    inner = phrases.select("lang", "a", "words", F.explode(sizes).alias("m"))
    inner = inner.select("lang", "a", "words", "m", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("m") + 1)).alias("first"))
    longer = inner.groupBy("lang", part(F.col("first"), F.col("m")).alias("phrase")).agg(F.max("a").alias("longer"))

    covered = F.expr(f"100 * cast(coalesce(longer, 0) as decimal(20, 0)) >= {how.covered} * cast(a as decimal(20, 0))")
    alone = lowest.join(longer, ["lang", "phrase"], "left").where(~covered)
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= how.best)
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
