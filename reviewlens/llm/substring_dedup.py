"""Removing passages that occur more than once, by exact counts of word windows.

A window is a fixed number of consecutive words.  Its minimiser is the least hash among the short
word groups in it, so equal windows have equal minimisers, and consecutive windows mostly share
one.  Such a run of windows travels as one packed string, the text it spans, to the bucket of its
minimiser, where the windows of all runs are sorted and counted.

A window can only repeat if its minimiser does, so minimisers are counted first and all other text
stays where it is.  Runs of a very frequent minimiser would overfill one bucket; their windows are
counted one by one instead, by partial aggregation, which no frequent key can hold up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import mix, split_words, text_slices, window_hashes, word_hashes
from reviewlens.workspace import Workspace, workspace_for

#: Slots of the filter of repeated minimisers: 16 MB.  A false hit sends a run in vain, no more.
FILTER_BITS = 1 << 27
_SECOND = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class SubstringDedup:
    """``window`` words repeat as a whole or not at all; minimisers span ``group`` words.

    A minimiser with more than ``bucket`` runs is frequent; there are never more than a thousand
    of these, as the bound rises with the number of runs.
    """

    window: int = 50
    group: int = 12
    bucket: int = 20_000


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if width > size else values


def _runs(words, how: SubstringDedup) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows, minimiser and text of each run."""
    hashes = word_hashes(words)
    counts = np.diff(words.bounds)
    group = min(how.group, how.window)
    if len(hashes) < how.window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    least = _least_ahead(window_hashes(hashes, group), how.window - group + 1)
    whole = (np.repeat(words.bounds[1:], counts) - np.arange(len(hashes)))[: len(least)] >= how.window
    begins = whole.copy()
    begins[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
    begins[words.bounds[:-1][counts >= how.window]] = True
    first = np.flatnonzero(begins)
    sums = np.concatenate([[0], np.cumsum(whole)])
    return first, sums[np.append(first[1:], len(least))] - sums[first], least[first], np.searchsorted(words.bounds, first, side="right") - 1


def _minimisers(how: SubstringDedup):
    """How often each minimiser occurs in the texts; a run of repetitive text may hold it repeatedly."""
    group = min(how.group, how.window)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"))
            first, length, least, _ = _runs(words, how)
            spans = length + how.window - group
            before = np.cumsum(spans) - spans
            inside = np.repeat(first - before, spans) + np.arange(spans.sum())
            hits = window_hashes(word_hashes(words), group)[inside] == np.repeat(least, spans)
            times = np.add.reduceat(hits.astype(np.int64), before) if len(before) else before
            found, times = np.unique(np.repeat(least, times), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["minimiser", "n"])

    return run


def _packed(how: SubstringDedup, repeated, frequent: np.ndarray):
    """Runs whose minimiser may repeat, with the text they span; not those of frequent minimisers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = repeated.value
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"))
            first, length, least, text = _runs(words, how)
            slot = (least >> np.uint64(1)) % np.uint64(FILTER_BITS)
            sent = np.flatnonzero((bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool) & ~np.isin(least, frequent))
            first, length, text = first[sent], length[sent], text[sent]
            data = words.data.tobytes()
            spans = zip(words.starts[first].tolist(), words.ends[first + length + how.window - 2].tolist())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(least[sent].view(np.int64)),
                    part.column("doc_key").take(pa.array(text)),
                    part.column("text_key").take(pa.array(text)),
                    pa.array(first - words.bounds[text], pa.int64()),
                    pa.array([data[a:b] for a, b in spans], pa.binary()),
                ],
                ["minimiser", "doc_key", "text_key", "first", "packed"],
            )

    return run


def _single_windows(how: SubstringDedup, frequent: np.ndarray):
    """Every window of frequent minimisers, as two 64-bit hashes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"))
            first, length, least, text = _runs(words, how)
            hot = np.isin(least, frequent)
            first, length, text = first[hot], length[hot], text[hot]
            at = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
            text = np.repeat(text, length)
            one, two = _window_pair(words, how.window)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(one[at].view(np.int64)),
                    pa.array(two[at].view(np.int64)),
                    part.column("doc_key").take(pa.array(text)),
                    part.column("text_key").take(pa.array(text)),
                    pa.array(at - words.bounds[text], pa.int64()),
                ],
                ["one", "two", "doc_key", "text_key", "first"],
            )

    return run


def _window_pair(words, window: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = word_hashes(words)
    return window_hashes(hashes, window), window_hashes(mix(hashes ^ _SECOND), window)


def _counted(how: SubstringDedup):
    """Word ranges covered by windows that occur twice or more, from runs sorted by minimiser."""

    def ranges(rows: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
        words = split_words(pa.concat_arrays(rows.column("packed").chunks).cast(pa.string()))
        one, two = _window_pair(words, how.window)
        counts = np.diff(words.bounds) - how.window + 1
        at = np.repeat(words.bounds[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        one, two = one[at], two[at]
        order = np.argsort(one)
        same = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
        repeats = np.zeros(len(one), bool)
        repeats[order[1:]] |= same
        repeats[order[:-1]] |= same
        # Neighbouring repeated windows of a run make one range.
        row = np.repeat(np.arange(len(counts)), counts)
        hit = np.flatnonzero(repeats)
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)
        starts = hit[new]
        stops = hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1] if len(hit) else hit
        offset = np.cumsum(counts) - counts
        of = row[starts]
        begin = rows.column("first").to_numpy()[of] + starts - offset[of]
        rows = rows.select(["doc_key", "text_key"]).take(pa.array(of))
        table = rows.append_column("start", pa.array(begin)).append_column("stop", pa.array(begin + stops - starts + how.window))
        return table.combine_chunks()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column("minimiser").to_numpy()
            # The last minimiser of a batch may go on in the next one.
            cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
            if held and len(keys) and held[-1].column("minimiser")[-1].as_py() != keys[0]:
                yield from ranges(pa.Table.from_batches(held)).to_batches()
                held = []
            if cut:
                yield from ranges(pa.Table.from_batches([*held, batch.slice(0, cut)])).to_batches()
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from ranges(pa.Table.from_batches(held)).to_batches()

    return run


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts, and texts without the words in ``ranges``."""
    for part in text_slices(batches, "text"):
        words = split_words(part.column("text"))
        texts = part.column("text").to_pylist()
        removed = [0] * len(texts)
        data = words.data.tobytes()
        for i, ranges in enumerate(part.column("ranges").to_pylist()):
            if ranges:
                base, count = int(words.bounds[i]), int(words.bounds[i + 1] - words.bounds[i])
                edges = np.zeros(count + 1, np.int64)
                np.add.at(edges, [r["start"] for r in ranges], 1)
                np.add.at(edges, [r["stop"] for r in ranges], -1)
                stays = np.concatenate([[False], np.cumsum(edges[:-1]) == 0, [False]])
                turns = np.flatnonzero(stays[1:] != stays[:-1]).reshape(-1, 2) + base
                removed[i] = count - int(stays.sum())
                texts[i] = b"\n".join(data[words.starts[a] : words.ends[b - 1]] for a, b in turns).decode()
        yield pa.RecordBatch.from_arrays(
            [part.column("row"), pa.array(texts, pa.string()), pa.array(np.diff(words.bounds), pa.int64()), pa.array(removed, pa.int64())],
            ["row", "kept_text", "n_words", "n_removed"],
        )


def without_repeats(docs: DataFrame, how: SubstringDedup = SubstringDedup(), workspace: Workspace | None = None) -> DataFrame:
    """``row, kept_text, n_words, n_removed`` for every row of ``docs (doc_id, text, ...)``.

    ``row`` holds all columns but the text.  A word goes if a window over it has a word sequence
    that starts anywhere else too, in another row or the same one; all occurrences go.  Windows
    are judged on the texts as given.  What stays keeps its white space, with a line break where
    words went.  A null text has no words and stays null.  Rows that repeat a doc_id and text
    repeat each other.
    """
    ws = workspace_for(docs, "substring-dedup", workspace)
    text = F.col("text").cast("string")
    keyed = docs.select(
        F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row"), text.alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_key"), F.xxhash64(text).alias("text_key"),
    )
    texts = keyed.select("doc_key", "text_key", "text")
    counted = keyed.select("text").mapInArrow(_minimisers(how), "minimiser long, n long").groupBy("minimiser").agg(F.sum("n").alias("n"))
    counted = ws.write(counted.where("n > 1"), "minimisers")
    most = max(how.bucket, (counted.agg(F.sum("n")).first()[0] or 0) // 1000)
    frequent = np.array([r[0] for r in counted.where(F.col("n") > most).select("minimiser").collect()], np.int64).view(np.uint64)

    slot = F.pmod(F.shiftrightunsigned("minimiser", 1), F.lit(FILTER_BITS))
    slots = counted.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("w"))
    # At most FILTER_BITS / 64 rows.
    filled = slots.agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[filled.column("w").to_numpy()] = filled.column("bits").to_numpy().view(np.uint64)
    repeated = docs.sparkSession.sparkContext.broadcast(bits)

    packed = texts.mapInArrow(_packed(how, repeated, frequent), "minimiser long, doc_key long, text_key long, first long, packed binary")
    in_order = packed.repartition("minimiser").sortWithinPartitions("minimiser")
    found = in_order.mapInArrow(_counted(how), "doc_key long, text_key long, start long, stop long")
    if len(frequent):
        windows = texts.mapInArrow(_single_windows(how, frequent), "one long, two long, doc_key long, text_key long, first long")
        twice = windows.groupBy("one", "two").count().where("count > 1").select("one", "two")
        found = found.union(windows.join(twice, ["one", "two"]).select("doc_key", "text_key", F.col("first").alias("start"), F.col("first") + how.window))
    ranges = ws.write(found, "ranges").groupBy("doc_key", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    joined = keyed.join(ranges, ["doc_key", "text_key"], "left").select("row", "text", "ranges")
    kept = joined.select("row").schema["row"].dataType.simpleString()
    return joined.mapInArrow(_cut, f"row {kept}, kept_text string, n_words long, n_removed long")
