"""Language identification by character language models with Kneser-Ney smoothing.

Every language gets an interpolated Kneser-Ney model of four characters.  Four-character counts
cover all labelled texts; those of shorter groups, which count distinct predecessors, follow from
them.  The counts stay in a distributed table.  Texts are dealt into slices of bounded size, and
each slice is joined with the counts that its own characters need.  A text has the language whose
model gives it the lowest cross-entropy per character.  What cross-entropy is usual for each
language, and how sure a lead is, is measured on all texts learned from.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.words import text_slices
from reviewlens.operators.ordering import with_global_position
from reviewlens.workspace import Workspace, workspace_for

ORDER = 4
DISCOUNT = 0.75
#: Share of a language's own texts that count as unusual, before the margin.
UNUSUAL, MARGIN = 0.001, 0.5
#: Bytes of text that are looked up together, and that are worked on at once.
LOOKUP_BYTES, SLICE_BYTES = 1 << 24, 1 << 22
UNKNOWN = "und"
_START, _SPACE = 1, 32
_letters: list[np.ndarray] = []


def _classes() -> np.ndarray:
    """Letters in lower case, the mark before a text, and a space for everything else.

    Classes have 16 bits.  Letters above them share the codes from U+D800 to U+F8FF, which are no letters.
    """
    if not _letters:
        table = np.full(0x110000, _SPACE, np.uint64)
        for i in range(0x110000):
            if chr(i).isalpha():
                low = ord(chr(i).lower()[0])
                table[i] = low if low < 0x10000 else 0xD800 + low % 0x2100
        table[_START] = _START
        _letters.append(table)
    return _letters[0]


def _groups(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed groups of four characters of all texts, the text of each, and how many letters each text has."""
    marked = [chr(_START) * (ORDER - 1) + t.replace(chr(_START), " ") if t else "" for t in texts]
    points = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), np.uint32)
    chars = _classes()[points]
    of = np.repeat(np.arange(len(texts)), [len(t) for t in marked])
    letters = np.bincount(of[chars > _SPACE], minlength=len(texts))
    stays = np.ones(len(chars), bool)
    stays[1:] = (chars[1:] != _SPACE) | (chars[:-1] != _SPACE)
    chars, of = chars[stays], of[stays]
    n = max(0, len(chars) - ORDER + 1)
    packed = np.zeros(n, np.uint64)
    for k in range(ORDER):
        packed = packed << np.uint64(16) | chars[k : n + k]
    within = of[:n] == of[ORDER - 1 :][:n]
    return packed[within], of[:n][within], letters


class Model(NamedTuple):
    """Sorted groups and counts, and sorted contexts with totals and numbers of followers, by length."""

    groups: list[np.ndarray]
    counts: list[np.ndarray]
    contexts: list[np.ndarray]
    totals: list[np.ndarray]
    followers: list[np.ndarray]
    characters: int


def _entries(counts: DataFrame) -> DataFrame:
    """``kind, chars, lang, n, followers``: all models, from the counts of groups of four characters.

    ``kind`` is the length of a group, or minus that length for what stands before its last character.
    """
    found = None
    for length in range(ORDER, 0, -1):
        before = counts.groupBy("lang", F.shiftrightunsigned("chars", 16).alias("chars")).agg(F.sum("n").alias("n"), F.count("*").alias("followers"))
        groups = counts.withColumn("followers", F.lit(0).cast("long"))
        for kind, part in ((length, groups), (-length, before)):
            part = part.select(F.lit(kind).alias("kind"), "chars", "lang", "n", "followers")
            found = part if found is None else found.union(part)
        shorter = F.col("chars").bitwiseAND(F.lit((1 << 16 * (length - 1)) - 1))
        counts = counts.groupBy("lang", shorter.alias("chars")).agg(F.count("*").alias("n"))
    return found


def _needed(texts: pa.Table) -> pa.Table:
    """Which entries the texts of a slice need."""
    parts = [np.unique(_groups(part.column("text").to_pylist())[0]) for part in text_slices(texts.to_batches(), "text", SLICE_BYTES)]
    groups = np.unique(np.concatenate(parts))
    kinds, keys = [], []
    for length in range(ORDER, 0, -1):
        groups = np.unique(groups & np.uint64((1 << 16 * length) - 1))
        for kind, found in ((length, groups), (-length, np.unique(groups >> np.uint64(16)))):
            kinds.append(np.full(len(found), kind, np.int32))
            keys.append(found.view(np.int64))
    kind, chars = np.concatenate(kinds), np.concatenate(keys)
    return pa.table({"slice": np.full(len(kind), texts.column("slice")[0].as_py(), np.int64), "kind": kind, "chars": chars})


def _models(entries: pa.Table, names: list[str], characters: int) -> list[Model]:
    """What the entries tell of each language's model."""
    chars = entries.column("chars").to_numpy().view(np.uint64)
    lang = pc.index_in(entries.column("lang"), pa.array(names, pa.string())).to_numpy().astype(np.int64)
    part = lang * (2 * ORDER + 1) + entries.column("kind").to_numpy() + ORDER
    order = np.lexsort((chars, part))
    part, chars, n, followers = (x[order] for x in (part, chars, entries.column("n").to_numpy(), entries.column("followers").to_numpy()))
    edges = np.searchsorted(part, np.arange(len(names) * (2 * ORDER + 1) + 1))
    models = []
    for first in range(ORDER, len(edges) - 1, 2 * ORDER + 1):
        groups = [slice(edges[first + k], edges[first + k + 1]) for k in range(1, ORDER + 1)]
        before = [slice(edges[first - k], edges[first - k + 1]) for k in range(1, ORDER + 1)]
        models.append(Model([chars[x] for x in groups], [n[x] for x in groups], [chars[x] for x in before], [n[x] for x in before], [followers[x] for x in before], characters))
    return models


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def probabilities(model: Model, groups: np.ndarray) -> np.ndarray:
    """Of the last character of each group, given those before it."""
    p = np.full(len(groups), 1 / model.characters)
    for length in range(1, ORDER + 1):
        part = groups & np.uint64((1 << 16 * length) - 1)
        k, context = length - 1, part >> np.uint64(16)
        total = _find(model.contexts[k], model.totals[k], context)
        left = DISCOUNT * _find(model.contexts[k], model.followers[k], context)
        count = np.maximum(_find(model.groups[k], model.counts[k], part) - DISCOUNT, 0)
        p = np.where(total > 0, (count + left * p) / np.maximum(total, 1), p)
    return p


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", SLICE_BYTES):
        for lang in part.column("lang").unique().to_pylist():
            own = part.filter(pc.equal(part.column("lang"), lang))
            groups, counts = np.unique(_groups(own.column("text").to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(groups), pa.string()), pa.array(groups.view(np.int64)), pa.array(counts)], ["lang", "chars", "n"])


def _scored(names: list[str], characters: int):
    """Log-probability per character in each language; null for a text without letters."""

    def run(texts: pa.Table, entries: pa.Table) -> pa.Table:
        models, found = _models(entries, names, characters), []
        for part in text_slices(texts.to_batches(), "text", SLICE_BYTES):
            groups, of, letters = _groups(part.column("text").to_pylist())
            distinct, which = np.unique(groups, return_inverse=True)
            sizes = np.maximum(np.bincount(of, minlength=part.num_rows), 1)
            means = np.stack([np.bincount(of, np.log(probabilities(m, distinct))[which], part.num_rows) / sizes for m in models], axis=1)
            found += [m if n else None for m, n in zip(means.tolist(), letters)]
        return texts.select(["doc_id", "lang", "learned"]).append_column("means", pa.array(found, pa.list_(pa.float64())))

    return run


def calibrated(scored: DataFrame, names: list[str], ws: Workspace) -> tuple[float, dict[str, float]]:
    """How sharply to tell languages apart, and the least mean that is usual for each.

    Both follow from all rows of ``scored (lang, learned, means)`` that were learned from.
    """
    own = F.element_at("means", F.array_position(F.array(*map(F.lit, names)), F.col("lang")).cast("int"))
    known = scored.where("learned and lang is not null and means is not null").select("lang", "means", own.alias("own"), F.array_max("means").alias("best"))

    def loss(sharpness: float):
        total = F.aggregate("means", F.lit(0.0), lambda s, x: s + F.exp(sharpness * (x - F.col("best"))))
        return F.avg(F.log(total) - sharpness * (F.col("own") - F.col("best")))

    steps = [2.0**k for k in range(0, 9)]
    losses = known.agg(*map(loss, steps)).first()
    sharpness = min(zip(steps, losses), key=lambda x: x[1] or 0.0)[0]

    # The quantile lies between two neighbours in the order of each language's means.
    counts = known.groupBy("lang", "own").agg(F.count("*").alias("n"))
    ranked = with_global_position(counts, [F.col("lang"), F.col("own")], "running", "n", workspace=ws, name="means")
    before = F.col("running") - F.col("n")
    sizes = ranked.groupBy("lang").agg(F.min(before).alias("first"), F.sum("n").alias("of"))
    ranked = ranked.join(sizes, "lang").withColumn("rank", (F.col("of") - 1) * F.lit(UNUSUAL))
    at = F.floor("rank")
    near = ranked.where((before - F.col("first") <= at + 1) & (F.col("running") - F.col("first") > at))
    low, high = F.min("own"), F.max("own")
    quantiles = near.groupBy("lang").agg((low + F.max(F.col("rank") - at) * (high - low)).alias("least")).collect()
    return sharpness, {r.lang: r.least - MARGIN for r in quantiles}


def identify_languages(docs: DataFrame, learn_from, workspace: Workspace | None = None) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row of ``docs (doc_id, text, lang, ...)``.

    ``learn_from`` is a condition on the rows whose ``lang`` may be learned from; ``lang`` plays no
    part in a prediction.  ``score`` is the calibrated probability of the predicted language.
    ``rejected`` marks texts that are unusual for every learned language.  Null texts and texts
    without a letter are ``und`` with score 0, as are all where nothing can be learned.
    """
    ws = workspace_for(docs, "language-id", workspace)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"), F.coalesce(learn_from, F.lit(False)).alias("learned"))
    usable = texts.where("learned and lang is not null and text is not null").select("text", "lang")
    counts = usable.mapInArrow(_counted, "lang string, chars long, n long").groupBy("lang", "chars").agg(F.sum("n").alias("n"))
    entries = ws.write(_entries(ws.write(counts, "counts")), "entries")
    names = sorted(r.lang for r in entries.where("kind = -1").select("lang").collect())
    if not names:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    characters = entries.where("kind = 1").select("chars").distinct().count() + 1
    slices = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // LOOKUP_BYTES + 1
    dealt = texts.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)))
    # Both uses of the dealt texts have the same columns, so that Spark shuffles them once.
    needed = dealt.groupBy("slice").applyInArrow(_needed, "slice long, kind int, chars long")
    known = needed.join(entries, ["kind", "chars"]).select("slice", "kind", "chars", "lang", "n", "followers")
    scored = dealt.groupBy("slice").cogroup(known.groupBy("slice")).applyInArrow(_scored(names, characters), "doc_id long, lang string, learned boolean, means array<double>")
    scored = ws.write(scored, "scores")

    sharpness, least = calibrated(scored, names, ws)
    usual = [least.get(name, -np.inf) for name in names]
    best = F.array_max("means")
    at = F.array_position("means", best).cast("int")
    total = F.aggregate("means", F.lit(0.0), lambda s, x: s + F.exp(sharpness * (x - best)))
    return scored.select(
        "doc_id",
        F.when(best.isNull(), UNKNOWN).otherwise(F.element_at(F.array(*map(F.lit, names)), at)).alias("lang_pred"),
        F.coalesce(1 / total, F.lit(0.0)).alias("score"),
        F.when(best.isNull(), True).otherwise(best < F.element_at(F.array(*map(F.lit, usual)), at)).alias("rejected"),
    )
