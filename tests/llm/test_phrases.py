"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewlens.llm import phrases
from reviewlens.llm.phrases import Phrases, Summary, collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(docs, how):
    """Ranked phrases of ``(text, lang)`` pairs, from counts of all phrases."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, how.longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= how.least}
        covered = set()
        for p, a in frequent.items():
            inner = {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}
            covered |= {q for q in inner if 100 * a >= how.covered * f[q]}
        found = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(found)[: how.best], 1):
            rows.append((lang, rank, text.decode(), -a, left, right, total[lang], -score))
    return sorted(rows)


def odd_texts() -> list:
    """Made-up texts with ties, odd separators, one very long text and missing values."""
    draw = random.Random(5)
    letters = ["a", "B", "é", " x", "ß ", "d'e"]
    rows = [(draw.choice([" ", "\t", "  ", ", ", ".\n", " \t "]).join(draw.choices(letters, k=draw.randrange(12))), draw.choice(["x", "y", None])) for _ in range(400)]
    return rows + [(None, "x"), ("", "x"), (" \n", None), ("tail", "y"), ("tail", "y"), ("one two three " * 5000, "x"), ("...", "z")]


@pytest.mark.parametrize("how", [Phrases(least=3), Phrases(longest=3, least=5, covered=50, best=7)])
def test_made_up_texts(spark, how):
    docs = odd_texts()
    frame = spark.createDataFrame([(i, t, lang, "other", 0) for i, (t, lang) in enumerate(docs)], SCHEMA)
    assert sorted(map(tuple, collocations(frame, how).collect())) == plain(docs, how)


def test_stored_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    assert sorted(map(tuple, collocations(docs).collect())) == plain([(r.text, r.lang) for r in docs.collect()], Phrases())


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(1)
    keys = np.concatenate([np.repeat(np.arange(50), 40), np.arange(100, 40_000)]).astype(np.uint64)
    draw.shuffle(keys)
    summary = Summary(least=30, counters=1500)
    for part in np.array_split(keys, 100):
        summary.add(phrases._summed(part << np.uint64(32) | np.uint64(1)))
    left = summary.survivors()
    assert set(range(50)) <= set(left.tolist()) and len(left) <= summary.counters


def test_word_groups_of_a_partition_fit_into_memory():
    """They reach its task in one batch, at four bytes each."""
    assert 4 * phrases.COUNTERS * Phrases().least <= 1 << 26
