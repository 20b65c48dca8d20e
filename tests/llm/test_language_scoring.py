"""Scores of texts: word counts against a plain count, and what the attention model learns."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import language_scoring as scoring
from reviewlens.llm.bpe import SPLIT, read_ranks
from reviewlens.llm.language_scoring import AttentionModel, score_texts, windows_of

SCHEMA = "doc_id long, text string, score double, row string"
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]


@pytest.mark.parametrize("shared", [1 << 20, 3])
def test_word_scores(spark, ranks, monkeypatch, shared):
    """Made-up texts with repeated ids, missing values, unknown words and a very long text."""
    monkeypatch.setattr(scoring, "SHARED_WORDS", shared)
    monkeypatch.setattr(scoring, "STEPS", 2)
    draw = random.Random(2)
    texts = [" ".join(draw.choices(["the", "The", "cat", "sät", "on", "\n", "x.", f"w{i}"], k=draw.randrange(9))) for i in range(60)]
    rows = [(i, t, 0.0, "") for i, t in enumerate(texts + [None, "", " \t", "long text " * 20_000])] + [(3, "again", 0.0, ""), (None, "no id", 0.0, "")]
    got = score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 3 != 0, ranks, SPLIT).collect()
    counts = Counter(w for i, t, _, _ in rows if i is not None and i % 3 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for i, text, _, _ in rows:
        found = tokens(text)
        score = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in found)
        want.append((str(i), i is not None and i % 3 != 0, len(found), sum(counts[w] > 0 for w in found), total, round(score, 4)))
    assert sorted((str(r.doc_id), r.learned, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == sorted(want)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)


def test_attention_explains_held_out_texts(spark, ranks, data_root, monkeypatch):
    """Without training, the model knows how frequent subwords are and nothing else."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = []
    for steps, rate in ((scoring.STEPS, scoring.PASS_RATE), (0, 0.0)):
        monkeypatch.setattr(scoring, "STEPS", steps)
        monkeypatch.setattr(scoring, "PASS_RATE", rate)
        found.append(score_texts(docs, F.col("doc_id") % 10 != 0, ranks, SPLIT).where("not learned").agg(F.sum("score")).first()[0])
    assert found[0] > 0.85 * found[1]


def test_model_learns_from_every_text(spark, ranks, monkeypatch):
    """Made-up texts with a fixed word order, of which the starting weights know a single one."""
    monkeypatch.setattr(scoring, "SAMPLE_TEXTS", 1)
    monkeypatch.setattr(scoring, "STEPS", 0)
    rows = [(i, "red green blue white " * 80, 0.0, "") for i in range(1600)]
    frame = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    found = score_texts(frame, F.col("doc_id") != 0, ranks, SPLIT).where("doc_id = 0").first()
    by_counts = 320 * math.log10(1 / 4)
    assert found.score > 0.9 * by_counts


def test_no_texts(spark, ranks):
    nothing = spark.createDataFrame([], SCHEMA)
    assert score_texts(nothing, F.lit(True), ranks, SPLIT).count() == 0
    unlearned = score_texts(spark.createDataFrame([(1, "a b", 0.0, "")], SCHEMA), F.lit(False), ranks, SPLIT).first()
    assert unlearned.base_score == pytest.approx(0) and unlearned.n_known == 0


def test_windows_predict_each_class_once():
    sizes = np.array([0, 5, 31, 32, 100])
    classes = np.arange(sizes.sum()) % scoring.END
    reads, predicts, text = windows_of(classes, sizes)
    for i, own in enumerate(np.split(classes, np.cumsum(sizes)[:-1])):
        found = predicts[text == i].ravel()
        assert found[found >= 0].tolist() == [*own.tolist(), scoring.END]
        before = reads[text == i][:, scoring.READ_BEFORE :].ravel()[: len(own) + 1]
        assert before.tolist() == [scoring.END, *own.tolist()]


def test_model_gradients_and_scores():
    draw = np.random.default_rng(3)
    model = AttentionModel(np.full(scoring.CLASSES, 1 / scoring.CLASSES))
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    reads, predicts, _ = windows_of(draw.integers(0, 9, 70), np.array([30, 40]))

    def loss():
        model.ready()
        found = model.log_probabilities(reads, predicts)
        return -found.sum() / (predicts >= 0).sum()

    slopes = model._gradients(reads, predicts)
    for name, weights in model.weights.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        weights[at] += 1e-4
        higher = loss()
        weights[at] -= 2e-4
        assert (higher - loss()) / 2e-4 == pytest.approx(slopes[name][at], rel=1e-2), name
        weights[at] += 1e-4


def test_what_weights_learn_does_not_depend_on_the_parts():
    """Parts of a corpus can be gone through by any tasks: their findings add up to those of the whole."""
    model = AttentionModel(np.full(scoring.CLASSES, 1 / scoring.CLASSES))
    reads, predicts, _ = windows_of(np.random.default_rng(5).integers(0, 40, 9000), np.array([5000, 4000]))
    whole = model.go_through([(reads, predicts)])
    parts = [model.go_through([(reads[some], predicts[some])]) for some in (slice(0, 50), slice(50, None))]
    assert np.allclose(whole, sum(parts), rtol=1e-3, atol=1e-3)
