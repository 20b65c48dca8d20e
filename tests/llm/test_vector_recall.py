"""Near vectors are found among unrelated vectors and among vectors that all resemble each other."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlens.llm.vector_dedup import LEAST_PASSES, near_vectors, passes_needed


@pytest.mark.parametrize("usual", [0.0, 0.7])
def test_links_match_brute_force(spark, usual):
    """Made-up vectors at about the ``usual`` cosine; every tenth has a partner just above the threshold."""
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((3000, 48))
    vectors = np.sqrt(usual) * np.eye(48)[0] + np.sqrt(1 - usual) * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    noise = draw.standard_normal((300, 48))
    noise -= (noise * vectors[::10]).sum(axis=1, keepdims=True) * vectors[::10]
    vectors[1::10] = 0.952 * vectors[::10] + np.sqrt(1 - 0.952**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    found = near_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"))
    got = np.array([r.n_links for r in found.orderBy("vec_id").collect()])
    want = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert want.sum() >= 600 and (got <= want).all() and got.sum() >= 0.99 * want.sum()


def test_denser_orders_need_more_passes():
    few, more, most = (passes_needed({bits: 10}) for bits in (5, 20, 35))
    assert few == LEAST_PASSES == passes_needed({}) and few < more < most
    assert (1 - (1 - np.arccos(0.95) / np.pi) ** 35) ** most <= 0.001
