"""Approximate queries against exact brute force, within their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import cohort_jobs, inputs, profiling_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact = profiling_jobs.distinct_entities(spark, d).first()
    approx = profiling_jobs.approx_distinct_entities(spark, d).first()
    assert abs(approx.unique_users_approx - exact.unique_users) <= 0.05 * exact.unique_users
    assert abs(approx.unique_games_approx - exact.unique_games) <= 0.05 * exact.unique_games


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_trim_uses_quartiles_of_allowed_rank(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    xs = sorted(r[0] for r in inputs.interaction_rows(spark, d).select("author_playtime_forever").collect() if r[0] is not None)
    n = len(xs)
    slack = math.ceil(0.01 * n)
    kept = sorted(r[0] for r in cohort_jobs.playtime_outlier_trim_approx(spark, d).select("author_playtime_forever").collect())
    q = (
        inputs.interaction_rows(spark, d)
        .agg(F.percentile_approx("author_playtime_forever", [0.25, 0.75], 100).alias("q"))
        .first()
        .q
    )
    for p, value in zip((0.25, 0.75), q):
        exact_rank = math.ceil(p * n)
        ranks = [i + 1 for i, x in enumerate(xs) if x == value]
        assert any(abs(r - exact_rank) <= slack for r in ranks)
    iqr = q[1] - q[0]
    assert kept == [x for x in xs if q[0] - 2 * iqr <= x <= q[1] + 2 * iqr]
