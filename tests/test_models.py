"""Invariants of the factor models, on small made-up ratings with a planted preference."""

from __future__ import annotations

import numpy as np
import pytest


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up ratings: users in group u % 2 like items of the same parity (5) and dislike others (1).
    rng = np.random.default_rng(7)
    rows = []
    for u in range(40):
        for i in rng.choice(30, size=15, replace=False):
            rows.append((u, int(i), 5.0 if (u % 2) == (i % 2) else 1.0))
    return spark.createDataFrame(rows, "user int, item int, rating double")


def _check_lists(rows, k, non_negative=False):
    for r in rows:
        ratings = [x[1] for x in r[1]]
        items = [x[0] for x in r[1]]
        assert 1 <= len(ratings) <= k and len(set(items)) == len(items)
        assert ratings == sorted(ratings, reverse=True)
        if non_negative:
            assert min(ratings) >= 0


def test_power_user_recommender_lists(spark, data_root):
    import os

    from reviewlens.plans.cohort_jobs import power_user_recommender

    rows = power_user_recommender(spark, os.path.join(data_root, "sf0.01")).collect()
    _check_lists(rows, 5, non_negative=True)


def test_tuning_query_reports_every_grid_point(spark, data_root):
    import math
    import os

    from reviewlens.plans.model_jobs import als_tuning_cv

    rows = als_tuning_cv(spark, os.path.join(data_root, "sf0.001")).collect()
    assert sorted((r.rank, r.max_iter, r.reg_param) for r in rows) == sorted(
        (rank, it, reg) for rank in (10, 15) for it in (5, 10) for reg in (0.01, 0.1)
    )
    assert all(r.folds == 3 and math.isfinite(r.mean_rmse) and r.mean_rmse > 0 for r in rows)
