"""Results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import os

import pytest
from tests.compare import norm


def rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_read_profile_tables_equal_the_standalone_queries(spark, data_root, folder):
    from reviewlens.operators import profiling
    from reviewlens.plans import inputs

    raw = inputs.raw_reviews(spark, os.path.join(data_root, folder))
    groups = profiling.profile_groups(raw)
    assert rows(profiling.profile_languages(groups)) == rows(profiling.language_distribution(raw))
    assert rows(profiling.profile_top_games(groups)) == rows(profiling.most_reviewed_games(raw))
