"""Similar games, complete lists and ranking measures against plain versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from reviewlens.operators.fans import shared_fans
from reviewlens.plans import discovery_jobs as jobs
from tests.compare import assert_same

QUERIES = [
    (jobs.similar_games, jobs.SIMILAR_GAMES_SQL),
    (jobs.explain_recommendations, jobs.EXPLAIN_SQL),
    (jobs.recommend_to_every_author, jobs.EVERY_AUTHOR_SQL),
    (jobs.sentiment_vote_agreement, jobs.VOTE_AGREEMENT_SQL),
    (jobs.praise_and_complaints, jobs.PRAISE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", QUERIES)
def test_queries_match_sql(spark, data_root, query, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(query(spark, data_dir), data_dir, sql)


def test_active_authors_are_split_without_losing_pairs(spark):
    fans = spark.createDataFrame([(f"{g}", a) for a, n in (("x", 23), ("y", 5), ("z", 1)) for g in range(n)], "app_id string, author string")
    found = {(r.one, r.other): r.shared_fans for r in shared_fans(fans, block=4).collect()}
    want = {tuple(sorted((f"{a}", f"{b}"))): 1 + (a < 5 and b < 5) for a in range(23) for b in range(a)}
    assert found == want
