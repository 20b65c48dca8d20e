"""Factors of new authors, fitted to a trained model."""

from __future__ import annotations

import numpy as np
import pytest
from reviewlens.plans import discovery_jobs as jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lists_hold_new_games_of_new_authors(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = jobs.fold_in_new_authors(spark, data_dir).collect()
    known = {r.author_steamid for r in spark.read.parquet(f"{data_dir}/model_users.parquet").collect()}
    raw = spark.read.parquet(f"{data_dir}/raw_reviews.parquet").where("language = 'english' and review is not null")
    clean = [tuple(r) for r in raw.select("author_steamid", "app_id", "recommended").dropna(subset=["author_steamid", "app_id"]).collect()]
    games = {g for a, g, _ in clean if a in known}
    seen, fans = {(a, g) for a, g, _ in clean}, {a for a, g, v in clean if a not in known and g in games and (v or "").lower() == "true"}
    lists: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.author_steamid, r.rank)):
        lists.setdefault(r.author_steamid, []).append(r)
    assert fans and set(lists) == fans
    for author, entries in lists.items():
        left = len([g for g in games if (author, g) not in seen])
        assert [e.rank for e in entries] == list(range(1, min(10, left) + 1))
        assert all(e.app_id in games and (author, e.app_id) not in seen for e in entries)
        assert all(a.score >= b.score for a, b in zip(entries, entries[1:]))
