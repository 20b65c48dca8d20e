"""Builders of small made-up review tables for tests."""

from __future__ import annotations

from reviewlens.schemas import RAW_COLUMNS, RAW_SCHEMA


def raw_row(**values) -> tuple:
    """One raw review row; unspecified columns get plausible made-up values."""
    base = {
        "app_id": "10",
        "app_name": "Made-up Game",
        "review_id": "1",
        "language": "english",
        "review": "fun game",
        "timestamp_created": "1600000000",
        "timestamp_updated": "1600000000",
        "recommended": "True",
        "votes_helpful": "0",
        "votes_funny": "0",
        "weighted_vote_score": "0",
        "comment_count": "0",
        "steam_purchase": "True",
        "received_for_free": "False",
        "written_during_early_access": "False",
        "author_steamid": "76561198000000001",
        "author_num_games_owned": "5",
        "author_num_reviews": "2",
        "author_playtime_forever": "10.0",
        "author_playtime_last_two_weeks": "0.0",
        "author_playtime_at_review": "5.0",
        "author_last_played": "1600000500",
    }
    base.update(values)
    return tuple(base[c] for c in RAW_COLUMNS)


def raw_frame(spark, rows: list[dict]):
    return spark.createDataFrame([raw_row(**r) for r in rows], RAW_SCHEMA)
