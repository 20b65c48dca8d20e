"""Column names and schemas of the review tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns of the review export, in export order.  The export spells the author
# columns with a dot ("author.steamid"); stored tables use an underscore.
RAW_COLUMNS = [
    "app_id",
    "app_name",
    "review_id",
    "language",
    "review",
    "timestamp_created",
    "timestamp_updated",
    "recommended",
    "votes_helpful",
    "votes_funny",
    "weighted_vote_score",
    "comment_count",
    "steam_purchase",
    "received_for_free",
    "written_during_early_access",
    "author_steamid",
    "author_num_games_owned",
    "author_num_reviews",
    "author_playtime_forever",
    "author_playtime_last_two_weeks",
    "author_playtime_at_review",
    "author_last_played",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Columns that identify a usable review in each cleaning profile.
STANDARD_KEYS = ["review", "app_id", "author_steamid"]
CORE_KEYS = ["review", "app_id", "language"]
CORE_REQUIRED = ["review", "app_id", "language", "recommended"]

# Columns of the interaction table used by the power-user recommender.
INTERACTION_COLUMNS = [
    "app_id",
    "app_name",
    "review_id",
    "language",
    "author_steamid",
    "timestamp_created",
    "author_playtime_forever",
    "recommended",
]

# Numeric raw columns summarised by the profiler.
NUMERIC_RAW_COLUMNS = [
    "votes_helpful",
    "votes_funny",
    "weighted_vote_score",
    "comment_count",
    "author_num_games_owned",
    "author_num_reviews",
    "author_playtime_forever",
    "author_playtime_last_two_weeks",
    "author_playtime_at_review",
]

# Raw columns whose nulls make a review unusable; the profiler reports them.
CRITICAL_COLUMNS = ["app_id", "review", "author_steamid", "recommended"]

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType(), True),
        T.StructField("app_id", T.StringType(), True),
        T.StructField("app_name", T.StringType(), True),
        T.StructField("sentiment_label", T.StringType(), True),
        T.StructField("sentiment_score", T.DoubleType(), True),
    ]
)

GAMES_COLUMNS = ["app_id", "avg_sentiment", "positive_ratio", "review_count", "total_reviews"]
