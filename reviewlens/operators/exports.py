"""Published tables: per-game summaries, decoded recommendation lists and health counts.

Recommendation lists store model indexes; every table here decodes an index through the
item mapping before it is compared with a game id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.schemas import GAMES_COLUMNS


def reviewer_counts(clean: DataFrame) -> DataFrame:
    """``app_id, author_steamid, reviews``: one row per game and author.

    The same information as a per-game reviewer list, in rows whose number is bounded by the
    distinct (game, author) pairs rather than by the size of the largest game.
    """
    return clean.groupBy("app_id", "author_steamid").agg(F.count(F.lit(1)).alias("reviews"))


def game_metadata(clean: DataFrame, with_reviewers: bool = False) -> DataFrame:
    """Per game: ``total_reviews`` and, optionally, ``reviewers`` (one entry per review, sorted).

    The reviewer list is built from (game, author, count) partial aggregates, so the shuffle
    carries one row per distinct pair rather than one per review.  The list itself holds one
    entry per review, so it grows with the most reviewed game; keep it off unless needed.
    """
    if not with_reviewers:
        return clean.groupBy("app_id").agg(F.count(F.lit(1)).alias("total_reviews"))
    pairs = reviewer_counts(clean)
    per_game = pairs.groupBy("app_id").agg(
        F.sum("reviews").alias("total_reviews"),
        F.sort_array(F.collect_list(F.struct("author_steamid", "reviews"))).alias("_authors"),
    )
    reviewers = F.flatten(
        F.transform("_authors", lambda a: F.array_repeat(a["author_steamid"], a["reviews"].cast("int")))
    )
    return per_game.select("app_id", "total_reviews", reviewers.alias("reviewers"))


def games_table(summary: DataFrame, metadata: DataFrame) -> DataFrame:
    """Games present in both the sentiment summary and the clean-review counts.

    Both inputs are aggregates keyed by ``app_id``, so the join reuses their hash partitioning
    (or becomes a broadcast when adaptive execution measures a small side).
    """
    return summary.join(metadata.select("app_id", "total_reviews"), "app_id", "inner").select(*GAMES_COLUMNS)


def game_summary(summary: DataFrame, metadata: DataFrame) -> DataFrame:
    """The games table sorted by mean sentiment, then review count (both descending), then id."""
    return games_table(summary, metadata).orderBy(*games_csv_order())


def games_csv_order() -> list:
    """The order of the dashboard download: best sentiment, then most reviews, then id."""
    return [F.desc_nulls_last("avg_sentiment"), F.desc_nulls_last("review_count"), F.asc("app_id")]


def recs_to_arrays(user_recs: DataFrame) -> DataFrame:
    """Per user: parallel arrays of recommended item indexes and scores, in stored order."""
    return user_recs.select(
        F.col("user").alias("author_index"),
        F.col("recommendations.item").alias("recommended_apps"),
        F.col("recommendations.rating").alias("recommendation_scores"),
    )


def enrich_top_rec(user_recs: DataFrame, items: DataFrame, summary: DataFrame, metadata: DataFrame) -> DataFrame:
    """Each user's first recommendation decoded to a game id, with its sentiment and review total.

    Every user stays; an empty list, an unknown index or a game missing from either summary
    gives nulls.  The index is decoded before any lookup by game id.
    """
    first = user_recs.select(
        F.col("user").alias("author_index"),
        F.get(F.col("recommendations"), 0).getField("item").alias("top_app_index"),
    )
    decoded = first.join(
        items.select(F.col("app_index").alias("top_app_index"), "app_id"), "top_app_index", "left"
    )
    return (
        decoded.join(summary.select("app_id", "avg_sentiment", "positive_ratio", "review_count"), "app_id", "left")
        .join(metadata.select("app_id", "total_reviews"), "app_id", "left")
        .select(
            "author_index",
            "top_app_index",
            "app_id",
            "avg_sentiment",
            "positive_ratio",
            "review_count",
            "total_reviews",
        )
    )


def flat_recommendations(user_recs: DataFrame, items: DataFrame, label_summary: DataFrame) -> DataFrame:
    """One row per user and recommended game, with titles and label sentiment.

    Elements whose item is not in the mapping drop; a game without a label summary row (same
    id and title) keeps null sentiment columns.
    """
    elements = user_recs.select(
        F.col("user").alias("author_index"), F.posexplode("recommendations").alias("pos", "rec")
    )
    flat = elements.select(
        "author_index",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.item").alias("app_index"),
        F.col("rec.rating").cast("double").alias("predicted_rating"),
    )
    decoded = flat.join(items.select("app_index", "app_id", "app_name"), "app_index", "inner")
    labels = label_summary.select("app_id", "app_name", "avg_sentiment_score", "percent_positive", "percent_negative")
    return decoded.join(labels, ["app_id", "app_name"], "left").select(
        "author_index",
        "rank",
        "app_id",
        "app_name",
        "predicted_rating",
        "avg_sentiment_score",
        "percent_positive",
        "percent_negative",
    )


def export_metrics(games: DataFrame, user_recs: DataFrame) -> DataFrame:
    """One row: published game and list counts, and whether each is non-empty."""
    counts = games.agg(F.count(F.lit(1)).alias("games_rows")).withColumn(
        "users_with_recs", user_recs.agg(F.count(F.lit(1))).scalar()
    )
    return counts.select(
        "games_rows",
        "users_with_recs",
        (F.col("games_rows") > 0).alias("games_ok"),
        (F.col("users_with_recs") > 0).alias("recs_ok"),
    )
