"""Queries behind the recommendation service and the dashboard.

They read the published games table (one row per game) and the recommendation tables.  Every
ranking ends in a unique key, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.ordering import with_global_position
from reviewlens.workspace import Workspace

SORTABLE = ("avg_sentiment", "positive_ratio", "review_count", "total_reviews")


def user_recommendations(
    requests: DataFrame,
    users: DataFrame,
    user_recs: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Stored lists of the requested authors, decoded to game ids in stored order.

    Authors unknown to the model or without a list give no row.  Unknown item indexes decode
    to null; empty lists stay empty.  List elements are joined with the catalogue and regrouped by
    author; a list holds a few items, so no group is large.
    """
    wanted = requests.select("author_steamid").distinct().join(users, "author_steamid", "inner")
    lists = wanted.join(user_recs.withColumnRenamed("user", "author_index"), "author_index", "inner")
    elements = lists.select(
        "author_steamid", "author_index", F.posexplode_outer("recommendations").alias("pos", "rec")
    )
    decoded = elements.join(
        items.select(F.col("app_index").alias("_item"), "app_id"), F.col("rec.item") == F.col("_item"), "left"
    )
    entry = F.when(F.col("pos").isNotNull(), F.struct("pos", "app_id", F.col("rec.rating").alias("rating")))
    grouped = decoded.groupBy("author_steamid", "author_index").agg(F.sort_array(F.collect_list(entry)).alias("_l"))
    return grouped.select(
        "author_steamid",
        "author_index",
        F.col("_l.app_id").alias("recommended_games"),
        F.col("_l.rating").alias("recommendation_scores"),
    )


def user_recommendations_ranked(flat_recs: DataFrame) -> DataFrame:
    """Each user's rows numbered by predicted rating, best first, ties by stored position."""
    w = Window.partitionBy("author_index").orderBy(F.desc_nulls_last("predicted_rating"), F.asc("rank"))
    return flat_recs.withColumn("position", F.row_number().over(w)).select(
        "author_index",
        "position",
        "app_id",
        "app_name",
        "predicted_rating",
        "avg_sentiment_score",
        "percent_positive",
        "percent_negative",
    )


def sentiment_leaderboard(
    games: DataFrame, limit: int = 20, min_reviews: int = 10, sort_by: str = "avg_sentiment"
) -> DataFrame:
    """The best ``limit`` games with at least ``min_reviews`` scored reviews, and how many qualify."""
    if sort_by not in ("avg_sentiment", "positive_ratio", "review_count"):
        raise ValueError(f"sort_by must be avg_sentiment, positive_ratio or review_count, not {sort_by!r}")
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    if min_reviews < 0:
        raise ValueError("min_reviews must be at least 0")
    eligible = games.where(F.col("review_count") >= min_reviews)
    order = [F.desc_nulls_last(sort_by), F.asc("app_id")]
    top = eligible.orderBy(*order).limit(limit)
    total = eligible.agg(F.count(F.lit(1))).scalar()
    # The window numbers at most ``limit`` rows.
    return top.select(
        "app_id",
        "avg_sentiment",
        "positive_ratio",
        "review_count",
        "total_reviews",
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        total.alias("total_count"),
    )


def recommended_games_leaderboard(flat_recs: DataFrame, limit: int = 20) -> DataFrame:
    """Recommended titles ranked by mean positive percentage across recommendation rows."""
    per_game = (
        flat_recs.where(F.col("app_name").isNotNull())
        .groupBy("app_name")
        .agg(
            F.avg("percent_positive").alias("mean_percent_positive"),
            F.avg("avg_sentiment_score").alias("mean_avg_sentiment_score"),
            F.avg("predicted_rating").alias("mean_predicted_rating"),
        )
    )
    return per_game.orderBy(F.desc_nulls_last("mean_percent_positive"), F.asc("app_name")).limit(limit)


def game_details(games: DataFrame, requests: DataFrame) -> DataFrame:
    """The games-table rows of the requested ids; unknown ids give no row."""
    return games.join(requests.select("app_id").distinct(), "app_id", "left_semi").select(*games.columns)


def overall_stats(games: DataFrame) -> DataFrame:
    """Game count, unweighted mean sentiment and positive ratio, and total scored reviews."""
    return stats_summary(games).select("total_games", "average_sentiment", "average_positive_ratio", "total_reviews")


def sentiment_tiers(games: DataFrame, low: float = 0.4, high: float = 0.7) -> DataFrame:
    """Games above ``high``, from ``low`` to ``high`` inclusive, and below ``low``; nulls in none."""
    return stats_summary(games, low, high).select("high_sentiment", "medium_sentiment", "low_sentiment")


def stats_summary(games: DataFrame, low: float = 0.4, high: float = 0.7) -> DataFrame:
    """Game count, unweighted means, total reviews and sentiment tiers, in one pass."""
    s = F.col("avg_sentiment")
    return games.agg(
        F.count(F.lit(1)).alias("total_games"),
        F.avg("avg_sentiment").alias("average_sentiment"),
        F.avg("positive_ratio").alias("average_positive_ratio"),
        F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("total_reviews"),
        F.count_if(s > high).alias("high_sentiment"),
        F.count_if(s.between(low, high)).alias("medium_sentiment"),
        F.count_if(s < low).alias("low_sentiment"),
    )


def review_count_bounds(games: DataFrame) -> DataFrame:
    """Smallest and largest ``review_count``: the range of the dashboard's review filter."""
    return games.agg(F.min("review_count").alias("min_reviews"), F.max("review_count").alias("max_reviews"))


def filter_games(games: DataFrame, min_sentiment: float = 0.0, min_reviews=0) -> DataFrame:
    """Games with ``avg_sentiment >= min_sentiment`` and ``review_count >= min_reviews``."""
    return games.where((F.col("avg_sentiment") >= min_sentiment) & (F.col("review_count") >= min_reviews))


def kpi_deltas(games: DataFrame, min_sentiment: float = 0.0, min_reviews: int | None = None) -> DataFrame:
    """Headline figures of the filtered games and their differences from all games.

    One pass of conditional aggregates; the differences are null when the filter kept every
    game.  Without ``min_reviews`` the bound is the smallest review count.
    """
    bound = games.agg(F.min("review_count")).scalar() if min_reviews is None else F.lit(min_reviews)
    keep = F.coalesce((F.col("avg_sentiment") >= min_sentiment) & (F.col("review_count") >= bound), F.lit(False))
    agg = games.agg(
        F.count_if(keep).alias("total_games"),
        F.avg(F.when(keep, F.col("avg_sentiment"))).alias("average_sentiment"),
        F.coalesce(F.sum(F.when(keep, F.col("review_count"))), F.lit(0)).cast("bigint").alias("total_reviews"),
        F.avg(F.when(keep, F.col("positive_ratio"))).alias("average_positive_ratio"),
        F.count(F.lit(1)).alias("_all_games"),
        F.avg("avg_sentiment").alias("_all_sentiment"),
        F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("_all_reviews"),
        F.avg("positive_ratio").alias("_all_ratio"),
    )
    changed = F.col("total_games") != F.col("_all_games")

    def delta(a, b):
        return F.when(changed, F.col(a) - F.col(b))

    return agg.select(
        "total_games",
        delta("total_games", "_all_games").alias("total_games_delta"),
        "average_sentiment",
        delta("average_sentiment", "_all_sentiment").alias("average_sentiment_delta"),
        "total_reviews",
        delta("total_reviews", "_all_reviews").alias("total_reviews_delta"),
        "average_positive_ratio",
        delta("average_positive_ratio", "_all_ratio").alias("average_positive_ratio_delta"),
    )


def sentiment_histogram(games: DataFrame, bins: int = 20) -> DataFrame:
    """Games per equal-width bin of ``avg_sentiment`` on [0, 1]; empty bins have 0 games."""
    s = F.col("avg_sentiment")
    b = F.least(F.greatest(F.floor(s * bins).cast("int") + 1, F.lit(1)), F.lit(bins))
    counts = games.where(s.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("games"))
    axis = games.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return axis.join(counts, "bin", "left").select(
        "bin",
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_low"),
        (F.col("bin") / F.lit(float(bins))).alias("bin_high"),
        F.coalesce(F.col("games"), F.lit(0)).cast("bigint").alias("games"),
    )


def sentiment_vs_volume(games: DataFrame, min_sentiment: float = 0.0, min_reviews: int = 0) -> DataFrame:
    """Scatter data of the filtered games: volume against sentiment."""
    return filter_games(games, min_sentiment, min_reviews).select(
        "app_id", "review_count", "avg_sentiment", "positive_ratio"
    )


def top_games(games: DataFrame, metrics: tuple[str, ...] = ("avg_sentiment", "review_count"), n: int = 10) -> DataFrame:
    """The ``n`` largest games for each metric: ``metric, rank, app_id, value``."""
    parts = []
    for m in metrics:
        order = [F.desc_nulls_last(m), F.asc("app_id")]
        top = games.orderBy(*order).limit(n)
        parts.append(
            top.select(
                F.lit(m).alias("metric"),
                F.row_number().over(Window.orderBy(*order)).alias("rank"),
                "app_id",
                F.col(m).cast("double").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sorted_games(
    games: DataFrame,
    sort_by: str = "avg_sentiment",
    ascending: bool = False,
    digits: int = 3,
    workspace: Workspace | None = None,
) -> DataFrame:
    """The whole games table numbered in one measure's order, then rounded for display.

    Positions come from the unrounded values (nulls last either way, ties by id); rounding is
    half to even.  Numbering uses the range-partitioned global order, not a one-task window.
    """
    if sort_by not in SORTABLE:
        raise ValueError(f"sort_by must be one of {SORTABLE}")
    key = F.asc_nulls_last(sort_by) if ascending else F.desc_nulls_last(sort_by)
    numbered = with_global_position(games, [key, F.asc("app_id")], "position", workspace=workspace, name="sorted_games")
    return numbered.select(
        F.col("position").cast("int").alias("position"),
        "app_id",
        F.bround("avg_sentiment", digits).alias("avg_sentiment"),
        F.bround("positive_ratio", digits).alias("positive_ratio"),
        "review_count",
        "total_reviews",
    )
