"""Trend, engagement and recommendation-quality tables over the clean reviews and stored lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import parse_bool, parse_double, parse_epoch

GRAINS = ("year", "quarter", "month", "week", "day", "hour")


def utc_period_start(epoch_seconds, grain: str):
    """The first instant of the UTC calendar period containing ``epoch_seconds``.

    Computed from whole days since the epoch, so the result never depends on the session's
    time zone.
    """
    if grain == "hour":
        return F.timestamp_seconds(F.floor(epoch_seconds / 3600) * 3600)
    day = F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))
    start = day if grain == "day" else F.trunc(day, grain)
    return F.timestamp_seconds(F.unix_date(start).cast("long") * 86400)


def review_trends(clean: DataFrame, grain: str = "month") -> DataFrame:
    """Reviews and recommendation share per game and UTC calendar period of creation.

    Late rows fall into the period they were created in.  The share counts readable votes
    only ('True'/'False' in any case) and is null when a period has none.  Times outside the years 1
    to 9999 and unreadable ones share a null period.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    vote = parse_bool("recommended")
    period = utc_period_start(F.unix_seconds(parse_epoch("timestamp_created")), grain)
    return clean.groupBy("app_id", period.alias(grain)).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.try_divide(F.count_if(vote), F.count(vote)).alias("recommended_share"),
    )


def game_engagement(clean: DataFrame) -> DataFrame:
    """Per game: reviews, distinct reviewers and mean total playtime.

    Spark plans the distinct count as a (game, author) aggregation first, so a game with a
    large share of the reviews is reduced map-side before any shuffle.
    """
    return clean.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("author_steamid").alias("distinct_reviewers"),
        F.avg(parse_double("author_playtime_forever")).alias("mean_playtime_forever"),
    )


def recommendation_strength(user_recs: DataFrame, items: DataFrame) -> DataFrame:
    """Per recommended item: how often it is recommended and its mean and highest score."""
    elements = user_recs.select(F.inline("recommendations"))
    per_item = elements.groupBy("item").agg(
        F.count(F.lit(1)).alias("times_recommended"),
        F.avg(F.col("rating").cast("double")).alias("mean_score"),
        F.max(F.col("rating").cast("double")).alias("max_score"),
    )
    return per_item.join(
        items.select(F.col("app_index").alias("item"), "app_id"), "item", "left"
    ).select("item", "app_id", "times_recommended", "mean_score", "max_score")


def recommendation_coverage(
    clean: DataFrame, users: DataFrame, user_recs: DataFrame, items: DataFrame, target: float = 0.9
) -> DataFrame:
    """Share of active authors with a non-empty list, cold authors and catalogue diversity."""
    active = clean.select("author_steamid").where(F.col("author_steamid").isNotNull()).distinct()
    with_list = user_recs.where(F.size("recommendations") > 0).select(F.col("user").alias("author_index"))
    covered_ids = users.join(with_list, "author_index", "left_semi").select("author_steamid")
    marked = active.join(covered_ids.withColumn("_covered", F.lit(True)), "author_steamid", "left")
    recommended = user_recs.select(F.explode("recommendations.item").alias("app_index")).distinct()
    known = recommended.join(items.select("app_index"), "app_index", "left_semi")
    agg = marked.agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.coalesce(F.col("_covered"), F.lit(False))).alias("covered_users"),
    )
    return agg.select(
        "active_users",
        "covered_users",
        (F.col("active_users") - F.col("covered_users")).alias("cold_users"),
        F.try_divide(F.col("covered_users").cast("double"), F.col("active_users")).alias("coverage"),
        F.coalesce(
            F.try_divide(F.col("covered_users").cast("double"), F.col("active_users")) >= target, F.lit(False)
        ).alias("meets_target"),
        known.agg(F.count(F.lit(1))).scalar().alias("items_recommended"),
        items.agg(F.count(F.lit(1))).scalar().alias("catalogue_items"),
    ).withColumn("diversity", F.try_divide(F.col("items_recommended").cast("double"), F.col("catalogue_items")))
