"""The stored tables of a data folder and the shared derived inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.cleaning import clean_reviews, flatten_column_names, interactions
from reviewlens.operators.exports import game_metadata, games_table
from reviewlens.operators.sentiment import summarize_labels, summarize_scores
from reviewlens.sources.tables import read_table


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review export with its columns as stored; dots in their names become underscores."""
    return flatten_column_names(read_table(spark, data_dir, "raw_reviews"))


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment-model output: one row per scored review version."""
    return read_table(spark, data_dir, "review_sentiment")


def model_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item index of the stored model: ``app_index, app_id, app_name``."""
    return read_table(spark, data_dir, "model_games")


def model_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author index of the stored model: ``author_index, author_steamid``."""
    return read_table(spark, data_dir, "model_users")


def stored_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-10 lists of the stored model: ``user, recommendations``."""
    return read_table(spark, data_dir, "stored_recs")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """English reviews with an id, a game and an author (standard profile), repeats kept."""
    return clean_reviews(raw_reviews(spark, data_dir), "standard")


def interaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction rows of the power-user recommender, from the clean rows."""
    return interactions(clean_rows(spark, data_dir))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-game sentiment summary of the model scores."""
    return summarize_scores(review_sentiment(spark, data_dir))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (game, title) label summary of the model output."""
    return summarize_labels(review_sentiment(spark, data_dir))


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews per game (``app_id, total_reviews``)."""
    return game_metadata(clean_rows(spark, data_dir))


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published games table: games in both the sentiment summary and the clean counts."""
    return games_table(score_summary(spark, data_dir), clean_counts(spark, data_dir))
