"""Stage one of the batch job and the other cleaning profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import cleaning
from reviewlens.plans import inputs
from reviewlens.workspace import Workspace
from reviewlens.plans import sqlparts as q


def clean_reviews_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reviews to the English review table with ``review_clean``; stored as Parquet."""
    ws = Workspace.create(spark, "clean_reviews_standard")
    return ws.write(inputs.clean_rows(spark, data_dir), "clean")


def clean_reviews_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core profile: required columns validated, five typed columns; stored as Parquet."""
    ws = Workspace.create(spark, "clean_reviews_core")
    return ws.write(cleaning.clean_reviews(inputs.raw_reviews(spark, data_dir), "core"), "clean_core")


def clean_reviews_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed profile: eighteen cast and renamed columns; stored as Parquet."""
    ws = Workspace.create(spark, "clean_reviews_typed")
    return ws.write(cleaning.clean_reviews(inputs.raw_reviews(spark, data_dir), "typed"), "clean_typed")


def standardize_review_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw column with its documented type; stored as Parquet."""
    ws = Workspace.create(spark, "standardize_review_types")
    return ws.write(cleaning.standardize_types(inputs.raw_reviews(spark, data_dir)), "typed_reviews")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded, after the key filter and after the language filter, per profile."""
    return cleaning.cleaning_funnel(inputs.raw_reviews(spark, data_dir))


# Reference SQL (DuckDB, over the stored tables as views) stating what each query returns.

CLEAN_STANDARD_SQL = f"WITH {q.CLEAN} SELECT *, {q.normalized('review')} AS review_clean FROM clean"

CLEAN_CORE_SQL = f"""
SELECT {q.int32('app_id')} AS app_id, review AS review_text, {q.stripped('review')} AS review_clean,
       {q.boolean('recommended')} AS recommended, language
FROM raw_reviews
WHERE review IS NOT NULL AND app_id IS NOT NULL AND language IS NOT NULL AND language = 'english'
"""

CLEAN_TYPED_SQL = f"""
WITH {q.CLEAN}
SELECT {q.int32('app_id')} AS app_id, author_steamid AS user_id, review AS review_text,
       {q.stripped('review')} AS review_clean, {q.boolean('recommended')} AS recommended,
       {q.int32('votes_helpful')} AS votes_helpful, {q.int32('votes_funny')} AS votes_funny,
       {q.dbl('weighted_vote_score')} AS weighted_vote_score, {q.int32('comment_count')} AS comment_count,
       {q.boolean('steam_purchase')} AS steam_purchase, {q.boolean('received_for_free')} AS received_for_free,
       {q.boolean('written_during_early_access')} AS written_during_early_access,
       {q.int32('author_num_games_owned')} AS user_games_owned, {q.int32('author_num_reviews')} AS user_reviews_count,
       {q.int32('author_playtime_forever')} AS playtime_forever,
       {q.int32('author_playtime_last_two_weeks')} AS playtime_recent,
       {q.int32('author_playtime_at_review')} AS playtime_at_review,
       {q.int64('author_last_played')} AS last_played_timestamp
FROM clean
"""

STANDARDIZED_TYPES_SQL = f"""
SELECT {q.int32('app_id')} AS app_id, app_name, {q.int64('review_id')} AS review_id, language, review,
       {q.epoch('timestamp_created')} AS timestamp_created, {q.epoch('timestamp_updated')} AS timestamp_updated,
       {q.boolean('recommended')} AS recommended, {q.int64('votes_helpful')} AS votes_helpful,
       {q.int64('votes_funny')} AS votes_funny, {q.dbl('weighted_vote_score')} AS weighted_vote_score,
       {q.int32('comment_count')} AS comment_count, {q.boolean('steam_purchase')} AS steam_purchase,
       {q.boolean('received_for_free')} AS received_for_free,
       {q.boolean('written_during_early_access')} AS written_during_early_access, author_steamid,
       {q.int32('author_num_games_owned')} AS author_num_games_owned,
       {q.int32('author_num_reviews')} AS author_num_reviews,
       {q.dbl('author_playtime_forever')} AS author_playtime_forever,
       {q.dbl('author_playtime_last_two_weeks')} AS author_playtime_last_two_weeks,
       {q.dbl('author_playtime_at_review')} AS author_playtime_at_review,
       {q.epoch('author_last_played')} AS author_last_played
FROM raw_reviews
"""

CLEANING_FUNNEL_SQL = """
WITH c AS (
  SELECT count(*) AS loaded,
         count(*) FILTER (WHERE review IS NOT NULL AND app_id IS NOT NULL AND author_steamid IS NOT NULL) AS sk,
         count(*) FILTER (WHERE review IS NOT NULL AND app_id IS NOT NULL AND author_steamid IS NOT NULL
                          AND language = 'english') AS sl,
         count(*) FILTER (WHERE review IS NOT NULL AND app_id IS NOT NULL AND language IS NOT NULL) AS ck,
         count(*) FILTER (WHERE review IS NOT NULL AND app_id IS NOT NULL AND language IS NOT NULL
                          AND language = 'english') AS cl
  FROM raw_reviews)
SELECT 'standard' AS profile, loaded AS rows_loaded, sk AS rows_after_null_filter, sl AS rows_after_language_filter FROM c
UNION ALL SELECT 'core', loaded, ck, cl FROM c
UNION ALL SELECT 'typed', loaded, sk, sl FROM c
"""
