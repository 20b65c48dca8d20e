"""Trend, engagement and recommendation-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import history, insights
from reviewlens.plans import inputs
from reviewlens.plans import sqlparts as q


def review_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and recommendation share per game and calendar month of creation."""
    return insights.review_trends(inputs.clean_rows(spark, data_dir), "month")


def game_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and recommendation share per game as they stood at each month's end, edits included."""
    return history.game_rating_history(inputs.raw_reviews(spark, data_dir))


def game_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, distinct reviewers and mean playtime per game."""
    return insights.game_engagement(inputs.clean_rows(spark, data_dir))


def recommendation_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each item is recommended, with its mean and highest score."""
    return insights.recommendation_strength(inputs.stored_recs(spark, data_dir), inputs.model_games(spark, data_dir))


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of active authors with a list, cold authors and catalogue diversity."""
    return insights.recommendation_coverage(
        inputs.clean_rows(spark, data_dir),
        inputs.model_users(spark, data_dir),
        inputs.stored_recs(spark, data_dir),
        inputs.model_games(spark, data_dir),
    )


# Reference SQL (DuckDB, over the stored tables as views) stating what each query returns.
REVIEW_TRENDS_SQL = f"""
WITH {q.CLEAN}
SELECT app_id, date_trunc('month', {q.epoch('timestamp_created')}) AS month, count(*) AS reviews,
       CASE WHEN count({q.boolean('recommended')}) > 0
            THEN count(*) FILTER (WHERE {q.boolean('recommended')}) / count({q.boolean('recommended')}) END
         AS recommended_share
FROM clean GROUP BY 1, 2
"""

GAME_RATING_HISTORY_SQL = f"""
WITH timed AS (
  SELECT *, TRY_CAST(timestamp_created AS BIGINT) AS created, TRY_CAST(timestamp_updated AS BIGINT) AS updated
  FROM raw_reviews WHERE regexp_full_match(trim(timestamp_created), '[+-]?[0-9]+') AND regexp_full_match(trim(timestamp_updated), '[+-]?[0-9]+')),
versions AS (
  SELECT *, coalesce(recommended, '') AS vote FROM timed WHERE created BETWEEN 0 AND 4102444799 AND updated BETWEEN 0 AND 4102444799
  QUALIFY row_number() OVER (PARTITION BY review_id, updated ORDER BY timestamp_updated DESC) = 1),
spans AS (
  SELECT v.*, (SELECT min(n.updated) FROM versions n WHERE n.review_id = v.review_id AND n.updated > v.updated) AS ends,
         CASE WHEN EXISTS (SELECT 1 FROM versions p WHERE p.review_id = v.review_id AND p.updated < v.updated)
              THEN updated ELSE least(created, updated) END AS begins FROM versions v),
counting AS (
  SELECT app_id, lower(vote) = 'true' AS liked, make_timestamp(begins * 1000000) AS begins, make_timestamp(ends * 1000000) AS ends FROM spans
  WHERE review IS NOT NULL AND app_id IS NOT NULL AND author_steamid IS NOT NULL AND language = 'english' AND lower(vote) IN ('true', 'false')),
months AS (SELECT app_id, date_trunc('month', begins) AS month FROM counting
           UNION SELECT app_id, date_trunc('month', ends) FROM counting WHERE ends IS NOT NULL)
SELECT m.app_id, CAST(m.month AS TIMESTAMP) AS month, count(c.app_id) AS reviews,
       CASE WHEN count(c.app_id) > 0 THEN count_if(c.liked) / count(c.app_id) END AS recommended_share
FROM months m LEFT JOIN counting c ON c.app_id = m.app_id AND c.begins < m.month + INTERVAL 1 MONTH
     AND (c.ends IS NULL OR c.ends >= m.month + INTERVAL 1 MONTH) GROUP BY 1, 2
"""

GAME_ENGAGEMENT_SQL = f"""
WITH {q.CLEAN}
SELECT app_id, count(*) AS reviews, count(DISTINCT author_steamid) AS distinct_reviewers,
       avg({q.dbl('author_playtime_forever')}) AS mean_playtime_forever
FROM clean GROUP BY app_id
"""

RECOMMENDATION_STRENGTH_SQL = """
WITH el AS (SELECT unnest(recommendations) AS rec FROM stored_recs),
per AS (SELECT rec.item AS item, count(*) AS times_recommended, avg(CAST(rec.rating AS DOUBLE)) AS mean_score,
               max(CAST(rec.rating AS DOUBLE)) AS max_score FROM el GROUP BY rec.item)
SELECT per.item, g.app_id, times_recommended, mean_score, max_score
FROM per LEFT JOIN model_games g ON g.app_index = per.item
"""

RECOMMENDATION_COVERAGE_SQL = f"""
WITH {q.CLEAN}, active AS (SELECT DISTINCT author_steamid FROM clean),
covered AS (SELECT DISTINCT a.author_steamid FROM active a JOIN model_users u USING (author_steamid)
            JOIN stored_recs r ON r.user = u.author_index WHERE len(r.recommendations) > 0),
items AS (SELECT DISTINCT rec.item AS item FROM (SELECT unnest(recommendations) AS rec FROM stored_recs)),
c AS (SELECT (SELECT count(*) FROM active) AS active_users, (SELECT count(*) FROM covered) AS covered_users,
             (SELECT count(*) FROM items WHERE item IN (SELECT app_index FROM model_games)) AS items_recommended,
             (SELECT count(*) FROM model_games) AS catalogue_items)
SELECT active_users, covered_users, active_users - covered_users AS cold_users,
       CASE WHEN active_users > 0 THEN covered_users / active_users END AS coverage,
       coalesce(CASE WHEN active_users > 0 THEN covered_users / active_users END >= 0.9, false) AS meets_target,
       items_recommended, catalogue_items,
       CASE WHEN catalogue_items > 0 THEN items_recommended / catalogue_items END AS diversity
FROM c
"""
