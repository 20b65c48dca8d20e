"""Queries of the recommendation service and the dashboard over the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import serving
from reviewlens.plans import export_jobs, inputs
from reviewlens.workspace import Workspace
from reviewlens.plans import sqlparts as q

# The dashboard's headline filter: games with mean sentiment of at least 0.6 and 20 reviews.
DASHBOARD_MIN_SENTIMENT = 0.6
DASHBOARD_MIN_REVIEWS = 20


def user_recommendations_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lists of every author known to the model, decoded to game ids."""
    users = inputs.model_users(spark, data_dir)
    return serving.user_recommendations(
        users.select("author_steamid"), users, inputs.stored_recs(spark, data_dir), inputs.model_games(spark, data_dir)
    )


def user_recommendations_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's flat recommendations by predicted rating, best first."""
    return serving.user_recommendations_ranked(export_jobs.flat_recommendations_table(spark, data_dir))


def sentiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 games by mean sentiment among games with at least 10 scored reviews."""
    return serving.sentiment_leaderboard(inputs.games(spark, data_dir), 20, 10, "avg_sentiment")


def recommended_games_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 recommended titles by mean positive percentage."""
    return serving.recommended_games_leaderboard(export_jobs.flat_recommendations_table(spark, data_dir), 20)


def game_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games-table rows of every game id in the model catalogue."""
    return serving.game_details(inputs.games(spark, data_dir), inputs.model_games(spark, data_dir))


def stats_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game count, unweighted means, total reviews and sentiment tiers."""
    return serving.stats_summary(inputs.games(spark, data_dir))


def review_count_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest review count of the games table."""
    return serving.review_count_bounds(inputs.games(spark, data_dir))


def kpi_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the dashboard's filtered games and their differences from all games."""
    return serving.kpi_deltas(inputs.games(spark, data_dir), DASHBOARD_MIN_SENTIMENT, DASHBOARD_MIN_REVIEWS)


def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games per twentieth of mean sentiment."""
    return serving.sentiment_histogram(inputs.games(spark, data_dir), 20)


def sentiment_vs_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter data of the dashboard's filtered games."""
    return serving.sentiment_vs_volume(inputs.games(spark, data_dir), DASHBOARD_MIN_SENTIMENT, DASHBOARD_MIN_REVIEWS)


def top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best games by mean sentiment and the ten with the most reviews."""
    return serving.top_games(inputs.games(spark, data_dir))


def sorted_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The games table by mean sentiment, best first, rounded for display."""
    ws = Workspace.create(spark, "sorted_games")
    return serving.sorted_games(inputs.games(spark, data_dir), "avg_sentiment", False, 3, ws)


# Reference SQL (DuckDB, over the stored tables as views) stating what each query returns.
USER_LOOKUP_SQL = """
WITH req AS (SELECT DISTINCT author_steamid FROM model_users),
base AS (SELECT u.author_steamid, u.author_index, r.recommendations
         FROM req JOIN model_users u USING (author_steamid) JOIN stored_recs r ON r.user = u.author_index),
el AS (SELECT b.author_steamid, e.pos, e.rec FROM base b,
       LATERAL (SELECT unnest(generate_series(1, len(b.recommendations))) AS pos, unnest(b.recommendations) AS rec) e),
dec AS (SELECT el.author_steamid, list(g.app_id ORDER BY el.pos) AS games, list(el.rec.rating ORDER BY el.pos) AS scores
        FROM el LEFT JOIN model_games g ON g.app_index = el.rec.item GROUP BY el.author_steamid)
SELECT b.author_steamid, b.author_index, coalesce(d.games, []::VARCHAR[]) AS recommended_games,
       coalesce(d.scores, []::FLOAT[]) AS recommendation_scores
FROM base b LEFT JOIN dec d USING (author_steamid)
"""

USER_RANKED_SQL = f"""
WITH {q.FLAT}
SELECT author_index,
       CAST(row_number() OVER (PARTITION BY author_index ORDER BY predicted_rating DESC NULLS LAST, rank) AS INTEGER)
         AS position,
       app_id, app_name, predicted_rating, avg_sentiment_score, percent_positive, percent_negative
FROM flat
"""

SENTIMENT_LEADERBOARD_SQL = f"""
WITH {q.GAMES}, el AS (SELECT * FROM games WHERE review_count >= 10)
SELECT * FROM (
  SELECT app_id, avg_sentiment, positive_ratio, review_count, total_reviews,
         CAST(row_number() OVER (ORDER BY avg_sentiment DESC NULLS LAST, app_id) AS INTEGER) AS rank,
         (SELECT count(*) FROM el) AS total_count
  FROM el) WHERE rank <= 20
"""

RECOMMENDED_LEADERBOARD_SQL = f"""
WITH {q.FLAT}
SELECT app_name, avg(percent_positive) AS mean_percent_positive, avg(avg_sentiment_score) AS mean_avg_sentiment_score,
       avg(predicted_rating) AS mean_predicted_rating
FROM flat WHERE app_name IS NOT NULL GROUP BY app_name
ORDER BY mean_percent_positive DESC NULLS LAST, app_name LIMIT 20
"""

GAME_DETAILS_SQL = f"WITH {q.GAMES} SELECT * FROM games WHERE app_id IN (SELECT app_id FROM model_games)"

STATS_SUMMARY_SQL = f"""
WITH {q.GAMES}
SELECT count(*) AS total_games, avg(avg_sentiment) AS average_sentiment, avg(positive_ratio) AS average_positive_ratio,
       CAST(coalesce(sum(review_count), 0) AS BIGINT) AS total_reviews,
       count(*) FILTER (WHERE avg_sentiment > 0.7) AS high_sentiment,
       count(*) FILTER (WHERE avg_sentiment BETWEEN 0.4 AND 0.7) AS medium_sentiment,
       count(*) FILTER (WHERE avg_sentiment < 0.4) AS low_sentiment
FROM games
"""

REVIEW_COUNT_BOUNDS_SQL = f"WITH {q.GAMES} SELECT min(review_count) AS min_reviews, max(review_count) AS max_reviews FROM games"

KPI_DELTAS_SQL = f"""
WITH {q.GAMES}, f AS (SELECT * FROM games WHERE avg_sentiment >= 0.6 AND review_count >= 20),
a AS (SELECT count(*) AS n, avg(avg_sentiment) AS s, coalesce(sum(review_count), 0) AS r, avg(positive_ratio) AS p FROM games),
b AS (SELECT count(*) AS n, avg(avg_sentiment) AS s, coalesce(sum(review_count), 0) AS r, avg(positive_ratio) AS p FROM f)
SELECT b.n AS total_games, CASE WHEN b.n <> a.n THEN b.n - a.n END AS total_games_delta,
       b.s AS average_sentiment, CASE WHEN b.n <> a.n THEN b.s - a.s END AS average_sentiment_delta,
       CAST(b.r AS BIGINT) AS total_reviews, CAST(CASE WHEN b.n <> a.n THEN b.r - a.r END AS BIGINT) AS total_reviews_delta,
       b.p AS average_positive_ratio, CASE WHEN b.n <> a.n THEN b.p - a.p END AS average_positive_ratio_delta
FROM a, b
"""

SENTIMENT_HISTOGRAM_SQL = f"""
WITH {q.GAMES},
b AS (SELECT least(greatest(CAST(floor(avg_sentiment * 20) AS INTEGER) + 1, 1), 20) AS bin
      FROM games WHERE avg_sentiment IS NOT NULL),
axis AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT axis.bin, (axis.bin - 1) / 20.0 AS bin_low, axis.bin / 20.0 AS bin_high, count(b.bin) AS games
FROM axis LEFT JOIN b ON b.bin = axis.bin GROUP BY axis.bin
"""

SENTIMENT_VS_VOLUME_SQL = f"""
WITH {q.GAMES}
SELECT app_id, review_count, avg_sentiment, positive_ratio FROM games WHERE avg_sentiment >= 0.6 AND review_count >= 20
"""

TOP_GAMES_SQL = f"""
WITH {q.GAMES}
SELECT * FROM (SELECT 'avg_sentiment' AS metric,
  CAST(row_number() OVER (ORDER BY avg_sentiment DESC NULLS LAST, app_id) AS INTEGER) AS rank, app_id,
  CAST(avg_sentiment AS DOUBLE) AS value FROM games) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'review_count' AS metric,
  CAST(row_number() OVER (ORDER BY review_count DESC NULLS LAST, app_id) AS INTEGER) AS rank, app_id,
  CAST(review_count AS DOUBLE) AS value FROM games) WHERE rank <= 10
"""

SORTED_GAMES_SQL = f"""
WITH {q.GAMES}
SELECT CAST(row_number() OVER (ORDER BY avg_sentiment DESC NULLS LAST, app_id) AS INTEGER) AS position, app_id,
       CAST(round_even(CAST(CAST(avg_sentiment AS VARCHAR) AS DECIMAL(38, 18)), 3) AS DOUBLE) AS avg_sentiment,
       CAST(round_even(CAST(CAST(positive_ratio AS VARCHAR) AS DECIMAL(38, 18)), 3) AS DOUBLE) AS positive_ratio,
       review_count, total_reviews
FROM games
"""
