"""Stage four of the batch job: tables published for the service and the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import exports
from reviewlens.plans import inputs
from reviewlens.workspace import Workspace
from reviewlens.schemas import GAMES_COLUMNS
from reviewlens.sources.csv import sink_csv
from reviewlens.sources.json import scan_json, sink_json
from reviewlens.plans import sqlparts as q


def export_dashboard_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the games table, a copy of the stored lists, a sorted CSV and the export counts."""
    ws = Workspace.create(spark, "export_dashboard_stage")
    games = ws.write(inputs.games(spark, data_dir), "games")
    recs = ws.write(inputs.stored_recs(spark, data_dir), "user_recs")
    sink_csv(games, ws.path("games_csv"), order_by=exports.games_csv_order(), single_file=True)
    ws.write(exports.export_metrics(games, recs), "export_metrics")
    return games


def game_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: clean reviews and the sorted list of reviewing authors, one entry per review."""
    return exports.game_metadata(inputs.clean_rows(spark, data_dir), with_reviewers=True)


def recs_to_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lists as parallel arrays of item indexes and scores."""
    return exports.recs_to_arrays(inputs.stored_recs(spark, data_dir))


def enrich_top_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first recommendation with its game's sentiment and review total; stored."""
    ws = Workspace.create(spark, "enrich_top_recommendation")
    enriched = exports.enrich_top_rec(
        inputs.stored_recs(spark, data_dir),
        inputs.model_games(spark, data_dir),
        inputs.score_summary(spark, data_dir),
        inputs.clean_counts(spark, data_dir),
    )
    return ws.write(enriched, "enriched_recs")


def flat_recommendations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.flat_recommendations(
        inputs.stored_recs(spark, data_dir),
        inputs.model_games(spark, data_dir),
        inputs.label_summary(spark, data_dir),
    )


def flat_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user and recommended game with titles and label sentiment; stored."""
    ws = Workspace.create(spark, "flat_recommendations")
    return ws.write(flat_recommendations_table(spark, data_dir), "flat_recs")


def export_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the games table and the recommendation lists."""
    return exports.export_metrics(inputs.games(spark, data_dir), inputs.stored_recs(spark, data_dir))


def export_games_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the games table as JSON lines and return it read back."""
    ws = Workspace.create(spark, "export_games_json")
    games = inputs.games(spark, data_dir)
    schema = games.select(*GAMES_COLUMNS).schema
    sink_json(games, ws.path("games_json"))
    return scan_json(spark, ws.path("games_json"), schema)


# Reference SQL (DuckDB, over the stored tables as views) stating what each query returns.
GAMES_TABLE_SQL = f"WITH {q.GAMES} SELECT app_id, avg_sentiment, positive_ratio, review_count, total_reviews FROM games"

GAME_REVIEWERS_SQL = f"""
WITH {q.CLEAN}
SELECT app_id, count(*) AS total_reviews, list_sort(list(author_steamid)) AS reviewers FROM clean GROUP BY app_id
"""

RECS_TO_ARRAYS_SQL = """
SELECT user AS author_index, list_transform(recommendations, lambda x: x.item) AS recommended_apps,
       list_transform(recommendations, lambda x: x.rating) AS recommendation_scores
FROM stored_recs
"""

ENRICH_TOP_REC_SQL = f"""
WITH {q.CLEAN}, {q.SUMMARY}, counts AS (SELECT app_id, count(*) AS total_reviews FROM clean GROUP BY app_id),
firsts AS (SELECT user AS author_index, recommendations[1].item AS top_app_index FROM stored_recs)
SELECT f.author_index, f.top_app_index, g.app_id, s.avg_sentiment, s.positive_ratio, s.review_count, c.total_reviews
FROM firsts f LEFT JOIN model_games g ON g.app_index = f.top_app_index
LEFT JOIN summary s ON s.app_id = g.app_id LEFT JOIN counts c ON c.app_id = g.app_id
"""

FLAT_RECOMMENDATIONS_SQL = f"WITH {q.FLAT} SELECT * FROM flat"

EXPORT_METRICS_SQL = f"""
WITH {q.GAMES}, c AS (SELECT (SELECT count(*) FROM games) AS games_rows, (SELECT count(*) FROM stored_recs) AS users_with_recs)
SELECT games_rows, users_with_recs, games_rows > 0 AS games_ok, users_with_recs > 0 AS recs_ok FROM c
"""
