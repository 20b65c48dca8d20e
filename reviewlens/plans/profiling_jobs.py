"""The raw-data profiler, as one job and as separate measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import profiling
from reviewlens.plans import inputs
from reviewlens.workspace import Workspace
from reviewlens.plans import sqlparts as q
from reviewlens.sources.tables import read_table


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each column's name and type."""
    return profiling.dataset_overview(read_table(spark, data_dir, "raw_reviews"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five first raw rows in review-id order."""
    return profiling.preview_rows(inputs.raw_reviews(spark, data_dir), 5)


def language_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten commonest languages and their share of those ten."""
    return profiling.language_distribution(inputs.raw_reviews(spark, data_dir), 10)


def language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """English reviews and their percentage of all rows."""
    return profiling.language_coverage(inputs.raw_reviews(spark, data_dir))


def key_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts and percentages of the four critical columns."""
    return profiling.null_rates(inputs.raw_reviews(spark, data_dir))


def review_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum length of English texts."""
    return profiling.review_length_stats(inputs.raw_reviews(spark, data_dir))


def most_reviewed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most reviewed (game, title) pairs with display names."""
    return profiling.most_reviewed_games(inputs.raw_reviews(spark, data_dir), 10)


def recommendation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative votes and their share of all rows."""
    return profiling.recommendation_distribution(inputs.raw_reviews(spark, data_dir))


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors, mean and maximum reviews per author."""
    return profiling.user_activity(inputs.raw_reviews(spark, data_dir))


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct authors and games, null counted as a value."""
    return profiling.distinct_entities(inputs.raw_reviews(spark, data_dir))


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct authors and games."""
    return profiling.approx_distinct_entities(inputs.raw_reviews(spark, data_dir))


def data_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, English coverage, overall score and grade."""
    return profiling.quality_score(inputs.raw_reviews(spark, data_dir))


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, minimum and maximum of each numeric raw column."""
    return profiling.describe_columns(inputs.raw_reviews(spark, data_dir))


def profile_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profile from one read of the raw table.

    The grouped partial results are stored once; the measure table, the language table, the
    top-games table and the quality grade are all derived from that small stored table.
    """
    ws = Workspace.create(spark, "profile_raw_reviews")
    raw = inputs.raw_reviews(spark, data_dir)
    groups = ws.write(profiling.profile_groups(raw), "groups")
    measures = ws.write(profiling.profile_measures(groups, len(raw.columns)), "measures")
    ws.write(profiling.profile_languages(groups), "languages")
    ws.write(profiling.profile_top_games(groups), "top_games")
    status = measures.where("measure = 'overall_quality'").select(
        profiling.quality_status(measures["value"]).alias("status")
    )
    ws.write(status, "quality_status")
    return measures



def main(argv: list[str] | None = None) -> None:
    """Profile the raw review table of a data folder and print the results."""
    import argparse

    from reviewlens.session import build_session

    parser = argparse.ArgumentParser(description="Profile the raw review table of a data folder.")
    parser.add_argument("--data-dir", required=True, help="folder with the raw_reviews table")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session("reviewlens-profile", master=args.master)
    profile_raw_reviews(spark, args.data_dir).show(100, truncate=False)
    language_distribution(spark, args.data_dir).show(truncate=False)
    most_reviewed_games(spark, args.data_dir).show(truncate=False)
    data_quality_score(spark, args.data_dir).show(truncate=False)


# Reference SQL (DuckDB, over the stored tables as views) stating what each query returns.

DATASET_OVERVIEW_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM raw_reviews) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'raw_reviews') AS INTEGER) AS column_count
FROM information_schema.columns WHERE table_name = 'raw_reviews'
"""

PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {q.int64('review_id')}, {q.int64('timestamp_updated')}) AS INTEGER) AS position, *
FROM (SELECT * FROM raw_reviews ORDER BY {q.int64('review_id')}, {q.int64('timestamp_updated')} LIMIT 5)
"""

LANGUAGE_DISTRIBUTION_SQL = """
WITH g AS (SELECT language, count(*) AS rows FROM raw_reviews GROUP BY language),
top AS (SELECT * FROM g ORDER BY rows DESC, language ASC NULLS LAST LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, language ASC NULLS LAST) AS INTEGER) AS rank,
       coalesce(language, 'NULL') AS language, rows, 100.0 * rows / sum(rows) OVER () AS percent
FROM top
"""

LANGUAGE_COVERAGE_SQL = """
SELECT count(*) FILTER (WHERE language = 'english') AS english_reviews,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE language = 'english') / count(*) END AS english_percent
FROM raw_reviews
"""

KEY_NULL_RATES_SQL = """
SELECT column_name, null_count, 100.0 * null_count / n AS null_percent FROM (
  SELECT 'app_id' AS column_name, count(*) FILTER (WHERE app_id IS NULL) AS null_count, count(*) AS n FROM raw_reviews
  UNION ALL SELECT 'review', count(*) FILTER (WHERE review IS NULL), count(*) FROM raw_reviews
  UNION ALL SELECT 'author_steamid', count(*) FILTER (WHERE author_steamid IS NULL), count(*) FROM raw_reviews
  UNION ALL SELECT 'recommended', count(*) FILTER (WHERE recommended IS NULL), count(*) FROM raw_reviews)
"""

REVIEW_LENGTH_STATS_SQL = """
SELECT avg(coalesce(length(review), 0)) AS avg_length, CAST(min(coalesce(length(review), 0)) AS INTEGER) AS min_length,
       CAST(max(coalesce(length(review), 0)) AS INTEGER) AS max_length
FROM raw_reviews WHERE language = 'english'
"""

MOST_REVIEWED_GAMES_SQL = """
WITH g AS (SELECT app_id, app_name, count(*) AS rows FROM raw_reviews GROUP BY app_id, app_name),
top AS (SELECT * FROM g ORDER BY rows DESC, app_id ASC NULLS LAST, app_name ASC NULLS LAST LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, app_id ASC NULLS LAST, app_name ASC NULLS LAST) AS INTEGER) AS rank,
       app_id, app_name,
       CASE WHEN length(app_name) > 40 THEN substr(app_name, 1, 40) || '...' ELSE app_name END AS display_name, rows
FROM top
"""

RECOMMENDATION_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE {q.boolean('recommended')}) AS pos,
                  count(*) FILTER (WHERE NOT {q.boolean('recommended')}) AS neg FROM raw_reviews)
SELECT 'Positive' AS label, pos AS rows, 100.0 * pos / n AS percent FROM c WHERE pos > 0
UNION ALL SELECT 'Negative', neg, 100.0 * neg / n FROM c WHERE neg > 0
"""

USER_ACTIVITY_SQL = """
SELECT count(*) AS authors, avg(n) AS avg_reviews_per_user, max(n) AS max_reviews_per_user
FROM (SELECT author_steamid, count(*) AS n FROM raw_reviews GROUP BY author_steamid)
"""

DISTINCT_ENTITIES_SQL = """
SELECT count(DISTINCT author_steamid) + max(CASE WHEN author_steamid IS NULL THEN 1 ELSE 0 END) AS unique_users,
       count(DISTINCT app_id) + max(CASE WHEN app_id IS NULL THEN 1 ELSE 0 END) AS unique_games
FROM raw_reviews
"""

DATA_QUALITY_SQL = """
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE app_id IS NULL) + count(*) FILTER (WHERE review IS NULL)
           + count(*) FILTER (WHERE author_steamid IS NULL) + count(*) FILTER (WHERE recommended IS NULL) AS nulls,
         count(*) FILTER (WHERE language = 'english') AS en
  FROM raw_reviews),
s AS (SELECT 100.0 - 100.0 * nulls / (4 * n) AS completeness, 100.0 * en / n AS english_coverage FROM c)
SELECT completeness, english_coverage, (completeness + english_coverage) / 2 AS overall,
       CASE WHEN (completeness + english_coverage) / 2 >= 80 THEN 'EXCELLENT'
            WHEN (completeness + english_coverage) / 2 >= 60 THEN 'GOOD' ELSE 'POOR' END AS status
FROM s
"""


def _describe_sql(c: str) -> str:
    x = q.dbl(c)
    return (
        f"SELECT '{c}' AS column_name, count({x}) AS count, avg({x}) AS mean, "
        f"CASE WHEN count({x}) >= 2 THEN stddev_samp({x}) END AS stddev, min({x}) AS min, max({x}) AS max "
        "FROM raw_reviews"
    )


DESCRIBE_NUMERIC_SQL = "\nUNION ALL ".join(
    _describe_sql(c)
    for c in (
        "votes_helpful",
        "votes_funny",
        "weighted_vote_score",
        "comment_count",
        "author_num_games_owned",
        "author_num_reviews",
        "author_playtime_forever",
        "author_playtime_last_two_weeks",
        "author_playtime_at_review",
    )
)

PROFILE_SQL = f"""
WITH c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE language = 'english') AS en,
         count(*) FILTER (WHERE app_id IS NULL) AS n_app, count(*) FILTER (WHERE review IS NULL) AS n_rev,
         count(*) FILTER (WHERE author_steamid IS NULL) AS n_aut, count(*) FILTER (WHERE recommended IS NULL) AS n_rec,
         avg(coalesce(length(review), 0)) FILTER (WHERE language = 'english') AS avg_len,
         min(coalesce(length(review), 0)) FILTER (WHERE language = 'english') AS min_len,
         max(coalesce(length(review), 0)) FILTER (WHERE language = 'english') AS max_len,
         count(*) FILTER (WHERE {q.boolean('recommended')}) AS pos,
         count(*) FILTER (WHERE NOT {q.boolean('recommended')}) AS neg,
         count(DISTINCT author_steamid) + max(CASE WHEN author_steamid IS NULL THEN 1 ELSE 0 END) AS users,
         count(DISTINCT app_id) + max(CASE WHEN app_id IS NULL THEN 1 ELSE 0 END) AS games
  FROM raw_reviews),
u AS (SELECT avg(k) AS avg_k, max(k) AS max_k FROM (SELECT count(*) AS k FROM raw_reviews GROUP BY author_steamid)),
m AS (SELECT *, 100.0 - 100.0 * (n_app + n_rev + n_aut + n_rec) / (4 * n) AS completeness,
             100.0 * en / n AS en_pct FROM c, u)
SELECT measure, item, CAST(value AS DOUBLE) AS value FROM (
  SELECT 'total_records' AS measure, '' AS item, n AS value FROM m
  UNION ALL SELECT 'column_count', '', 22 FROM m
  UNION ALL SELECT 'english_reviews', '', en FROM m
  UNION ALL SELECT 'english_percent', '', en_pct FROM m
  UNION ALL SELECT 'null_count', 'app_id', n_app FROM m
  UNION ALL SELECT 'null_percent', 'app_id', 100.0 * n_app / n FROM m
  UNION ALL SELECT 'null_count', 'review', n_rev FROM m
  UNION ALL SELECT 'null_percent', 'review', 100.0 * n_rev / n FROM m
  UNION ALL SELECT 'null_count', 'author_steamid', n_aut FROM m
  UNION ALL SELECT 'null_percent', 'author_steamid', 100.0 * n_aut / n FROM m
  UNION ALL SELECT 'null_count', 'recommended', n_rec FROM m
  UNION ALL SELECT 'null_percent', 'recommended', 100.0 * n_rec / n FROM m
  UNION ALL SELECT 'avg_length', '', avg_len FROM m
  UNION ALL SELECT 'min_length', '', min_len FROM m
  UNION ALL SELECT 'max_length', '', max_len FROM m
  UNION ALL SELECT 'recommended_count', 'Positive', pos FROM m WHERE pos > 0
  UNION ALL SELECT 'recommended_percent', 'Positive', 100.0 * pos / n FROM m WHERE pos > 0
  UNION ALL SELECT 'recommended_count', 'Negative', neg FROM m WHERE neg > 0
  UNION ALL SELECT 'recommended_percent', 'Negative', 100.0 * neg / n FROM m WHERE neg > 0
  UNION ALL SELECT 'unique_users', '', users FROM m
  UNION ALL SELECT 'unique_games', '', games FROM m
  UNION ALL SELECT 'avg_reviews_per_user', '', avg_k FROM m
  UNION ALL SELECT 'max_reviews_per_user', '', max_k FROM m
  UNION ALL SELECT 'completeness', '', completeness FROM m
  UNION ALL SELECT 'overall_quality', '', (completeness + en_pct) / 2 FROM m)
"""


if __name__ == "__main__":
    main()
