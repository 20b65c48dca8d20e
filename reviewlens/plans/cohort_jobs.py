"""The power-user cohort and the recommender trained on it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators import cohorts, encoding, recommend
from reviewlens.plans import inputs
from reviewlens.workspace import Workspace
from reviewlens.plans import sqlparts as q

log = logging.getLogger(__name__)

PLAYTIME = "author_playtime_forever"


def popular_games_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of titles with at least 200 clean reviews."""
    return cohorts.filter_popular_items(inputs.interaction_rows(spark, data_dir), "app_name", 200)


def playtime_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions inside the exact quartile fences (factor 2) of total playtime."""
    ws = Workspace.create(spark, "playtime_outlier_trim")
    return cohorts.remove_outliers(inputs.interaction_rows(spark, data_dir), PLAYTIME, 2.0, 0.0, ws)


def playtime_outlier_trim_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions inside quartile fences from approximate quartiles (1% rank error)."""
    return cohorts.remove_outliers(inputs.interaction_rows(spark, data_dir), PLAYTIME, 2.0, 0.01)


def heavy_playtime_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction rows with at least five times the mean playtime."""
    return cohorts.filter_power_users(inputs.interaction_rows(spark, data_dir), PLAYTIME, 5.0)


def valid_author_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions whose author id is a platform account id."""
    return cohorts.filter_valid_user_ids(inputs.interaction_rows(spark, data_dir))


def build_cohort(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """Run the four cohort steps, store the cohort and a report of the rows after each step."""
    cohort, report = cohorts.power_user_cohort(inputs.interaction_rows(spark, data_dir), workspace=ws)
    cohort = ws.write(cohort, "cohort")
    for r in ws.write(report, "cohort_report").collect():
        log.info("power-user cohort after %s: %d rows", r.step, r.rows)
    return cohort


def power_user_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular titles, trimmed playtime, heavy-playtime rows and valid author ids, in order."""
    ws = Workspace.create(spark, "power_user_cohort")
    return build_cohort(spark, data_dir, ws)


RECS_SCHEMA = T.StructType(
    [
        T.StructField("author_index", T.IntegerType()),
        T.StructField(
            "recommendations",
            T.ArrayType(
                T.StructType([T.StructField("app_index", T.IntegerType()), T.StructField("rating", T.FloatType())])
            ),
        ),
    ]
)


def power_user_recommender(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Explicit non-negative model on the power-user cohort; the five best games per author.

    An empty cohort is reported and gives an empty table instead of a failed fit.
    """
    ws = Workspace.create(spark, "power_user_recommender")
    cohort = build_cohort(spark, data_dir, ws)

    def nothing_to_train(reason: str) -> DataFrame:
        log.warning("power-user recommender: %s; no model trained, no recommendations written", reason)
        ws.write(spark.createDataFrame([(reason, 0.0)], "metric string, value double"), "report")
        return ws.write(spark.createDataFrame([], RECS_SCHEMA), "recommendations")

    if cohort.isEmpty():
        return nothing_to_train("empty_cohort")
    maps = ws.write(encoding.key_indexes(cohort, {"author": "author_steamid", "title": "app_name"}, "text", ws), "maps")
    authors = encoding.index_of(maps, "author", "author_steamid", "user")
    titles = encoding.index_of(maps, "title", "app_name", "item")
    rated = encoding.ratings_explicit(cohort.join(authors, "author_steamid").join(titles, "app_name"), "recommended")
    rated = ws.write(rated.select("user", "item", "rating"), "ratings")
    train, test = rated.randomSplit([0.8, 0.2], 42)
    if train.isEmpty():
        return nothing_to_train("empty_training_split")
    model = recommend.fit_als_explicit(train, rank=15, max_iter=10, reg=0.1)
    rmse = recommend.evaluate_rmse(recommend.predict_ratings(model, test))
    ws.write(rmse, "holdout_rmse")
    recs = recommend.recommend_top_k(model, k).select(
        F.col("user").alias("author_index"),
        F.col("recommendations").cast(RECS_SCHEMA["recommendations"].dataType).alias("recommendations"),
    )
    return ws.write(recs, "recommendations")


# Reference SQL (DuckDB, over the stored tables as views) stating what each query returns.
_COLS = "app_id, app_name, review_id, language, author_steamid, timestamp_created, author_playtime_forever, recommended"

POPULAR_GAMES_SQL = f"""
WITH {q.INTERACTIONS},
popular AS (SELECT app_name FROM interactions WHERE app_name IS NOT NULL GROUP BY app_name HAVING count(*) >= 200)
SELECT {_COLS} FROM interactions WHERE app_name IN (SELECT app_name FROM popular)
"""


def _trim(src: str, name: str) -> str:
    """Rows of ``src`` inside the exact discrete quartile fences, as CTE ``name``."""
    return f"""
{name}_ranked AS (SELECT author_playtime_forever AS x, row_number() OVER (ORDER BY author_playtime_forever) AS rn,
                  count(*) OVER () AS n FROM {src} WHERE author_playtime_forever IS NOT NULL),
{name}_q AS (SELECT min(x) FILTER (WHERE rn >= ceil(0.25 * n)) AS q1, min(x) FILTER (WHERE rn >= ceil(0.75 * n)) AS q3
             FROM {name}_ranked),
{name} AS (SELECT s.* FROM {src} s, {name}_q b
           WHERE s.author_playtime_forever BETWEEN b.q1 - 2 * (b.q3 - b.q1) AND b.q3 + 2 * (b.q3 - b.q1))"""


PLAYTIME_TRIM_SQL = f"WITH {q.INTERACTIONS}, {_trim('interactions', 'trimmed')} SELECT {_COLS} FROM trimmed"

HEAVY_PLAYTIME_SQL = f"""
WITH {q.INTERACTIONS}
SELECT {_COLS} FROM interactions
WHERE author_playtime_forever >= 5 * (SELECT avg(author_playtime_forever) FROM interactions)
"""

VALID_AUTHOR_IDS_SQL = f"""
WITH {q.INTERACTIONS}
SELECT {_COLS} FROM interactions
WHERE regexp_full_match(trim(author_steamid), '[+-]?[0-9]+')
  AND TRY_CAST(trim(author_steamid) AS BIGINT) >= 76560000000000000
"""

POWER_USER_COHORT_SQL = f"""
WITH {q.INTERACTIONS},
popular AS (SELECT * FROM interactions WHERE app_name IN (
  SELECT app_name FROM interactions WHERE app_name IS NOT NULL GROUP BY app_name HAVING count(*) >= 200)),
{_trim('popular', 'trimmed')},
heavy AS (SELECT * FROM trimmed WHERE author_playtime_forever >= 5 * (SELECT avg(author_playtime_forever) FROM trimmed))
SELECT {_COLS} FROM heavy
WHERE regexp_full_match(trim(author_steamid), '[+-]?[0-9]+')
  AND TRY_CAST(trim(author_steamid) AS BIGINT) >= 76560000000000000
"""
