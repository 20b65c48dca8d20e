"""Stage two of the batch job: summaries of the sentiment model's scores and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from reviewlens.functions import parse_bool
from reviewlens.operators import encoding, sentiment
from reviewlens.plans import inputs
from reviewlens.workspace import Workspace
from reviewlens.plans import sqlparts as q


def game_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game: mean score, scored reviews and share above 0.6; stored as Parquet."""
    ws = Workspace.create(spark, "game_sentiment_summary")
    return ws.write(inputs.score_summary(spark, data_dir), "score_summary")


def label_sentiment_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored review with a two-way label derived from its score."""
    scored = inputs.review_sentiment(spark, data_dir).select("review_id", "app_id", "sentiment_score")
    return sentiment.label_sentiment(scored)


def sentiment_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (game, title): label counts and percentages; stored as Parquet."""
    ws = Workspace.create(spark, "sentiment_label_summary")
    return ws.write(inputs.label_summary(spark, data_dir), "label_summary")


def sentiment_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of run metrics of the sentiment stage, recorded with the run."""
    ws = Workspace.create(spark, "sentiment_run_metrics")
    return ws.write(sentiment.sentiment_metrics(inputs.review_sentiment(spark, data_dir)), "run_metrics")


def lexicon_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon scores and labels of every clean English review, over the whole text."""
    clean = inputs.clean_rows(spark, data_dir).select("review_id", "app_id", "review")
    scored = sentiment.score_sentiment(clean)
    return sentiment.label_sentiment(scored).select("review_id", "app_id", "sentiment_score", "derived_label")


def lexicon_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the lexicon label against the authors' votes on the held-out reviews.

    Held-out reviews are the clean reviews in the 20% test part of the keyed split (so the
    same reviews are held out on every run); only readable votes count.  The majority-vote
    accuracy beside it is the bar a useful scorer must clear.
    """
    clean = inputs.clean_rows(spark, data_dir).select("review_id", "review", "recommended")
    held_out = encoding.keyed_split(clean, "review_id", 0.8, 42).where(F.col("split") == "test")
    scored = sentiment.score_sentiment(held_out).withColumn("vote", parse_bool("recommended"))
    return sentiment.label_accuracy(scored, "vote")


# Reference SQL (DuckDB, over the stored tables as views) stating what each query returns.
GAME_SENTIMENT_SUMMARY_SQL = f"WITH {q.SUMMARY} SELECT app_id, avg_sentiment, review_count, positive_ratio FROM summary"

LABEL_THRESHOLD_SQL = """
SELECT review_id, app_id, sentiment_score,
       CASE WHEN coalesce(sentiment_score > 0.6, false) THEN 'POSITIVE' ELSE 'NEGATIVE' END AS derived_label
FROM review_sentiment
"""

LABEL_SUMMARY_SQL = f"WITH {q.LABELS} SELECT * FROM labels"

RUN_METRICS_SQL = """
SELECT count(*) AS total_reviews_processed, avg(sentiment_score) AS average_sentiment_score,
       count(DISTINCT app_id) + max(CASE WHEN app_id IS NULL THEN 1 ELSE 0 END) AS unique_games
FROM review_sentiment
"""


def _lexicon_cte() -> str:
    pos = ", ".join(f"'{w}'" for w in sentiment.DEFAULT_LEXICON.positive)
    neg = ", ".join(f"'{w}'" for w in sentiment.DEFAULT_LEXICON.negative)
    tokens = "string_split_regex(lower(review), '[^a-z0-9_]+')"
    return f"""counted AS (
  SELECT *,
         len(list_filter({tokens}, lambda w: list_contains([{pos}], w))) AS p,
         len(list_filter({tokens}, lambda w: list_contains([{neg}], w))) AS n
  FROM clean),
scored AS (
  SELECT *,
         CASE WHEN regexp_full_match(review, '[\\p{{Z}}\\t\\n\\v\\f\\r\\x{{1C}}-\\x{{1F}}\\x{{85}}]*') THEN 0.5
              ELSE CAST(p + 1 AS DOUBLE) / (p + n + 2) END AS sentiment_score
  FROM counted)"""


def _lexicon_sql() -> str:
    pos = ", ".join(f"'{w}'" for w in sentiment.DEFAULT_LEXICON.positive)
    neg = ", ".join(f"'{w}'" for w in sentiment.DEFAULT_LEXICON.negative)
    tokens = "string_split_regex(lower(review), '[^a-z0-9_]+')"
    return f"""
WITH {q.CLEAN}, counted AS (
  SELECT review_id, app_id, review,
         len(list_filter({tokens}, lambda w: list_contains([{pos}], w))) AS p,
         len(list_filter({tokens}, lambda w: list_contains([{neg}], w))) AS n
  FROM clean),
scored AS (
  SELECT review_id, app_id,
         CASE WHEN regexp_full_match(review, '[\\p{{Z}}\\t\\n\\v\\f\\r\\x{{1C}}-\\x{{1F}}\\x{{85}}]*') THEN 0.5
              ELSE CAST(p + 1 AS DOUBLE) / (p + n + 2) END AS sentiment_score
  FROM counted)
SELECT review_id, app_id, sentiment_score,
       CASE WHEN sentiment_score > 0.6 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS derived_label
FROM scored
"""


LEXICON_SCORES_SQL = _lexicon_sql()


LEXICON_HOLDOUT_SQL = f"""
WITH {q.CLEAN}, {_lexicon_cte()},
held AS (
  SELECT sentiment_score, {q.boolean('recommended')} AS vote FROM scored
  WHERE CAST(('0x' || substr(md5('42:' || review_id), 1, 8)) AS BIGINT) / 4294967296.0 >= 0.8),
voted AS (SELECT * FROM held WHERE vote IS NOT NULL)
SELECT count(*) AS reviews,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE coalesce(sentiment_score > 0.6, false) = vote) / count(*) END
         AS accuracy,
       CASE WHEN count(*) > 0 THEN greatest(count(*) FILTER (WHERE vote), count(*) FILTER (WHERE NOT vote)) / count(*) END
         AS majority_accuracy
FROM voted
"""
