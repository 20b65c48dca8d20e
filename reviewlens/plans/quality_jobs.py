"""Validation of the raw export and of the published outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import quality, validation
from reviewlens.plans import inputs
from reviewlens.workspace import Workspace
from reviewlens.plans import sqlparts as q


def validate_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every output check and store the report; :func:`quality.enforce` fails a run on it."""
    ws = Workspace.create(spark, "validate_outputs")
    report = quality.validate_outputs(
        inputs.clean_rows(spark, data_dir),
        inputs.review_sentiment(spark, data_dir),
        inputs.score_summary(spark, data_dir),
        inputs.games(spark, data_dir),
        inputs.stored_recs(spark, data_dir),
    )
    return ws.write(report, "validation_report")


def quarantine_invalid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set faulty review versions aside with the reasons, and store the others with their types.

    One write stores both sides of ``reviews``: the folder ``valid=true`` is the typed table, ``valid=false``
    holds the faulty versions.  ``quarantine`` has a row per fault, ``fault_report`` their numbers.
    """
    ws = Workspace.create(spark, "quarantine_invalid_reviews")
    reviews = ws.write(validation.checked_versions(inputs.raw_reviews(spark, data_dir)), "reviews", partition_by=["valid"])
    quarantine = ws.write(reviews.where("not valid").select(F.inline("faults")), "quarantine")
    ws.write(quarantine.groupBy("field", "problem").agg(F.count("*").alias("faults")), "fault_report")
    return quarantine


# Reference SQL (DuckDB, over the stored tables as views) stating what each query returns.
VALIDATE_OUTPUTS_SQL = f"""
WITH {q.GAMES},
v AS (SELECT
  (SELECT count(*) FROM clean) AS clean_rows,
  (SELECT count(*) FILTER (WHERE review IS NULL OR app_id IS NULL OR author_steamid IS NULL) / count(*) FROM clean)
    AS null_share,
  (SELECT count(DISTINCT language) FROM clean) AS langs,
  (SELECT count(*) FROM review_sentiment
     WHERE sentiment_score IS NOT NULL AND (sentiment_score < 0 OR sentiment_score > 1)) AS bad_scores,
  (SELECT count(*) FILTER (WHERE review_id IN (SELECT review_id FROM review_sentiment)) / count(*)
     FROM (SELECT DISTINCT review_id FROM clean)) AS scored_share,
  (SELECT count(*) FROM summary s WHERE NOT EXISTS (SELECT 1 FROM games g WHERE g.app_id = s.app_id)) AS lost,
  (SELECT count(*) FILTER (WHERE len(recommendations) > 0) / count(*) FROM stored_recs) AS nonempty)
SELECT 'clean_rows' AS "check", CAST(clean_rows AS DOUBLE) AS observed, coalesce(clean_rows >= 1, false) AS passed FROM v
UNION ALL SELECT 'clean_key_null_share', null_share, coalesce(null_share < 0.001, false) FROM v
UNION ALL SELECT 'clean_languages', langs, coalesce(langs = 1, false) FROM v
UNION ALL SELECT 'scores_out_of_range', bad_scores, coalesce(bad_scores = 0, false) FROM v
UNION ALL SELECT 'clean_reviews_scored', scored_share, coalesce(scored_share = 1.0, false) FROM v
UNION ALL SELECT 'games_lost_in_join', lost, coalesce(lost = 0, false) FROM v
UNION ALL SELECT 'nonempty_recs', nonempty, coalesce(nonempty = 1.0, false) FROM v
"""

_INSTANTS = ["timestamp_created", "timestamp_updated", "author_last_played"]
_BOOLEANS = ["recommended", "steam_purchase", "received_for_free", "written_during_early_access"]
_TYPED = (
    {c: q.int32(c) for c in ("app_id", "comment_count", "author_num_games_owned", "author_num_reviews")}
    | {c: q.int64(c) for c in ("review_id", "votes_helpful", "votes_funny")}
    | {c: q.dbl(c) for c in ("weighted_vote_score", *(f"author_playtime_{t}" for t in ("forever", "last_two_weeks", "at_review")))}
    | {c: q.boolean(c) for c in _BOOLEANS}
    | {c: f"(CASE WHEN {q.int64(c)} BETWEEN -62135596800 AND 253402300799 THEN {q.int64(c)} END)" for c in _INSTANTS}
)
_RULES = (
    [(c, "unreadable", f"{c} IS NOT NULL AND {value} IS NULL") for c, value in _TYPED.items()]
    + [(c, "missing", f"{c} IS NULL") for c in ("app_id", "review", "author_steamid", "recommended")]
    + [(c, "out_of_range", f"{_TYPED[c]} < 0") for c in validation.NOT_NEGATIVE]
    + [
        ("weighted_vote_score", "out_of_range", f"{_TYPED['weighted_vote_score']} NOT BETWEEN 0 AND 1"),
        ("author_steamid", "out_of_range", "author_steamid IS NOT NULL AND NOT coalesce(regexp_full_match(trim(author_steamid), '[+-]?[0-9]+') "
         "AND TRY_CAST(trim(author_steamid) AS BIGINT) >= 76560000000000000, false)"),
    ]
)
QUARANTINE_SQL = " UNION ".join(
    f"SELECT review_id, timestamp_updated, '{field}' AS field, '{problem}' AS problem, {field} AS value FROM raw_reviews WHERE {rule}"
    for field, problem, rule in _RULES
)
