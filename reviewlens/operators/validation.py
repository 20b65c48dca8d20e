"""Which reviews of an export hold faulty values, and what is wrong with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.cleaning import standardize_types
from reviewlens.operators.cohorts import VALID_ID_BOUND
from reviewlens.schemas import CRITICAL_COLUMNS, RAW_COLUMNS

VERSION = ["review_id", "timestamp_updated"]
#: Counts and times that can't be negative.
NOT_NEGATIVE = [
    "votes_helpful",
    "votes_funny",
    "comment_count",
    "author_num_games_owned",
    "author_num_reviews",
    "author_playtime_forever",
    "author_playtime_last_two_weeks",
    "author_playtime_at_review",
]


def _problem(field: str) -> Column:
    """What is wrong with ``exported.field``, given its typed value in ``field``; null if nothing is."""
    text, value = F.col(f"exported.{field}"), F.col(field)
    problem = F.when(text.isNotNull() & value.isNull(), "unreadable")
    if field in CRITICAL_COLUMNS:
        problem = problem.when(text.isNull(), "missing")
    if field in NOT_NEGATIVE:
        problem = problem.when(value < 0, "out_of_range")
    if field == "weighted_vote_score":
        problem = problem.when(~value.between(0, 1), "out_of_range")
    if field == "author_steamid":
        problem = problem.when(~F.coalesce(text.try_cast("bigint") >= VALID_ID_BOUND, F.lit(False)), "out_of_range")
    return problem


def checked_versions(raw: DataFrame) -> DataFrame:
    """Each review version once, with its typed columns, ``valid`` and the array ``faults``.

    A fault is ``(review_id, timestamp_updated, field, problem, value)`` with the texts as exported.
    Problems are ``missing`` (game, text, author or vote), ``unreadable`` (no value of the column's type)
    and ``out_of_range`` (negative counts and times, vote scores outside 0 to 1, impossible author ids).
    Blank texts and nulls in other columns are no faults.  Rows with equal ``review_id`` and
    ``timestamp_updated`` are copies of one version.
    """
    versions = raw.select(*RAW_COLUMNS).dropDuplicates(VERSION)
    typed = standardize_types(versions.withColumn("exported", F.struct(*RAW_COLUMNS)))
    version = [F.col(f"exported.{c}") for c in VERSION]
    fields = [F.struct(*version, F.lit(c).alias("field"), _problem(c).alias("problem"), F.col(f"exported.{c}").alias("value")) for c in RAW_COLUMNS]
    found = typed.withColumn("faults", F.filter(F.array(*fields), lambda fault: fault["problem"].isNotNull()))
    return found.withColumn("valid", F.size("faults") == 0).drop("exported")
