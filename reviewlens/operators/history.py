"""How the standing of games developed, with edited reviews counted as they stood at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import parse_bool
from reviewlens.operators.insights import utc_period_start
from reviewlens.schemas import STANDARD_KEYS

#: The last second of the year 2099; later times are taken for errors.
LAST_SECOND = 4_102_444_799


def game_rating_history(raw: DataFrame, language: str = "english") -> DataFrame:
    """``app_id, month, reviews, recommended_share`` for each month in which a game's reviews changed.

    ``raw`` holds all versions of the reviews.  A version is in force until the review's next one; the
    first version from the earlier of its two timestamps on.  Versions in ``language`` with a text, a game,
    an author and a readable vote count for their game.  ``reviews`` are those in force when the month is
    over, and the share is null when there are none.  Versions with unreadable timestamps or times outside 1970 to
    2099 are ignored; of two versions in one second the greater text of ``timestamp_updated`` stays.

    Only ids, times and votes are shuffled, once, by review.  Begins and ends are then summed per game and
    month before a game's months are added up, so a game of any size has one row per month there.
    """
    created, updated = (F.col(c).try_cast("bigint") for c in ("timestamp_created", "timestamp_updated"))
    usable = F.lit(True)
    for key in STANDARD_KEYS:
        usable = usable & F.col(key).isNotNull()
    vote = F.when(usable & (F.col("language") == language), parse_bool("recommended"))
    timed = raw.where(created.between(0, LAST_SECOND) & updated.between(0, LAST_SECOND))
    content = F.struct("timestamp_updated", "app_id", vote.alias("vote"), created.alias("created"))
    versions = timed.select("review_id", updated.alias("second"), content.alias("version")).repartition("review_id")
    versions = versions.groupBy("review_id", "second").agg(F.max("version").alias("version"))

    of_review = Window.partitionBy("review_id").orderBy("second")
    first = F.row_number().over(of_review) == 1
    begin = F.when(first, F.least("second", "version.created")).otherwise(F.col("second"))
    spans = versions.select("version.app_id", "version.vote", begin.alias("begin"), F.lead("second").over(of_review).alias("end")).where("vote is not null")

    changes = F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    events = spans.select("app_id", "vote", F.inline(changes)).where("at is not null")
    months = events.groupBy("app_id", utc_period_start(F.col("at"), "month").alias("month")).agg(
        F.sum("change").alias("reviews"), F.sum(F.when(F.col("vote"), F.col("change")).otherwise(0)).alias("recommended")
    )
    so_far = Window.partitionBy("app_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    reviews, recommended = F.sum("reviews").over(so_far), F.sum("recommended").over(so_far)
    return months.select("app_id", "month", reviews.alias("reviews"), F.try_divide(recommended, reviews).alias("recommended_share"))
