"""Each game's audience, kept up to date while reviews arrive.

Distinct reviewers and playtime quartiles come from mergeable sketches in the stream's state, so old
reviews are never read again and a game takes up no more room however many reviews it gets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions import parse_double
from reviewlens.operators.cleaning import clean_reviews
from reviewlens.streaming.clean_stream import raw_review_stream
from reviewlens.streaming.versions import publish_each_batch, read_newest

#: 2^14 registers: distinct counts are off by 0.8% as a rule.
REVIEWER_BITS = 14
#: Items a quantile sketch holds at its widest level: ranks are off by less than 0.5%.
PLAYTIME_ITEMS = 1024


def audience_sketches(clean: DataFrame) -> DataFrame:
    """Per game: ``reviews``, and sketches of its reviewers and their playtimes."""
    playtime = parse_double("author_playtime_forever")
    return clean.groupBy("app_id").agg(
        F.count("*").alias("reviews"),
        F.hll_sketch_agg("author_steamid", REVIEWER_BITS).alias("reviewers"),
        F.count(playtime).alias("playtimes"),
        F.kll_sketch_agg_double(playtime, PLAYTIME_ITEMS).alias("playtime"),
    )


def audience_profile(sketches: DataFrame) -> DataFrame:
    """Reviews, estimated distinct reviewers and playtime quartiles of each game; null without playtimes."""

    def quartile(rank: float) -> Column:
        return F.when(F.col("playtimes") > 0, F.kll_sketch_get_quantile_double("playtime", F.lit(rank)))

    quartiles = [quartile(q).alias(name) for q, name in ((0.25, "playtime_q1"), (0.5, "playtime_median"), (0.75, "playtime_q3"))]
    return sketches.select("app_id", "reviews", F.hll_sketch_estimate("reviewers").alias("reviewers"), *quartiles)


def start_audience_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the stream over raw review files under ``source``; ``table`` holds the sketches."""
    clean = clean_reviews(raw_review_stream(spark, source, max_files_per_trigger=max_files_per_trigger), "standard")
    return publish_each_batch(audience_sketches(clean), table, checkpoint, available_now)


def read_audience_profile(spark: SparkSession, table: str) -> DataFrame:
    """The newest profile of each game."""
    return audience_profile(read_newest(spark, table))
