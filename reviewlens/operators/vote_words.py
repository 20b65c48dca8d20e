"""The words that set a game's recommending reviews apart from its other reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.parsing import parse_bool

#: Reviews with a readable vote that a game needs before its words are compared.
MIN_REVIEWS = 10


def word_votes(clean: DataFrame) -> DataFrame:
    """``app_id, word, yes, no``: the reviews that contain a word, by vote, each counted once per word.

    The empty word stands for the review itself, so its row holds the game's totals.  Reviews are counted
    before they are shuffled, and rows without a readable vote are left out.
    """
    words = F.array_union(F.array(F.lit("")), F.split("review_clean", r"\s+"))
    votes = clean.select("app_id", parse_bool("recommended").alias("vote"), "review_clean").where("vote is not null")
    each = votes.select("app_id", "vote", F.explode(words).alias("word"))
    return each.groupBy("app_id", "word").agg(F.count_if("vote").alias("yes"), F.count_if(~F.col("vote")).alias("no"))


def telling_words(counts: DataFrame, k: int = 10, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """The ``k`` words with the greatest difference between the shares of both votes, for each side.

    ``counts`` is a stored :func:`word_votes`.  'praise' are words commoner in recommending reviews,
    'complaint' those commoner in the others; games without one of the votes are left out.  Both shares
    of a game have the same common denominator, so whole numerators are compared and ties are
    exact; they go to the lower word.
    """
    totals = counts.where("word = ''").select("app_id", F.col("yes").alias("all_yes"), F.col("no").alias("all_no"))
    totals = totals.where((F.col("all_yes") + F.col("all_no") >= min_reviews) & (F.col("all_yes") > 0) & (F.col("all_no") > 0))

    def product(a: str, b: str):
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(18,0)")

    lead = product("yes", "all_no") - product("no", "all_yes")
    compared = counts.where("word != ''").join(totals, "app_id").withColumn("lead", lead).where("lead != 0")
    compared = compared.withColumn("side", F.when(F.col("lead") > 0, "praise").otherwise("complaint"))
    best = Window.partitionBy("app_id", "side").orderBy(F.abs("lead").desc(), "word")
    ranked = compared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    shares = [(F.col(part) / F.col(whole)).alias(name) for part, whole, name in (("yes", "all_yes", "true_share"), ("no", "all_no", "false_share"))]
    return ranked.select("app_id", "side", "rank", "word", *shares)
