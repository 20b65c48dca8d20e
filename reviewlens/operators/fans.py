"""Games whose recommending authors overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.parsing import parse_bool

#: Games of one author that are paired at a time.
BLOCK = 256


def fans_of(clean: DataFrame) -> DataFrame:
    """``app_id, author``: each author who recommends a game at least once."""
    return clean.where(parse_bool("recommended")).select("app_id", F.col("author_steamid").alias("author")).distinct()


def shared_fans(fans: DataFrame, block: int = BLOCK) -> DataFrame:
    """``one, other, shared_fans`` for every two games with an author in common, ``one`` first by text.

    An author's games are dealt into blocks by hash, and only blocks are paired, so the pairs of a very
    active author spread over many tasks.  Pairs are counted before they are shuffled.
    """
    sizes = fans.groupBy("author").agg(F.count("*").alias("n")).where("n > 1")
    blocked = fans.join(sizes, "author").withColumn("block", F.pmod(F.xxhash64("app_id"), F.ceil(F.col("n") / block)))
    blocks = blocked.groupBy("author", "block").agg(F.collect_list("app_id").alias("apps"))
    later = blocks.select("author", F.col("block").alias("later"), F.col("apps").alias("others"))
    pairs = blocks.join(later, "author").where("block <= later")
    pairs = pairs.select("block", "later", "others", F.explode("apps").alias("a")).select("block", "later", "a", F.explode("others").alias("b"))
    pairs = pairs.where("a < b or (a > b and block < later)")
    return pairs.groupBy(F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other")).agg(F.count("*").alias("shared_fans"))


def similarities(fans: DataFrame) -> DataFrame:
    """``one, other, shared_fans, similarity``: shared fans divided by the fans of either game."""
    counts = fans.groupBy("app_id").agg(F.count("*").alias("fans"))
    one, other = (counts.select(F.col("app_id").alias(c), F.col("fans").alias(f"fans_{c}")) for c in ("one", "other"))
    union = F.col("fans_one") + F.col("fans_other") - F.col("shared_fans")
    rated = shared_fans(fans).join(one, "one").join(other, "other")
    return rated.select("one", "other", "shared_fans", (F.col("shared_fans") / union).alias("similarity"))


def similar_games(fans: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` games most similar to each game by :func:`similarities`.

    Ties go to the lower id by code point.  Games that share no fan with another are absent.
    """
    ways = F.array(*(F.struct(F.col(a).alias("app_id"), F.col(b).alias("similar_app_id")) for a, b in (("one", "other"), ("other", "one"))))
    both = similarities(fans).select(F.inline(ways), "shared_fans", "similarity")
    best = Window.partitionBy("app_id").orderBy(F.desc("similarity"), "similar_app_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("app_id", "rank", "similar_app_id", "shared_fans", "similarity")


def explain(recommended: DataFrame, fans: DataFrame) -> DataFrame:
    """Why each game of ``recommended (author, app_id)`` suits its author.

    ``because_app_id`` is the game most similar to it among the others that the author recommends; ties go
    to the lower id by code point.  It is null, with ``shared_fans`` and ``similarity``, where no such
    game shares a fan with the recommended one.
    """
    recommended = recommended.distinct()
    liked = fans.select("author", F.col("app_id").alias("because"))
    options = recommended.join(liked, "author").where("app_id != because")
    options = options.withColumn("one", F.least("app_id", "because")).withColumn("other", F.greatest("app_id", "because"))
    ranked = F.struct((-F.col("similarity")).alias("order"), "because", "shared_fans", "similarity")
    best = options.join(similarities(fans), ["one", "other"]).groupBy("author", "app_id").agg(F.min(ranked).alias("best"))
    reason = [F.col("best.because").alias("because_app_id"), "best.shared_fans", "best.similarity"]
    return recommended.join(best, ["author", "app_id"], "left").select(F.col("author").alias("author_steamid"), "app_id", *reason)
