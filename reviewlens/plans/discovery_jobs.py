"""Which games to show next: similar games, complete lists for every author, and tests of ranked lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.parsing import parse_bool
from reviewlens.operators import fans, new_games, recommend, vote_words
from reviewlens.operators.encoding import index_of, split_ratings
from reviewlens.operators.fold_in import fold_in
from reviewlens.operators.sentiment import POSITIVE_THRESHOLD
from reviewlens.plans import encoding_jobs, inputs
from reviewlens.plans import sqlparts as q
from reviewlens.sources.tables import read_table
from reviewlens.workspace import Workspace


def similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten games whose recommending authors overlap most with those of each game."""
    ws = Workspace.create(spark, "similar_games")
    return fans.similar_games(ws.write(fans.fans_of(inputs.clean_rows(spark, data_dir)), "fans"))


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored recommendation, the game its author likes that shares the most fans with it."""
    ws = Workspace.create(spark, "explain_recommendations")
    recs = inputs.stored_recs(spark, data_dir).select("user", F.inline("recommendations"))
    users = inputs.model_users(spark, data_dir).select(F.col("author_index").alias("user"), F.col("author_steamid").alias("author"))
    games = inputs.model_games(spark, data_dir).select(F.col("app_index").alias("item"), "app_id")
    recommended = recs.join(games, "item").join(users, "user").select("author", "app_id")
    return fans.explain(recommended, ws.write(fans.fans_of(inputs.clean_rows(spark, data_dir)), "fans"))


def recommend_to_every_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten new games for each active author, from the stored model or else the most reviewed; stored."""
    ws = Workspace.create(spark, "recommend_to_every_author")
    clean = ws.write(inputs.clean_rows(spark, data_dir).select("author_steamid", "app_id"), "reviewed")
    tables = (inputs.stored_recs(spark, data_dir), inputs.model_users(spark, data_dir), inputs.model_games(spark, data_dir))
    return ws.write(new_games.complete_lists(clean, *tables, ws), "lists")


def recommender_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and NDCG of the recommender's ten best new games on held-out reviews."""
    ws = Workspace.create(spark, "recommender_ranking_quality")
    ratings = ws.write(encoding_jobs.implicit_ratings_table(inputs.clean_rows(spark, data_dir), ws), "ratings")
    train, test = (part.select("user", "item", "rating") for part in split_ratings(ratings, key="review_id"))
    return new_games.ranking_quality(recommend.fit_als_implicit(train), train, test)


def fold_in_new_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten new games for each author the stored user index doesn't know, from their own first reviews.

    The model learns from known authors only; the new authors' factors are then fitted to it and stored.
    Without a review by a known author there is no model and no list.
    """
    ws = Workspace.create(spark, "fold_in_new_authors")
    ratings = ws.write(encoding_jobs.implicit_ratings_table(inputs.clean_rows(spark, data_dir), ws), "ratings")
    maps = spark.read.parquet(ws.path("frequency_maps"))
    authors = index_of(maps, "author", "author_steamid", "user")
    known = authors.join(inputs.model_users(spark, data_dir), "author_steamid", "left_semi").select("user")
    train = ratings.join(known, "user", "left_semi").select("user", "item", "rating")
    if train.isEmpty():
        return spark.createDataFrame([], "author_steamid string, rank int, app_id string, score double")
    model = recommend.fit_als_implicit(train, rank=10, max_iter=10, reg=0.1, alpha=1.0)
    recommend.save_model(model, ws.path("model"))

    new = ratings.join(known, "user", "left_anti").select("user", "item", "rating")
    factors = ws.write(fold_in(model, new, reg=0.1, alpha=1.0), "new_author_factors")
    users = factors.join(new.groupBy("user").agg(F.collect_set("item").alias("seen")), "user")
    items = model.itemFactors.select(F.col("id").alias("item"), F.lit(0.0).alias("reviews"), "features")
    lists = new_games.best_items(users, items, 10).join(authors, "user").join(index_of(maps, "game", "app_id", "item"), "item")
    return ws.write(lists.select("author_steamid", (F.col("place") + 1).alias("rank"), "app_id", "score"), "lists")


def praise_and_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that most set each game's recommending reviews apart, and the ten of its others."""
    ws = Workspace.create(spark, "praise_and_complaints")
    return vote_words.telling_words(ws.write(vote_words.word_votes(inputs.clean_rows(spark, data_dir)), "word_votes"))


def sentiment_vote_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game, how often a score's label agrees with the vote of the same review version.

    Copies of a version count once, and a score never meets the vote of another version.
    """
    version = ["review_id", "timestamp_updated"]
    scores = read_table(spark, data_dir, "scored_versions").groupBy(*version).agg(F.min("sentiment_score").alias("score"))
    votes = inputs.raw_reviews(spark, data_dir).groupBy(*version).agg(F.min(F.struct("app_id", parse_bool("recommended").alias("vote"))).alias("review"))
    both = scores.where("score is not null and not isnan(score)").join(votes.where("review.vote is not null"), version)
    agrees = (F.col("score") > POSITIVE_THRESHOLD) == F.col("review.vote")
    games = both.groupBy("review.app_id").agg(F.count("*").alias("scored_reviews"), F.count_if(agrees).alias("agreeing_reviews"))
    return games.withColumn("agreement", F.col("agreeing_reviews") / F.col("scored_reviews"))


# Reference SQL (DuckDB, over the stored tables as views) stating what each query returns.
_RATED = f"""{q.CLEAN}, fans AS (SELECT DISTINCT app_id, author_steamid FROM clean WHERE lower(recommended) = 'true'),
n AS (SELECT app_id, count(*) AS fans FROM fans GROUP BY 1),
pairs AS (SELECT a.app_id, b.app_id AS similar_app_id, count(*) AS shared_fans
          FROM fans a JOIN fans b ON a.author_steamid = b.author_steamid AND a.app_id <> b.app_id GROUP BY 1, 2),
rated AS (SELECT p.*, shared_fans / (x.fans + y.fans - shared_fans) AS similarity
          FROM pairs p JOIN n x ON x.app_id = p.app_id JOIN n y ON y.app_id = p.similar_app_id)"""

SIMILAR_GAMES_SQL = f"""
WITH {_RATED}
SELECT app_id, row_number() OVER (PARTITION BY app_id ORDER BY similarity DESC, similar_app_id) AS rank,
       similar_app_id, shared_fans, similarity FROM rated QUALIFY rank <= 10
"""

EXPLAIN_SQL = f"""
WITH {_RATED}, listed AS (
  SELECT DISTINCT u.author_steamid, g.app_id FROM (SELECT user, unnest(recommendations).item AS item FROM stored_recs) r
  JOIN model_users u ON u.author_index = r.user JOIN model_games g ON g.app_index = r.item)
SELECT l.author_steamid, l.app_id, r.similar_app_id AS because_app_id, r.shared_fans, r.similarity
FROM listed l LEFT JOIN (SELECT f.author_steamid, r.* FROM rated r JOIN fans f ON f.app_id = r.similar_app_id) r
     ON r.author_steamid = l.author_steamid AND r.app_id = l.app_id
QUALIFY row_number() OVER (PARTITION BY l.author_steamid, l.app_id ORDER BY r.similarity DESC NULLS LAST, r.similar_app_id) = 1
"""

EVERY_AUTHOR_SQL = f"""
WITH {q.CLEAN}, reviewed AS (SELECT DISTINCT author_steamid, app_id FROM clean),
popular AS (SELECT app_id, count(*) AS n FROM clean GROUP BY 1),
recs AS (SELECT user, generate_subscripts(recommendations, 1) AS place, unnest(recommendations).item AS item FROM stored_recs),
listed AS (SELECT u.author_steamid, g.app_id, min(place) AS place FROM recs
           JOIN model_users u ON u.author_index = recs.user JOIN model_games g ON g.app_index = recs.item GROUP BY 1, 2),
options AS (
  SELECT author_steamid, app_id, 0 AS kind, place AS rank_by FROM listed
  UNION ALL
  SELECT a.author_steamid, p.app_id, 1, -n FROM (SELECT DISTINCT author_steamid FROM clean) a, popular p
  WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.author_steamid = a.author_steamid AND l.app_id = p.app_id)),
fresh AS (SELECT o.* FROM options o WHERE author_steamid IN (SELECT author_steamid FROM clean)
          AND NOT EXISTS (SELECT 1 FROM reviewed r WHERE r.author_steamid = o.author_steamid AND r.app_id = o.app_id))
SELECT author_steamid, row_number() OVER (PARTITION BY author_steamid ORDER BY kind, rank_by, app_id) AS rank,
       app_id, CASE kind WHEN 0 THEN 'model' ELSE 'popular' END AS source FROM fresh QUALIFY rank <= 10
"""

VOTE_AGREEMENT_SQL = f"""
WITH scores AS (SELECT DISTINCT review_id, timestamp_updated, sentiment_score FROM scored_versions),
votes AS (SELECT DISTINCT review_id, timestamp_updated, app_id, {q.boolean('recommended')} AS vote FROM raw_reviews),
met AS (SELECT app_id, (sentiment_score > 0.6) = vote AS agrees FROM scores JOIN votes USING (review_id, timestamp_updated)
        WHERE vote IS NOT NULL AND sentiment_score IS NOT NULL AND NOT isnan(sentiment_score))
SELECT app_id, count(*) AS scored_reviews, count_if(agrees) AS agreeing_reviews, count_if(agrees) / count(*) AS agreement
FROM met GROUP BY app_id
"""

PRAISE_SQL = f"""
WITH {q.CLEAN}, voted AS (SELECT app_id, {q.boolean('recommended')} AS vote, {q.normalized('review')} AS text FROM clean),
totals AS (SELECT app_id, count_if(vote) AS all_yes, count_if(NOT vote) AS all_no FROM voted GROUP BY 1
           HAVING count(vote) >= 10 AND all_yes > 0 AND all_no > 0),
words AS (SELECT app_id, vote, unnest(list_distinct(string_split_regex(text, '[ \\t\\n\\r\\f\\v]+'))) AS word FROM voted WHERE vote IS NOT NULL),
counts AS (SELECT app_id, word, count_if(vote) AS yes, count_if(NOT vote) AS no FROM words WHERE word <> '' GROUP BY 1, 2),
leads AS (SELECT *, yes::HUGEINT * all_no - no::HUGEINT * all_yes AS lead FROM counts JOIN totals USING (app_id))
SELECT app_id, CASE WHEN lead > 0 THEN 'praise' ELSE 'complaint' END AS side,
       row_number() OVER (PARTITION BY app_id, lead > 0 ORDER BY abs(lead) DESC, word) AS rank,
       word, yes / all_yes AS true_share, no / all_no AS false_share
FROM leads WHERE lead <> 0 QUALIFY rank <= 10
"""
