"""Stage three of the batch job and the explicit-model evaluations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import encoding, recommend
from reviewlens.plans import encoding_jobs, inputs
from reviewlens.workspace import Workspace

log = logging.getLogger(__name__)


def train_als_implicit_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit model on the review ratings; each user's ten best games.

    Stores the index maps and ratings, the model factors, the hold-out RMSE with the run
    parameters, and the per-user top-10 table, which it returns.
    """
    ws = Workspace.create(spark, "train_als_implicit_stage")
    ratings = ws.write(encoding_jobs.implicit_ratings_table(inputs.clean_rows(spark, data_dir), ws), "ratings")
    triples = ratings.select("user", "item", "rating")
    train, test = triples.randomSplit([0.8, 0.2], 42)
    rank, max_iter, reg = 10, 10, 0.1
    model = recommend.fit_als_implicit(train, rank=rank, max_iter=max_iter, reg=reg, alpha=1.0)
    rmse = recommend.evaluate_rmse(recommend.predict_ratings(model, test))
    metrics = ws.write(recommend.training_metrics(rank, max_iter, reg, rmse, train, test), "metrics")
    log.info("implicit model: %s", metrics.first())
    recommend.save_model(model, ws.path("model"))
    return ws.write(recommend.recommend_top_k(model, 10), "user_recs")


def explicit_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE of the explicit model on a keyed 80/20 split, beside the mean predictor's."""
    ws = Workspace.create(spark, "explicit_holdout_rmse")
    ratings = ws.write(encoding_jobs.explicit_ratings_table(inputs.clean_rows(spark, data_dir), ws), "ratings")
    train, test = encoding.split_ratings(ratings, (0.8, 0.2), 42, key="review_id")
    model = recommend.fit_als_explicit(train.select("user", "item", "rating"), rank=15, max_iter=10, reg=0.1)
    scored = ws.write(recommend.predict_ratings(model, test), "scored_test")
    rmse = recommend.evaluate_rmse(scored)
    base = recommend.baseline_rmse(train, scored)
    return rmse.select(
        "rmse", base.select("baseline_rmse").scalar().alias("baseline_rmse"), F.col("scored").alias("test_pairs_scored")
    )


def als_tuning_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold mean RMSE of the explicit model over the default parameter grid."""
    ws = Workspace.create(spark, "als_tuning_cv")
    ratings = ws.write(encoding_jobs.explicit_ratings_table(inputs.clean_rows(spark, data_dir), ws), "ratings")
    results = recommend.tune_als(ratings.select("user", "item", "rating"), folds=3)
    table = spark.createDataFrame(
        [(r["rank"], r["max_iter"], r["reg_param"], r["folds"], r["mean_rmse"]) for r in results],
        "rank int, max_iter int, reg_param double, folds int, mean_rmse double",
    )
    return ws.write(table, "cv_results")
