"""The two sentiment scoring paths: native lexicon expressions and batch model inference."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.sentiment import DEFAULT_LEXICON, score_sentiment, score_with_model

TEXTS = [
    "Great fun, love it!",
    "boring and BUGGY... refund",
    None,
    "\t",
    " ",
    "plain words only",
    "great " * 200 + "awful",
]


def frame(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "id int, review string")


def test_native_and_model_paths_agree(spark):
    native = {r.id: r.sentiment_score for r in score_sentiment(frame(spark)).collect()}
    udf = {r.id: r.sentiment_score for r in score_with_model(frame(spark), lambda: DEFAULT_LEXICON).collect()}
    assert native.keys() == udf.keys()
    for k in native:
        assert native[k] == pytest.approx(udf[k])
    assert native[2] == native[3] == native[4] == 0.5
    assert native[0] > 0.5 > native[1]


def test_the_whole_text_counts(spark):
    df = spark.createDataFrame([(1, "a " * 5000 + " awful"), (2, "a " * 5000 + " great")], "id int, review string")
    got = [r.sentiment_score for r in score_sentiment(df).orderBy("id").collect()]
    assert got[0] < 0.5 < got[1]


def test_a_model_with_an_input_limit_scores_every_chunk(spark):
    df = spark.createDataFrame([(1, "great " * 100 + "awful " * 100)], "id int, review string")
    score = score_with_model(df, lambda: DEFAULT_LEXICON, max_chars=64).first().sentiment_score
    whole = score_sentiment(df).first().sentiment_score
    assert 0.3 < score < 0.7 and 0.3 < whole < 0.7


def test_a_failing_row_gets_the_neutral_score_alone(spark):
    def factory():
        def model(texts):
            if any("explode" in t for t in texts):
                raise RuntimeError("made-up model failure")
            return [{"positive": 0.9} for _ in texts]

        return model

    df = spark.createDataFrame([(1, "fine"), (2, "explode"), (3, "also fine")], "id int, review string")
    got = {r.id: r.sentiment_score for r in score_with_model(df.coalesce(1), factory).collect()}
    assert got == {1: 0.9, 2: 0.5, 3: 0.9}


def test_lexicon_plan_stays_in_the_jvm(spark, capsys):
    score_sentiment(frame(spark)).select(F.col("sentiment_score")).explain()
    assert "Python" not in capsys.readouterr().out
