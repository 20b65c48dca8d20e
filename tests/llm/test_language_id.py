"""Letters of all planes, and how often texts are shuffled."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.language_id import calibrated, identify_languages
from reviewlens.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string"


def test_letters_beyond_the_first_plane(spark):
    """Made-up texts; U+2000B, U+10000 and U+30001 are letters, U+1F600 is none."""
    letters = ["\U0002000b", "\U00010000", "\U00030001"]
    rows = [(i, letter * 9, name) for i, (letter, name) in enumerate(zip(letters * 4, "xyz" * 4))]
    rows += [(100, letters[0] * 5, None), (101, "\U0001f600", None), (102, None, None)]
    found = {r.doc_id: r.lang_pred for r in identify_languages(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()}
    assert (found[0], found[1], found[2], found[100], found[101], found[102]) == ("x", "y", "z", "x", "und", "und")


def test_texts_are_shuffled_once(spark, data_root, monkeypatch):
    plans = []

    def spy(self, df: DataFrame, name: str, partition_by=None, write=Workspace.write):
        plans.append(df._jdf.queryExecution().executedPlan().toString()) if name == "scores" else None
        return write(self, df, name, partition_by)

    monkeypatch.setattr(Workspace, "write", spy)
    with_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        identify_languages(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"), F.lit(True)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", with_aqe)
    assert "ReusedExchange" in plans[0]


def test_all_texts_count_for_the_calibration(spark):
    """Made-up means of 9,000 texts, with copies, compared with the quantiles and the loss of all of them."""
    draw = np.random.default_rng(4)
    means = np.round(draw.normal(-3, 0.7, (9000, 2)), 2)
    truth = np.where(draw.random(9000) < 0.8, means.argmax(axis=1), 1 - means.argmax(axis=1))
    rows = [("xy"[t], True, m) for t, m in zip(truth.tolist(), means.tolist())] + [("x", False, [-99.0, 0.0]), (None, True, [-99.0, 0.0]), ("y", True, None)]
    scored = spark.createDataFrame(rows, "lang string, learned boolean, means array<double>")
    sharpness, least = calibrated(scored, ["x", "y"], Workspace.create(spark, "calibration"))
    lead = means[np.arange(9000), truth] - means[np.arange(9000), 1 - truth]
    assert sharpness == min((2.0**k for k in range(9)), key=lambda k: np.log1p(np.exp(-k * lead)).mean())
    for i, lang in enumerate("xy"):
        assert least[lang] == pytest.approx(np.quantile(means[truth == i, i], 0.001) - 0.5)
