"""Documents whose other columns have names that the operators use themselves."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from reviewlens.llm.mixing import mixed_documents
from reviewlens.llm.url_filter import filter_urls


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, "some words", "ab"[i % 2], i, i, i, i) for i in range(20)], "doc_id long, text string, source string, _copies long, _copy long, row long, _id long")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert all(r.doc_id == r["_copies"] == r["_copy"] == r["row"] == r["_id"] for r in mixed.collect())


def test_many_listed_hosts(spark):
    """A hundred thousand listed hosts take seconds: every other page is on one of them."""
    listed = spark.range(100_000).select(F.concat(F.lit("h"), "id", F.lit(".org")).alias("host"), F.lit("/").alias("path"), F.lit("block").alias("verdict"))
    pages = spark.range(1000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h"), F.col("id") * 200, F.lit(".org/x")).alias("url"))
    began = time.time()
    found = {r.page_id: r.verdict for r in filter_urls(pages, listed).collect()}
    assert found == {i: "block" if i < 500 else "allow" for i in range(1000)}
    assert time.time() - began < 60
