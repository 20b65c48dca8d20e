"""The corpus pipeline keeps the columns of its input up to the last stage."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns, name
        docs = spark.createDataFrame(found.collect(), docs.schema)
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == sizes[4]


def test_one_copy_of_a_repeated_document_keeps_its_text(spark):
    # Made-up texts of 60 words: delivered twice under one id, without ids, and under two ids.
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("one", "none", "two")]
    rows = [(7, texts[0]), (7, texts[0]), (None, texts[1]), (None, texts[1]), (9, texts[2]), (8, texts[2]), (None, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    found = corpus_pipeline.cut_repeats(spark, kept, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, texts[1]), (7, texts[0]), (8, texts[2])]
