"""From raw documents to tokens: filter, deduplicate, cut repeats, mix sources and encode.

Each stage takes ``(spark, docs, data_dir)`` and works on everything its predecessor kept; all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bpe import encode_documents, read_ranks
from reviewlens.llm.mixing import mixed_documents
from reviewlens.llm.near_dedup import near_duplicates
from reviewlens.llm.quality_rules import good_documents
from reviewlens.llm.substring_dedup import without_repeats
from reviewlens.sources.tables import read_table
from reviewlens.workspace import Workspace

RANKS = "byte_bpe_multi_50k.tiktoken"


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest doc_id.

    Groups are made of numbered rows, so rows that share a doc_id or have none are members too.  The
    numbers are stored, as they could change when the rows are read again.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row"))
    rows = Workspace.create(spark, "one-of-each").write(numbered, "rows")
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("number"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number")
    kept = groups.join(rows.select("number", "row.doc_id"), "number").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(kept.select("first.number"), "number", "left_semi").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once; ``n_chars`` follows the text."""
    kept = without_repeats(docs)
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns if c != "text"}
    columns |= {"text": F.col("kept_text")}
    if "n_chars" in columns:
        changed = F.when(F.col("n_removed") > 0, F.length("kept_text").cast(docs.schema["n_chars"].dataType))
        columns["n_chars"] = F.coalesce(changed, columns["n_chars"])
    return kept.select(*[columns[c].alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's share asks for."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS)))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored and read again by the next."""
    ws = Workspace.create(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = ws.write(stage(spark, docs, data_dir), f"{number}-{name.replace(' ', '-')}")
    return docs
