"""Jobs of ``(spark, data_dir)`` that run the operators over the stored tables and return digests.

Digest columns make whole results comparable: the texts, ids and conversations themselves come
from the operators.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bpe import SPLIT, read_ranks, round_trips
from reviewlens.llm.language_id import identify_languages
from reviewlens.llm.language_scoring import score_texts
from reviewlens.llm.mixing import mix_sources
from reviewlens.llm.near_dedup import NearDedup, near_duplicates
from reviewlens.llm.phrases import collocations
from reviewlens.llm.quality_classifier import score_quality
from reviewlens.llm.quality_rules import fit_votes, judged, measured
from reviewlens.llm.substring_dedup import SubstringDedup, without_repeats
from reviewlens.llm.url_filter import filter_urls
from reviewlens.llm.vector_dedup import near_vectors
from reviewlens.sources.tables import read_table
from reviewlens.workspace import Workspace

RANKS = "byte_bpe_multi_50k.tiktoken"
LEAST_QUALITY = 0.3
#: Host, beginning of the path, and what becomes of the URLs below.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def fold(of: int) -> Column:
    """Which of ``of`` folds a document is in, by its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(of))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), NearDedup(shingle=2))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_quality(documents, read_table(spark, data_dir, "labels"), fold(5) != 0)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 35-word windows that occur more than once."""
    kept = without_repeats(read_table(spark, data_dir, "documents"), SubstringDedup(window=35))
    spaced = F.regexp_replace(F.btrim(F.coalesce("kept_text", F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+", " ")
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2(spaced.cast("binary"), 256).alias("kept_sha256"))


def token_round_trips(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    return round_trips(read_table(spark, data_dir, "documents"), ranks)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the weighed rules keep it."""
    found = measured(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    stored = Workspace.create(spark, "quality-rules").write(found.withColumn("row", F.struct("row.doc_id")), "measures")
    verdicts = judged(stored, fit_votes(stored))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("row.doc_id", *measures, "base_failed", "kept", "good_probability")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(read_table(spark, data_dir, "pages"), listed)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings at a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    found = identify_languages(read_table(spark, data_dir, "documents"), fold(3) != 1)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's best phrases of two to four words."""
    return collocations(read_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How probable every document is, learned from nine of ten folds."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS))
    found = score_texts(read_table(spark, data_dir, "documents"), fold(10) != 0, ranks, SPLIT)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
