"""Sentiment scoring and per-game sentiment summaries.

Scoring reads the whole raw review text and returns the positive-class probability.  Null or
blank text, a missing positive label and a per-row model error give the neutral score 0.5.

Two scorers follow these rules:

* :class:`Lexicon` counts positive and negative words with native column expressions, so the
  whole scoring stage stays in generated JVM code;
* :func:`score_with_model` runs a caller's model in an iterator pandas UDF: the model is built
  once per task and called on Arrow batches, never once per row.  A model with an input limit
  scores every consecutive chunk of the text, and chunk scores are combined by length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEUTRAL = 0.5
POSITIVE_THRESHOLD = 0.6

# Blank means only white space: the Unicode White_Space set plus the ASCII separators
# U+001C..U+001F, the characters a Python ``str.strip()`` removes.
_BLANK = r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]*$"
_PY_BLANK = re.compile(r"^[\s\x1c-\x1f]*$")
_PY_WORD = re.compile(r"[a-z0-9_]+")


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(_BLANK)


@dataclass(frozen=True)
class Lexicon:
    """A word-count scorer: score = (p + 1) / (p + n + 2) from positive and negative matches.

    Words match whole words of the lower-cased text.  This is a transparent stand-in for a
    trained classifier; it is deterministic and needs no model files.
    """

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    def _pattern(self, words: Sequence[str]) -> str:
        # A whole word: not preceded or followed by an ASCII letter, digit or underscore.
        return r"(?<![a-z0-9_])(" + "|".join(re.escape(w) for w in words) + r")(?![a-z0-9_])"

    def column(self, text: Column) -> Column:
        """The score of ``text`` (already cut to length) as a native expression.

        Words are maximal runs of ASCII letters, digits and underscores of the lower-cased
        text; every other character separates words.  Each polarity is one regular-expression
        scan, evaluated in generated JVM code.
        """
        low = F.lower(text)
        p = F.regexp_count(low, F.lit(self._pattern(self.positive)))
        n = F.regexp_count(low, F.lit(self._pattern(self.negative)))
        return (p + 1).cast("double") / (p + n + 2)

    def __call__(self, texts: Sequence[str]) -> list[dict[str, float]]:
        """The same scores in Python, in the model protocol of :func:`score_with_model`."""
        pos, neg = set(self.positive), set(self.negative)
        out = []
        for t in texts:
            words = _PY_WORD.findall(t.lower())
            p = sum(w in pos for w in words)
            n = sum(w in neg for w in words)
            s = (p + 1) / (p + n + 2)
            out.append({"POSITIVE": s, "NEGATIVE": 1.0 - s})
        return out


# A small English lexicon of common game-review sentiment words; our own default.
DEFAULT_LEXICON = Lexicon(
    positive=(
        "addictive", "amazing", "awesome", "beautiful", "best", "brilliant", "charming", "enjoyed",
        "excellent", "fun", "great", "love", "masterpiece", "polished", "recommend", "relaxing",
        "satisfying", "smooth", "worth",
    ),
    negative=(
        "abandoned", "awful", "bad", "boring", "broken", "buggy", "clunky", "crash", "disappointing",
        "frustrating", "grindy", "hate", "laggy", "overpriced", "refund", "repetitive", "scam",
        "terrible", "unplayable", "waste", "worst",
    ),
)


def score_sentiment(
    df: DataFrame,
    scorer: Lexicon = DEFAULT_LEXICON,
    col: str = "review",
    neutral: float = NEUTRAL,
    out: str = "sentiment_score",
) -> DataFrame:
    """Add ``out``, the lexicon score of the whole text in ``col``."""
    score = F.when(is_blank(F.col(col)), F.lit(neutral)).otherwise(scorer.column(F.col(col)))
    return df.withColumn(out, score)


ModelFactory = Callable[[], Callable[[list[str]], Sequence[Mapping[str, float]]]]


def _chunks(text: str, max_chars: int | None) -> list[str]:
    if not max_chars or len(text) <= max_chars:
        return [text]
    return [text[i : i + max_chars] for i in range(0, len(text), max_chars)]


def score_with_model(
    df: DataFrame,
    model_factory: ModelFactory,
    col: str = "review",
    max_chars: int | None = None,
    neutral: float = NEUTRAL,
    positive_label: str = "POSITIVE",
    out: str = "sentiment_score",
) -> DataFrame:
    """Add ``out`` from a caller's classifier, run as batch inference on the executors.

    ``model_factory()`` builds the classifier once per task; the classifier takes a list of
    texts and returns, for each, a mapping from label to probability.  The positive label is
    matched ignoring case.  ``max_chars`` is the model's input limit: a longer text is scored
    as consecutive chunks of at most that many characters and the chunk scores are averaged,
    weighted by chunk length, so the whole text counts.  If a batch fails, its texts are
    retried one by one so only the failing rows get ``neutral``.  A failure to build the model
    fails the job.  Arrow batch size follows ``spark.sql.execution.arrow.maxRecordsPerBatch``.
    """
    wanted = positive_label.lower()

    def positive_score(result: Mapping[str, float] | None) -> float | None:
        if not result:
            return None
        for label, value in result.items():
            if str(label).lower() == wanted and value is not None:
                return float(value)
        return None

    def run(model, texts: list[str]) -> list[float | None]:
        try:
            results = list(model(texts))
            if len(results) != len(texts):
                raise ValueError("model returned a different number of results")
            return [positive_score(r) for r in results]
        except Exception:
            out_scores = []
            for t in texts:
                try:
                    out_scores.append(positive_score(list(model([t]))[0]))
                except Exception:
                    out_scores.append(None)
            return out_scores

    @F.pandas_udf("double")
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = model_factory()
        for texts in batches:
            scores = [neutral] * len(texts)
            owners, pieces = [], []
            for i, t in enumerate(texts):
                if isinstance(t, str) and not _PY_BLANK.match(t):
                    for piece in _chunks(t, max_chars):
                        owners.append(i)
                        pieces.append(piece)
            if pieces:
                piece_scores = run(model, pieces)
                parts: dict[int, list[tuple[float | None, int]]] = {}
                for i, piece, sc in zip(owners, pieces, piece_scores):
                    parts.setdefault(i, []).append((sc, len(piece)))
                for i, chunk_scores in parts.items():
                    if any(sc is None for sc, _ in chunk_scores):
                        scores[i] = neutral
                    elif len(chunk_scores) == 1:
                        scores[i] = chunk_scores[0][0]
                    else:
                        scores[i] = sum(sc * n for sc, n in chunk_scores) / sum(n for _, n in chunk_scores)
            yield pd.Series(scores, dtype="float64")

    return df.withColumn(out, infer(F.col(col)))


def label_sentiment(
    df: DataFrame,
    threshold: float = POSITIVE_THRESHOLD,
    score_col: str = "sentiment_score",
    out: str = "derived_label",
) -> DataFrame:
    """Add ``out``: 'POSITIVE' when the score is strictly above ``threshold``, else 'NEGATIVE'.

    A null score is 'NEGATIVE', so the label agrees with :func:`summarize_scores`.
    """
    positive = F.coalesce(F.col(score_col) > F.lit(threshold), F.lit(False))
    return df.withColumn(out, F.when(positive, F.lit("POSITIVE")).otherwise(F.lit("NEGATIVE")))


def summarize_scores(scored: DataFrame, threshold: float = POSITIVE_THRESHOLD, key: str = "app_id") -> DataFrame:
    """Per game: mean of non-null scores, rows, and the share of rows scored above ``threshold``.

    Partial aggregation runs before the shuffle, so a game holding a large share of the reviews
    costs one partial row per task, not a hot task.
    """
    positive = F.coalesce(F.col("sentiment_score") > F.lit(threshold), F.lit(False))
    return scored.groupBy(key).agg(
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.count(F.lit(1)).alias("review_count"),
        (F.count_if(positive) / F.count(F.lit(1))).alias("positive_ratio"),
    )


def summarize_labels(labeled: DataFrame, positive_label: str = "POSITIVE") -> DataFrame:
    """Per (game, title): mean score, totals, positive and negative counts and percentages.

    Only the exact label counts as positive; every other label, null included, is negative.
    """
    is_pos = F.coalesce(F.col("sentiment_label") == F.lit(positive_label), F.lit(False))
    agg = labeled.groupBy("app_id", "app_name").agg(
        F.avg("sentiment_score").alias("avg_sentiment_score"),
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(is_pos).alias("positive_reviews"),
    )
    return (
        agg.withColumn("negative_reviews", F.col("total_reviews") - F.col("positive_reviews"))
        .withColumn("percent_positive", F.lit(100.0) * F.col("positive_reviews") / F.col("total_reviews"))
        .withColumn("percent_negative", F.lit(100.0) * F.col("negative_reviews") / F.col("total_reviews"))
    )


def label_accuracy(
    scored: DataFrame, vote_col: str = "vote", threshold: float = POSITIVE_THRESHOLD
) -> DataFrame:
    """How well scores predict a boolean vote: one row of ``reviews``, ``accuracy`` and
    ``majority_accuracy`` (the share of the commoner vote, the accuracy of always guessing it).

    A review is predicted positive when its score is strictly above ``threshold``; rows with a
    null vote are left out.
    """
    voted = scored.where(F.col(vote_col).isNotNull())
    predicted = F.coalesce(F.col("sentiment_score") > F.lit(threshold), F.lit(False))
    agg = voted.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(predicted == F.col(vote_col)).alias("_hits"),
        F.count_if(F.col(vote_col)).alias("_yes"),
    )
    majority = F.greatest(F.col("_yes"), F.col("reviews") - F.col("_yes"))
    return agg.select(
        "reviews",
        F.try_divide(F.col("_hits").cast("double"), F.col("reviews")).alias("accuracy"),
        F.try_divide(majority.cast("double"), F.col("reviews")).alias("majority_accuracy"),
    )


def sentiment_metrics(scored: DataFrame) -> DataFrame:
    """Run metrics: rows processed, mean score over reviews, distinct games (null counts)."""
    return scored.agg(
        F.count(F.lit(1)).alias("total_reviews_processed"),
        F.avg("sentiment_score").alias("average_sentiment_score"),
        (F.count_distinct("app_id") + F.max(F.col("app_id").isNull().cast("int"))).cast("bigint").alias("unique_games"),
    )
