"""Text quality by weak supervision: rules vote or abstain, and their votes are weighed.

Each rule looks at one measure of a text and votes "good", "bad" or not at all.  How reliable a
vote is isn't set by hand: expectation-maximisation estimates, for good and for bad texts, how
often each rule votes what, from the counts of all vote patterns.  A text is kept if its posterior
probability of being good reaches one half.  Everything runs as Spark SQL expressions; only the
counts of vote patterns, at most three to the power of the number of rules, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.workspace import Workspace, workspace_for

BREAKS = " \t\n\x0b\f\r"
SYMBOLS, CRIES = r"[#*$%&|<>]", "[!?]"
PLAIN = r"^[\p{L}\p{M}\p{N}'’-]++[.,;:!?]?$"
#: Two characters or more, of which one is a capital and none a small letter.
CAPITALS = r"^(?=\P{Lu}*+\p{Lu})\P{Ll}{2,}+$"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: What the estimate starts from, and is held near with a tenth of the weight of all texts: the
#: chances of a vote "bad", none and "good" for bad and for good texts, and the share of good ones.
#: A bad text usually fails one rule and passes the others, a good one hardly ever fails any.
BAD_VOTES, GOOD_VOTES = (0.30, 0.40, 0.30), (0.002, 0.499, 0.499)
PRIOR_WEIGHT, GOOD_SHARE = 0.1, 0.85
ROUNDS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def window_hashes(words: Column, window: int) -> Column:
    """A hash of each ``window`` consecutive words, of which there must be that many or more.

    Hashes of shorter windows are joined in pairs until they span the whole window.
    """

    def joined(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda x, y: F.xxhash64(x, y)))

    hashes, width = F.transform(words, lambda x: F.xxhash64(x)) if window == 1 else words, 1
    while width < window:
        step = min(width, window - width)
        hashes, width = joined(hashes, step), width + step
    return F.slice(hashes, 1, F.size(words) - (window - 1))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many of ``words`` lie in windows that occur twice or more, the first occurrence included."""

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(
            ranked,
            lambda s: F.filter(s, lambda e, i: e.h.eqNullSafe(F.get(s, i - 1).h) | e.h.eqNullSafe(F.get(s, i + 1).h)),
        )
        start = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(
            F.sort_array(F.transform(repeats, lambda e: e.i)),
            start,
            lambda acc, i: F.struct(i.alias("last"), (acc.total + F.least(F.lit(window), i - acc.last)).alias("total")),
            lambda acc: acc.total,
        )

    def of(all_words: Column) -> Column:
        hashes = window_hashes(all_words, window)
        some = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
        return F.when(F.size(all_words) > window, some).otherwise(F.lit(0))

    return let(words, of)


def _measures(text: Column) -> Column:
    """All measures of a text as one struct."""
    bare = F.btrim(text, F.lit(BREAKS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BREAKS)) != "")

    def number_of(chars: str) -> Column:
        return F.regexp_count(text, F.lit(chars)).cast("long")

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
            number_of(SYMBOLS).alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
            F.size(F.filter(w, lambda x: x.rlike(CAPITALS))).cast("long").alias("n_capital_words"),
            F.size(F.filter(w, lambda x: x.rlike(PLAIN))).cast("long").alias("n_plain_words"),
            number_of(CRIES).alias("n_cries"),
            F.size(lines).cast("long").alias("n_lines"),
        )

    return let(words, of_words)


def _votes() -> dict[str, Column]:
    """-1 (bad), 0 (abstains) or 1 (good) by each rule."""
    n = F.greatest(F.col("n_words"), F.lit(1))

    def unless(share: Column, bad_from: float) -> Column:
        return F.when(share >= bad_from, -1).otherwise(0)

    mean, plain = F.col("word_chars") / n, F.col("n_plain_words") / n
    return {
        "symbols": unless(F.col("n_symbols") / n, 0.1),
        "capitals": unless(F.col("n_capital_words") / n, 0.25),
        "cries": unless(F.col("n_cries") / n, 0.15),
        "lines": unless(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), 0.3),
        "repeats": unless(F.col("n_repeat_words") / n, 0.1),
        "variety": unless(1 - F.col("n_distinct_words") / n, 0.9),
        "plain": F.when(F.col("n_words") == 0, 0).when(plain >= 0.9, 1).when(plain <= 0.7, -1).otherwise(0),
        "length": F.when(F.col("n_words") == 0, 0).when(mean.between(1.5, 14), 0).otherwise(-1),
    }


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), the measures of the whole text, and ``base_failed``.

    A null text measures as an empty one.
    """
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    found = docs.select(F.struct("*").alias("row"), _measures(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("m"))
    return found.select("row", "m.*").withColumn("base_failed", base)


def fit_votes(measures: DataFrame) -> tuple[float, dict[str, tuple[float, float, float]]]:
    """Log odds of a good text, and what each rule's vote (bad, none, good) adds to them."""
    votes = _votes()
    counts = measures.where("not base_failed").select(*[v.alias(k) for k, v in votes.items()]).groupBy(*votes).count().collect()
    patterns = [([r[k] + 1 for k in votes], r["count"]) for r in sorted(counts, key=str)]
    total = sum(n for _, n in patterns)
    held = PRIOR_WEIGHT * total + 1
    share, tables = GOOD_SHARE, [(list(BAD_VOTES), list(GOOD_VOTES)) for _ in votes]
    for _ in range(ROUNDS):
        good_sum = held * GOOD_SHARE
        sums = [([held * (1 - GOOD_SHARE) * p for p in BAD_VOTES], [held * GOOD_SHARE * p for p in GOOD_VOTES]) for _ in votes]
        for pattern, n in patterns:
            odds = math.log(share / (1 - share)) + sum(math.log(t[1][v] / t[0][v]) for t, v in zip(tables, pattern))
            good = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            good_sum += n * good
            for s, v in zip(sums, pattern):
                s[0][v] += n * (1 - good)
                s[1][v] += n * good
        share = good_sum / (total + held)
        tables = [tuple([x / sum(side) for x in side] for side in s) for s in sums]
    weights = {k: tuple(math.log(g / b) for b, g in zip(*t)) for k, t in zip(votes, tables)}
    return math.log(share / (1 - share)), weights


def judged(measures: DataFrame, model: tuple[float, dict[str, tuple[float, float, float]]]) -> DataFrame:
    """``measures`` with ``good_probability`` and ``kept``; a text that fails the base rules is never kept."""
    odds, weights = model
    votes = _votes()
    total = F.lit(odds)
    for name, (bad, none, good) in weights.items():
        total = total + F.when(votes[name] < 0, bad).when(votes[name] > 0, good).otherwise(none)
    return measures.withColumn("good_probability", 1 / (1 + F.exp(-total))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5)
    )


def good_documents(docs: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns, repeated rows included.

    The measures are stored beside the rows, as the estimate and the verdict both read them.
    """
    found = workspace_for(docs, "quality-rules", workspace).write(measured(docs), "measures")
    return judged(found, fit_votes(found)).where("kept").select("row.*")
