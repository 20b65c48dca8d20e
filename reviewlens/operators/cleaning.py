"""Cleaning the raw review export.

Three cleaning profiles share the same building blocks:

* ``standard`` keeps all 22 raw string columns of English reviews with an id, a game and an
  author, and adds ``review_clean`` (lower-cased, punctuation replaced by spaces);
* ``core`` validates the required columns and emits five typed columns;
* ``typed`` emits eighteen cast and renamed columns.

None of them shuffles: each is a chain of projections and filters that Catalyst pushes into
the scan (``PushedFilters`` on the key and language columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import (
    exact_true,
    normalize_text,
    parse_bool,
    parse_double,
    parse_epoch,
    parse_int,
    parse_long,
    strip_punctuation,
)
from reviewlens.schemas import CORE_KEYS, CORE_REQUIRED, INTERACTION_COLUMNS, STANDARD_KEYS

PROFILES = ("standard", "core", "typed")


def flatten_column_names(df: DataFrame) -> DataFrame:
    """Rename dotted export names such as ``author.steamid`` to ``author_steamid``."""
    return df.toDF(*[c.replace(".", "_") for c in df.columns])


def require_columns(df: DataFrame, cols: list[str] = CORE_REQUIRED) -> DataFrame:
    """Pass ``df`` through, or raise naming every missing column."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def drop_null_keys(df: DataFrame, cols: list[str] = STANDARD_KEYS) -> DataFrame:
    """Keep rows whose key columns are all present; blank text counts as present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_language(df: DataFrame, language: str = "english", col: str = "language") -> DataFrame:
    """Keep rows whose language equals ``language`` exactly; every row if the column is absent."""
    if col not in df.columns:
        return df
    return df.where(F.col(col) == F.lit(language))


def add_normalized_text(df: DataFrame, col: str = "review", out: str = "review_clean") -> DataFrame:
    """Add ``out``: lower-cased, trimmed, each punctuation character replaced by one space."""
    return df.withColumn(out, normalize_text(col))


def add_stripped_text(df: DataFrame, col: str = "review", out: str = "review_clean") -> DataFrame:
    """Add ``out``: punctuation deleted, then trimmed; case kept."""
    return df.withColumn(out, strip_punctuation(col))


def project_core(df: DataFrame) -> DataFrame:
    """The five columns of the core profile."""
    return df.select(
        parse_int("app_id").alias("app_id"),
        F.col("review").alias("review_text"),
        F.col("review_clean"),
        parse_bool("recommended").alias("recommended"),
        F.col("language"),
    )


def project_typed(df: DataFrame) -> DataFrame:
    """The eighteen cast and renamed columns of the typed profile (playtimes truncate to int)."""
    return df.select(
        parse_int("app_id").alias("app_id"),
        F.col("author_steamid").alias("user_id"),
        F.col("review").alias("review_text"),
        F.col("review_clean"),
        parse_bool("recommended").alias("recommended"),
        parse_int("votes_helpful").alias("votes_helpful"),
        parse_int("votes_funny").alias("votes_funny"),
        parse_double("weighted_vote_score").alias("weighted_vote_score"),
        parse_int("comment_count").alias("comment_count"),
        parse_bool("steam_purchase").alias("steam_purchase"),
        parse_bool("received_for_free").alias("received_for_free"),
        parse_bool("written_during_early_access").alias("written_during_early_access"),
        parse_int("author_num_games_owned").alias("user_games_owned"),
        parse_int("author_num_reviews").alias("user_reviews_count"),
        parse_int("author_playtime_forever").alias("playtime_forever"),
        parse_int("author_playtime_last_two_weeks").alias("playtime_recent"),
        parse_int("author_playtime_at_review").alias("playtime_at_review"),
        parse_long("author_last_played").alias("last_played_timestamp"),
    )


# Columns the power-user recommender reads as numbers.
PLAYTIME_COLUMNS = ["author_playtime_forever", "author_playtime_at_review", "author_playtime_last_two_weeks"]
COUNTER_COLUMNS = ["votes_helpful", "votes_funny", "author_num_games_owned", "author_num_reviews"]


def coerce_types(df: DataFrame) -> DataFrame:
    """Cast in place: the three playtimes to double, four counters to int, and ``recommended``
    to a boolean that is true only for the exact text 'True' (so a null vote becomes false)."""
    casts = {c: parse_double(c) for c in PLAYTIME_COLUMNS if c in df.columns}
    casts.update({c: parse_int(c) for c in COUNTER_COLUMNS if c in df.columns})
    if "recommended" in df.columns:
        casts["recommended"] = exact_true("recommended")
    return df.withColumns(casts)


def project_interactions(df: DataFrame) -> DataFrame:
    """The interaction columns of the power-user recommender.

    Playtime is read as a double; ``recommended`` is true only for the exact text 'True', so
    a null vote counts as not recommended.
    """
    cols = []
    for c in INTERACTION_COLUMNS:
        if c == "author_playtime_forever":
            cols.append(parse_double(c).alias(c))
        elif c == "recommended":
            cols.append(exact_true(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def clean_reviews(raw: DataFrame, profile: str = "standard") -> DataFrame:
    """Clean a raw review table with one of the three profiles."""
    df = flatten_column_names(raw)
    if profile == "standard":
        return (
            df.transform(drop_null_keys, STANDARD_KEYS)
            .transform(filter_language)
            .transform(add_normalized_text)
        )
    if profile == "core":
        return (
            df.transform(require_columns, CORE_REQUIRED)
            .transform(drop_null_keys, CORE_KEYS)
            .transform(filter_language)
            .transform(add_stripped_text)
            .transform(project_core)
        )
    if profile == "typed":
        return (
            df.transform(drop_null_keys, STANDARD_KEYS)
            .transform(filter_language)
            .transform(add_stripped_text)
            .transform(project_typed)
        )
    raise ValueError(f"unknown cleaning profile {profile!r}; choose one of {PROFILES}")


def interactions(clean: DataFrame) -> DataFrame:
    """Interaction rows of the standard clean table."""
    return project_interactions(clean)


def standardize_types(raw: DataFrame) -> DataFrame:
    """Every raw column with its documented type; texts stay unchanged, rows are not filtered."""
    df = flatten_column_names(raw)
    ints = {"app_id", "comment_count", "author_num_games_owned", "author_num_reviews"}
    longs = {"review_id", "votes_helpful", "votes_funny"}
    doubles = {
        "weighted_vote_score",
        "author_playtime_forever",
        "author_playtime_last_two_weeks",
        "author_playtime_at_review",
    }
    bools = {"recommended", "steam_purchase", "received_for_free", "written_during_early_access"}
    instants = {"timestamp_created", "timestamp_updated", "author_last_played"}
    cols = []
    for c in df.columns:
        if c in ints:
            cols.append(parse_int(c).alias(c))
        elif c in longs:
            cols.append(parse_long(c).alias(c))
        elif c in doubles:
            cols.append(parse_double(c).alias(c))
        elif c in bools:
            cols.append(parse_bool(c).alias(c))
        elif c in instants:
            cols.append(parse_epoch(c).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def cleaning_funnel(raw: DataFrame, language: str = "english") -> DataFrame:
    """Rows loaded, after the null-key filter and after the language filter, per profile.

    All three profiles are counted in one scan with conditional counts.
    """
    df = flatten_column_names(raw)

    def keys_present(keys: list[str]):
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        return cond

    english = F.col("language") == F.lit(language)
    std = keys_present(STANDARD_KEYS)
    core = keys_present(CORE_KEYS)
    counts = df.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(std).alias("std_keys"),
        F.count_if(std & english).alias("std_lang"),
        F.count_if(core).alias("core_keys"),
        F.count_if(core & english).alias("core_lang"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("profile"),
                F.col("loaded").alias("rows_loaded"),
                F.col(k).alias("rows_after_null_filter"),
                F.col(lang).alias("rows_after_language_filter"),
            )
            for name, k, lang in (
                ("standard", "std_keys", "std_lang"),
                ("core", "core_keys", "core_lang"),
                ("typed", "std_keys", "std_lang"),
            )
        ]
    )
    return counts.select(F.inline(rows))
