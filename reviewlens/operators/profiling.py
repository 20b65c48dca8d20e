"""Profiling the raw review table before cleaning.

Each measure is one aggregation over the raw rows.  Percentages are 0 to 100.  Results are
small tables, never printed text, so they can be stored, compared and charted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import display_name, parse_bool, parse_double, parse_long, review_length
from reviewlens.schemas import CRITICAL_COLUMNS, NUMERIC_RAW_COLUMNS


def _pct(part, whole):
    return F.try_divide(F.lit(100.0) * part, whole)


def dataset_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, lower-case type name, row count and column count."""
    fields = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(F.array(*fields)), "row_count").select(
        "position",
        "column_name",
        "data_type",
        "row_count",
        F.lit(len(fields)).alias("column_count"),
    )


def preview_rows(df: DataFrame, n: int = 5, order_by: list | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order, numbered from 1 as ``position``.

    The default order is the review id, then the update time, both read as integers.
    """
    order = order_by or [parse_long("review_id"), parse_long("timestamp_updated")]
    top = df.orderBy(*order).limit(n)
    # The window runs over at most n rows, after the limit.
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return numbered.select("position", *df.columns)


def language_distribution(df: DataFrame, n: int = 10, col: str = "language") -> DataFrame:
    """The ``n`` commonest languages (null shown as 'NULL') and their share of those ``n``."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.desc("rows"), F.asc_nulls_last(col)]
    top = counts.orderBy(*order).limit(n)
    # Both windows run over the n rows left after the limit.
    ranked = top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        F.coalesce(F.col(col), F.lit("NULL")).alias("language"),
        "rows",
        _pct(F.col("rows"), F.sum("rows").over(Window.partitionBy())).alias("percent"),
    )
    return ranked


def language_coverage(df: DataFrame, language: str = "english") -> DataFrame:
    """Rows in ``language`` and their percentage of all rows (null for an empty table)."""
    agg = df.agg(
        F.count_if(F.col("language") == F.lit(language)).alias("english_reviews"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select("english_reviews", _pct(F.col("english_reviews"), F.col("n")).alias("english_percent"))


def null_rates(df: DataFrame, cols: list[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Null count and percentage of each of ``cols`` present in ``df``; one scan."""
    present = [c for c in cols if c in df.columns]
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(present)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"))
            for i, c in enumerate(present)
        ]
    )
    return agg.select(F.inline(rows), "_n").select(
        "column_name", "null_count", _pct(F.col("null_count"), F.col("_n")).alias("null_percent")
    )


def review_length_stats(df: DataFrame, language: str = "english") -> DataFrame:
    """Mean, minimum and maximum length in code points of the texts in ``language``."""
    length = review_length("review")
    return df.where(F.col("language") == F.lit(language)).agg(
        F.avg(length).alias("avg_length"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )


def most_reviewed_games(df: DataFrame, n: int = 10, width: int = 40) -> DataFrame:
    """The ``n`` (game id, title) pairs with the most rows; long titles cut for display."""
    counts = df.groupBy("app_id", "app_name").agg(F.count(F.lit(1)).alias("rows"))
    order = [F.desc("rows"), F.asc_nulls_last("app_id"), F.asc_nulls_last("app_name")]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "app_id",
        "app_name",
        display_name("app_name", width).alias("display_name"),
        "rows",
    )


def recommendation_distribution(df: DataFrame) -> DataFrame:
    """Positive and negative votes with their share of all rows (unreadable votes stay in it)."""
    vote = parse_bool("recommended")
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(vote).alias("_pos"),
        F.count_if(~vote).alias("_neg"),
    )
    rows = F.array(
        F.struct(F.lit("Positive").alias("label"), F.col("_pos").alias("rows")),
        F.struct(F.lit("Negative").alias("label"), F.col("_neg").alias("rows")),
    )
    out = agg.select(F.inline(rows), "_n")
    return out.where(F.col("rows") > 0).select("label", "rows", _pct(F.col("rows"), F.col("_n")).alias("percent"))


def user_activity(df: DataFrame, col: str = "author_steamid") -> DataFrame:
    """Authors, mean and maximum rows per author; null authors form one group."""
    per_user = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return per_user.agg(
        F.count(F.lit(1)).alias("authors"),
        F.avg("n").alias("avg_reviews_per_user"),
        F.max("n").alias("max_reviews_per_user"),
    )


def _distinct_with_null(c: str):
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def distinct_entities(df: DataFrame) -> DataFrame:
    """Exact distinct authors and games; a null counts as one more value."""
    return df.agg(
        _distinct_with_null("author_steamid").cast("bigint").alias("unique_users"),
        _distinct_with_null("app_id").cast("bigint").alias("unique_games"),
    )


def approx_distinct_entities(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct authors and games (null counted as a value).

    Each task keeps a fixed-size sketch, so the cost does not grow with the number of
    distinct values; ``rsd`` is the relative standard deviation of the estimate (2% keeps
    estimates within 5% of the exact count with high probability at a third of the per-row
    cost of 1%).
    """

    def est(c: str):
        return (F.approx_count_distinct(c, rsd) + F.max(F.col(c).isNull().cast("int"))).cast("bigint")

    return df.agg(
        est("author_steamid").alias("unique_users_approx"),
        est("app_id").alias("unique_games_approx"),
    )


def quality_status(overall) -> F.Column:
    return (
        F.when(overall >= 80, F.lit("EXCELLENT"))
        .when(overall >= 60, F.lit("GOOD"))
        .otherwise(F.lit("POOR"))
    )


def quality_score(df: DataFrame, cols: list[str] = CRITICAL_COLUMNS, language: str = "english") -> DataFrame:
    """Completeness (share of non-null key cells), English coverage, their mean and a grade."""
    present = [c for c in cols if c in df.columns]
    null_cells = sum((F.col(c).isNull().cast("long") for c in present), F.lit(0).cast("long"))
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(null_cells).alias("null_cells"),
        F.count_if(F.col("language") == F.lit(language)).alias("english"),
    )
    completeness = F.lit(100.0) - F.try_divide(F.lit(100.0) * F.col("null_cells"), F.lit(len(present)) * F.col("n"))
    coverage = _pct(F.col("english"), F.col("n"))
    out = agg.select(completeness.alias("completeness"), coverage.alias("english_coverage"))
    overall = (F.col("completeness") + F.col("english_coverage")) / 2
    return out.select("completeness", "english_coverage", overall.alias("overall")).withColumn(
        "status", quality_status(F.col("overall"))
    )


def describe_columns(df: DataFrame, cols: list[str] = NUMERIC_RAW_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each column read as double.

    One scan computes all columns; the result has one row per column.
    """
    present = [c for c in cols if c in df.columns]
    aggs = []
    for i, c in enumerate(present):
        x = parse_double(c)
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    agg = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"c{i}").alias("count"),
                F.col(f"m{i}").alias("mean"),
                # stddev_samp is NaN for one value; a standard deviation needs two.
                F.when(F.col(f"c{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(present)
        ]
    )
    return agg.select(F.inline(rows))


# Grouping-set ids of the one-pass profile: a bit is 1 when its column is not grouped, the
# first column being the most significant bit of (author, app_id, language, app_name).
_BY_AUTHOR, _BY_GAME, _BY_LANGUAGE, _BY_GAME_TITLE = 7, 11, 13, 10


def profile_groups(raw: DataFrame, language: str = "english") -> DataFrame:
    """One scan and one shuffle that feed the whole profile.

    A single ``GROUPING SETS`` aggregation groups the raw rows by author, by game, by language
    and by (game, title).  The author groups also carry the partial sums of every global
    measure.  Map-side partial aggregation collapses the rows before the shuffle, so the
    shuffle carries one row per group and task, however skewed the games or authors are.
    """
    english = F.col("language") == F.lit(language)
    length = review_length("review")
    vote = parse_bool("recommended")
    base = raw.select(
        "author_steamid",
        "app_id",
        "language",
        "app_name",
        english.alias("_en"),
        F.when(english, length).alias("_len"),
        vote.alias("_vote"),
        *[F.col(c).isNull().cast("long").alias(f"_null_{c}") for c in CRITICAL_COLUMNS],
    )
    return base.groupingSets(
        [["author_steamid"], ["app_id"], ["language"], ["app_id", "app_name"]],
        "author_steamid",
        "app_id",
        "language",
        "app_name",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.count_if("_en").alias("english"),
        F.sum("_len").alias("len_sum"),
        F.min("_len").alias("len_min"),
        F.max("_len").alias("len_max"),
        F.count_if("_vote").alias("pos"),
        F.count_if(~F.col("_vote")).alias("neg"),
        *[F.sum(f"_null_{c}").alias(f"null_{c}") for c in CRITICAL_COLUMNS],
    )


def profile_measures(groups: DataFrame, column_count: int) -> DataFrame:
    """The profile as (measure, item, value) rows, from :func:`profile_groups`."""
    a = F.col("gid") == _BY_AUTHOR

    def over_authors(c):
        return F.sum(F.when(a, F.col(c)))

    agg = groups.agg(
        over_authors("n").alias("total"),
        over_authors("english").alias("english"),
        over_authors("len_sum").alias("len_sum"),
        F.min(F.when(a, F.col("len_min"))).alias("len_min"),
        F.max(F.when(a, F.col("len_max"))).alias("len_max"),
        over_authors("pos").alias("pos"),
        over_authors("neg").alias("neg"),
        *[over_authors(f"null_{c}").alias(f"null_{c}") for c in CRITICAL_COLUMNS],
        F.count_if(a).alias("users"),
        F.count_if(F.col("gid") == _BY_GAME).alias("games"),
        F.avg(F.when(a, F.col("n"))).alias("avg_per_user"),
        F.max(F.when(a, F.col("n"))).alias("max_per_user"),
    )
    total = F.col("total")
    null_cells = sum((F.col(f"null_{c}") for c in CRITICAL_COLUMNS), F.lit(0))
    completeness = F.lit(100.0) - F.try_divide(F.lit(100.0) * null_cells, F.lit(len(CRITICAL_COLUMNS)) * total)
    english_pct = _pct(F.col("english"), total)

    def m(name, value, item="", keep=F.lit(True)):
        return F.struct(
            F.lit(name).alias("measure"),
            F.lit(item).alias("item"),
            value.cast("double").alias("value"),
            keep.alias("_keep"),
        )

    rows = [
        m("total_records", total),
        m("column_count", F.lit(column_count)),
        m("english_reviews", F.col("english")),
        m("english_percent", english_pct),
    ]
    for c in CRITICAL_COLUMNS:
        rows.append(m("null_count", F.col(f"null_{c}"), c))
        rows.append(m("null_percent", _pct(F.col(f"null_{c}"), total), c))
    rows += [
        m("avg_length", F.try_divide(F.col("len_sum"), F.col("english"))),
        m("min_length", F.col("len_min")),
        m("max_length", F.col("len_max")),
        m("recommended_count", F.col("pos"), "Positive", F.col("pos") > 0),
        m("recommended_percent", _pct(F.col("pos"), total), "Positive", F.col("pos") > 0),
        m("recommended_count", F.col("neg"), "Negative", F.col("neg") > 0),
        m("recommended_percent", _pct(F.col("neg"), total), "Negative", F.col("neg") > 0),
        m("unique_users", F.col("users")),
        m("unique_games", F.col("games")),
        m("avg_reviews_per_user", F.col("avg_per_user")),
        m("max_reviews_per_user", F.col("max_per_user")),
        m("completeness", completeness),
        m("overall_quality", (completeness + english_pct) / 2),
    ]
    return agg.select(F.inline(F.array(*rows))).where("_keep").drop("_keep")


def profile_languages(groups: DataFrame, n: int = 10) -> DataFrame:
    """The language table of the profile, from :func:`profile_groups`."""
    langs = groups.where(F.col("gid") == _BY_LANGUAGE).select("language", F.col("n").alias("rows"))
    order = [F.desc("rows"), F.asc_nulls_last("language")]
    top = langs.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        F.coalesce(F.col("language"), F.lit("NULL")).alias("language"),
        "rows",
        _pct(F.col("rows"), F.sum("rows").over(Window.partitionBy())).alias("percent"),
    )


def profile_top_games(groups: DataFrame, n: int = 10, width: int = 40) -> DataFrame:
    """The most reviewed (game, title) pairs of the profile, from :func:`profile_groups`."""
    pairs = groups.where(F.col("gid") == _BY_GAME_TITLE).select("app_id", "app_name", F.col("n").alias("rows"))
    order = [F.desc("rows"), F.asc_nulls_last("app_id"), F.asc_nulls_last("app_name")]
    top = pairs.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "app_id",
        "app_name",
        display_name("app_name", width).alias("display_name"),
        "rows",
    )
