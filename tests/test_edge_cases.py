"""Hand-written edge cases of the operators, including empty inputs."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from reviewlens.operators import cleaning, cohorts, encoding, exports, profiling, sentiment, serving
from tests.rows import raw_frame


def test_language_filter_is_case_sensitive(spark):
    raw = raw_frame(spark, [{"language": "english"}, {"language": "English"}, {"language": None}])
    assert cleaning.clean_reviews(raw).count() == 1


def test_language_filter_keeps_all_rows_without_the_column(spark):
    df = spark.createDataFrame([("a",), ("b",)], "review string")
    assert cleaning.filter_language(df).count() == 2


def test_core_profile_names_missing_columns(spark):
    df = spark.createDataFrame([("x",)], "review string")
    with pytest.raises(ValueError, match="app_id, language, recommended"):
        cleaning.clean_reviews(df, "core")


def test_core_and_interaction_votes(spark):
    raw = raw_frame(spark, [{"recommended": v, "review_id": str(i)} for i, v in enumerate(["True", "False", "true", None])])
    core = [r.recommended for r in cleaning.clean_reviews(raw, "core").orderBy("review_text").collect()]
    assert sorted(core, key=str) == sorted([True, False, True, None], key=str)
    inter = cleaning.interactions(cleaning.clean_reviews(raw)).orderBy("review_id")
    assert [r.recommended for r in inter.collect()] == [True, False, False, False]


def test_typed_profile_reads_numbers(spark):
    raw = raw_frame(
        spark,
        [
            {"votes_helpful": "19.7", "review_id": "1"},
            {"votes_helpful": "abc", "review_id": "2"},
            {"votes_helpful": "4294967295", "review_id": "3"},
        ],
    )
    got = [r.votes_helpful for r in cleaning.clean_reviews(raw, "typed").collect()]
    assert sorted(got, key=str) == sorted([19, None, None], key=str)


def test_dotted_export_names_are_flattened(spark):
    df = spark.createDataFrame([("1", "x")], "`author.steamid` string, review string")
    assert cleaning.flatten_column_names(df).columns == ["author_steamid", "review"]


def test_popular_items_boundary(spark):
    rows = [("a",)] * 199 + [("b",)] * 200 + [(None,)] * 300
    df = spark.createDataFrame(rows, "app_name string")
    got = cohorts.filter_popular_items(df, "app_name", 200).groupBy("app_name").count().collect()
    assert [(r[0], r[1]) for r in got] == [("b", 200)]


def test_exact_outlier_fences(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 15, 16]] + [(None,)], "x double")
    kept = sorted(r.x for r in cohorts.remove_outliers(df, "x", 2.0, 0.0).collect())
    assert kept == [1, 2, 3, 4, 5, 6, 7, 15]


def test_power_rows_against_the_mean(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (0.0,), (0.0,), (10.0,)], "x double")
    assert [r.x for r in cohorts.filter_power_users(df, "x", 5.0).collect()] == [10.0]


def test_valid_ids_compare_exactly(spark):
    df = spark.createDataFrame([("76559999999999999",), ("76560000000000000",), ("abc",)], "author_steamid string")
    got = [r[0] for r in cohorts.filter_valid_user_ids(df).collect()]
    assert got == ["76560000000000000"]


def test_score_summary_threshold_is_strict(spark):
    df = spark.createDataFrame([("g", 0.5), ("g", 0.6), ("g", 0.7)], "app_id string, sentiment_score double")
    r = sentiment.summarize_scores(df).first()
    assert (round(r.avg_sentiment, 9), r.review_count, r.positive_ratio) == (0.6, 3, 1 / 3)


def test_label_summary_counts_only_exact_positive(spark):
    df = spark.createDataFrame(
        [("g", "n", lab, 0.5) for lab in ["POSITIVE", "NEGATIVE", "NEUTRAL", None]],
        "app_id string, app_name string, sentiment_label string, sentiment_score double",
    )
    r = sentiment.summarize_labels(df).first()
    assert (r.positive_reviews, r.negative_reviews, r.percent_positive, r.percent_negative) == (1, 3, 25.0, 75.0)


def test_game_mappings_split_and_share_titles(spark):
    df = spark.createDataFrame(
        [("1", "A"), ("1", "B"), ("2", "C"), ("3", "C")], "app_id string, app_name string"
    ).withColumn("author_steamid", F.lit("u"))
    pairs = encoding.games_mapping(df).orderBy("app_index").collect()
    assert [(r.app_id, r.app_name, r.app_index) for r in pairs] == [("1", "A", 0), ("1", "B", 1), ("2", "C", 2), ("3", "C", 3)]
    names = encoding.game_name_mapping(df).orderBy("app_index").collect()
    assert [(r.app_name, r.app_index) for r in names] == [("A", 0), ("B", 1), ("C", 2)]


def test_frequency_index_equals_string_indexer(spark):
    df = spark.createDataFrame([("5",), ("5",), ("9",), ("10",)], "author_steamid string")
    ours = {r["key"]: r["index"] for r in encoding.frequency_index(df, "author_steamid").collect()}
    assert ours == {"5": 0, "10": 1, "9": 2}
    model = StringIndexer(inputCol="author_steamid", outputCol="i").fit(df)
    assert {k: i for i, k in enumerate(model.labels)} == ours


def test_top_recommendation_of_an_empty_list_keeps_the_user(spark):
    recs = spark.createDataFrame(
        [(1, []), (2, [(7, 1.0)])], "user bigint, recommendations array<struct<item:bigint,rating:float>>"
    )
    items = spark.createDataFrame([(7, "70")], "app_index bigint, app_id string")
    summary = spark.createDataFrame([("70", 0.8, 0.9, 3)], "app_id string, avg_sentiment double, positive_ratio double, review_count bigint")
    meta = spark.createDataFrame([("70", 4)], "app_id string, total_reviews bigint")
    got = {r.author_index: (r.top_app_index, r.app_id, r.total_reviews) for r in exports.enrich_top_rec(recs, items, summary, meta).collect()}
    assert got == {1: (None, None, None), 2: (7, "70", 4)}


def games_frame(spark, rows):
    return spark.createDataFrame(
        rows, "app_id string, avg_sentiment double, positive_ratio double, review_count bigint, total_reviews bigint"
    )


def test_leaderboard_counts_before_the_limit(spark):
    games = games_frame(spark, [(f"{i:03d}", i / 100, 0.5, 10 + i, 10 + i) for i in range(30)] + [("x", 0.99, 0.5, 3, 3)])
    rows = serving.sentiment_leaderboard(games, 20, 10).collect()
    assert len(rows) == 20 and {r.total_count for r in rows} == {30}
    assert [r.rank for r in rows] == list(range(1, 21)) and rows[0].app_id == "029"


def test_sentiment_tiers_are_inclusive_in_the_middle(spark):
    games = games_frame(spark, [(str(i), s, 0.5, 1, 1) for i, s in enumerate([0.39, 0.4, 0.7, 0.71, None])])
    r = serving.stats_summary(games).first()
    assert (r.low_sentiment, r.medium_sentiment, r.high_sentiment) == (1, 2, 1)


def test_histogram_edges(spark):
    games = games_frame(spark, [("a", 0.0, 0.5, 1, 1), ("b", 1.0, 0.5, 1, 1)])
    got = {r.bin: r.games for r in serving.sentiment_histogram(games).collect()}
    assert got[1] == 1 and got[20] == 1 and sum(got.values()) == 2 and len(got) == 20


def test_sorted_games_rounds_half_to_even(spark):
    games = games_frame(spark, [("a", 0.0625, 0.5, 1, 1)])
    assert serving.sorted_games(games).first().avg_sentiment == 0.062


def test_kpi_deltas_are_null_without_filtering(spark):
    games = games_frame(spark, [("a", 0.7, 0.5, 5, 5), ("b", 0.8, 0.5, 6, 6)])
    r = serving.kpi_deltas(games).first()
    assert r.total_games == 2 and r.total_games_delta is None and r.average_sentiment_delta is None
    r = serving.kpi_deltas(games, 0.75, 0).first()
    assert (r.total_games, r.total_games_delta, r.total_reviews_delta) == (1, -1, -5)


def test_distinct_entities_counts_null_once(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "1"), (None, "2")], "author_steamid string, app_id string")
    r = profiling.distinct_entities(df).first()
    assert (r.unique_users, r.unique_games) == (2, 2)


def test_quality_score_example(spark):
    rows = [{"review_id": str(i), "language": "english" if i < 6 else "german"} for i in range(10)]
    rows[0]["app_id"] = None
    rows[1]["recommended"] = None
    r = profiling.quality_score(raw_frame(spark, rows)).first()
    assert (r.completeness, r.english_coverage, r.overall, r.status) == (95.0, 60.0, 77.5, "GOOD")


def test_operators_accept_empty_input(spark):
    raw = raw_frame(spark, [])
    assert cleaning.clean_reviews(raw).count() == 0
    assert profiling.language_coverage(raw).first().english_percent is None
    assert profiling.review_length_stats(raw).first().max_length is None
    assert encoding.author_mapping(raw).count() == 0
    games = games_frame(spark, [])
    assert serving.stats_summary(games).first().total_reviews == 0
    assert serving.kpi_deltas(games).first().total_games == 0
    assert sum(r.games for r in serving.sentiment_histogram(games).collect()) == 0


def test_coerce_types_casts_in_place(spark):
    raw = cleaning.flatten_column_names(raw_frame(spark, [{"recommended": None, "author_playtime_forever": "19.5", "votes_funny": "7.9"}]))
    r = cleaning.coerce_types(raw).first()
    assert (r.recommended, r.author_playtime_forever, r.votes_funny, r.app_id) == (False, 19.5, 7, "10")


def test_game_summary_order(spark):
    summary = spark.createDataFrame(
        [("a", 0.5, 0.1, 3), ("b", 0.9, 0.1, 1), ("c", 0.5, 0.1, 9)],
        "app_id string, avg_sentiment double, positive_ratio double, review_count bigint",
    )
    meta = spark.createDataFrame([("a", 3), ("b", 1), ("c", 9)], "app_id string, total_reviews bigint")
    assert [r.app_id for r in exports.game_summary(summary, meta).collect()] == ["b", "c", "a"]


def test_trend_months_do_not_depend_on_the_session_zone(spark):
    from reviewlens.operators.insights import review_trends

    raw = raw_frame(spark, [{"timestamp_created": "1601510399"}, {"timestamp_created": "1601510400", "review_id": "2"}])
    clean = cleaning.clean_reviews(raw)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = sorted(r.month.timestamp() for r in review_trends(clean).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # 2020-09-30 23:59:59 UTC and 2020-10-01 00:00:00 UTC fall in different UTC months.
    assert got == [1598918400.0, 1601510400.0]


def test_lookup_decodes_in_stored_order(spark):
    users = spark.createDataFrame([("u1", 1), ("u2", 2), ("u3", 3)], "author_steamid string, author_index bigint")
    recs = spark.createDataFrame(
        [(1, [(7, 2.0), (99, 1.5), (8, 1.0)]), (2, [])],
        "user bigint, recommendations array<struct<item:bigint,rating:float>>",
    )
    items = spark.createDataFrame([(7, "70"), (8, "80")], "app_index bigint, app_id string")
    got = serving.user_recommendations(users, users, recs, items).collect()
    got = {r.author_steamid: (r.recommended_games, r.recommendation_scores) for r in got}
    assert got == {"u1": (["70", None, "80"], [2.0, 1.5, 1.0]), "u2": ([], [])}


def test_attach_indexes_drops_unmapped_keys(spark):
    df = spark.createDataFrame([("a", "1"), ("b", "1"), ("a", "2"), (None, "1")], "author_steamid string, app_id string")
    users = spark.createDataFrame([("a", 0), ("b", 1)], "author_steamid string, author_index int")
    items = spark.createDataFrame([("1", 5)], "app_id string, app_index int")
    got = sorted((r.author_index, r.app_index) for r in encoding.attach_indexes(df, users, items, ["author_steamid"], ["app_id"]).collect())
    assert got == [(0, 5), (1, 5)]


def test_trends_take_times_out_of_range(spark):
    """Made-up creation times beyond any calendar count in a period without a date."""
    from reviewlens.operators.insights import review_trends

    rows = [{"review_id": str(i), "timestamp_created": t} for i, t in enumerate(["9223372036854775807", "-9223372036854775808", "soon", "0"])]
    found = {r.month and r.month.year: r.reviews for r in review_trends(raw_frame(spark, rows)).collect()}
    assert found == {None: 3, 1970: 1}
