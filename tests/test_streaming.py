"""The streaming jobs survive a stop and a restart without losing or repeating rows."""

from __future__ import annotations

import numpy as np

from reviewlens.operators.cleaning import clean_reviews
from reviewlens.streaming.audience_stream import read_audience_profile, start_audience_stream
from reviewlens.streaming.clean_stream import read_clean_table, start_clean_stream
from reviewlens.streaming.sentiment_stream import read_published_summary, start_sentiment_stream
from tests.rows import raw_frame


def test_clean_stream_restart(spark, tmp_path):
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = raw_frame(spark, [{"review_id": "1"}, {"review_id": "2", "language": "german"}, {"review_id": "1"}])
    second = raw_frame(spark, [{"review_id": "3", "review": "Nice!"}, {"review_id": "4", "app_id": None}])
    first.coalesce(1).write.parquet(landing + "/a")
    start_clean_stream(spark, landing + "/*/*.parquet", sink, ckpt).awaitTermination()
    second.coalesce(1).write.parquet(landing + "/b")
    start_clean_stream(spark, landing + "/*/*.parquet", sink, ckpt).awaitTermination()
    start_clean_stream(spark, landing + "/*/*.parquet", sink, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in read_clean_table(spark, sink).collect())
    want = sorted(tuple(r) for r in clean_reviews(first.unionByName(second)).collect())
    assert got == want and len(got) == 3


def test_sentiment_stream_restart(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "review_id string, app_id string, app_name string, sentiment_label string, sentiment_score double"
    a = spark.createDataFrame([("1", "g", "G", "POSITIVE", 0.9), ("2", "g", "G", None, None)], schema)
    b = spark.createDataFrame([("3", "g", "G", "NEGATIVE", 0.2), ("3", "h", "H", "NEGATIVE", 0.6)], schema)
    a.coalesce(1).write.parquet(landing + "/a")
    start_sentiment_stream(spark, landing + "/*/*.parquet", table, ckpt).awaitTermination()
    b.coalesce(1).write.parquet(landing + "/b")
    start_sentiment_stream(spark, landing + "/*/*.parquet", table, ckpt).awaitTermination()
    got = {r.app_id: (round(r.avg_sentiment, 6), r.review_count, round(r.positive_ratio, 6))
           for r in read_published_summary(spark, table).collect()}
    assert got == {"g": (0.55, 3, round(1 / 3, 6)), "h": (0.6, 1, 0.0)}


def test_clean_stream_stopped_part_way(spark, tmp_path):
    landing, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    rows = [{"review_id": str(i), "language": "english" if i % 3 else "german"} for i in range(30)]
    for part in range(6):
        raw_frame(spark, rows[part * 5 : part * 5 + 5]).coalesce(1).write.parquet(f"{landing}/{part}")
    source = landing + "/*/*.parquet"
    running = start_clean_stream(spark, source, sink, ckpt, max_files_per_trigger=1, available_now=False)
    running.awaitTermination(3)
    running.stop()
    start_clean_stream(spark, source, sink, ckpt, max_files_per_trigger=2).awaitTermination()
    got = sorted(r.review_id for r in read_clean_table(spark, sink).collect())
    want = sorted(r.review_id for r in clean_reviews(raw_frame(spark, rows)).collect())
    assert got == want and len(got) == 20


def test_sentiment_stream_stopped_part_way(spark, tmp_path):
    from reviewlens.operators.sentiment import summarize_scores

    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = "review_id string, app_id string, app_name string, sentiment_label string, sentiment_score double"
    rows = [(str(i), f"g{i % 4}", "G", None, (i % 10) / 10 if i % 7 else None) for i in range(40)]
    for part in range(5):
        spark.createDataFrame(rows[part * 8 : part * 8 + 8], schema).coalesce(1).write.parquet(f"{landing}/{part}")
    source = landing + "/*/*.parquet"
    running = start_sentiment_stream(spark, source, table, ckpt, max_files_per_trigger=1, available_now=False)
    running.awaitTermination(3)
    running.stop()
    start_sentiment_stream(spark, source, table, ckpt, max_files_per_trigger=2).awaitTermination()

    def rounded(df):
        return sorted((r.app_id, round(r.avg_sentiment, 9), r.review_count, round(r.positive_ratio, 9)) for r in df.collect())

    assert rounded(read_published_summary(spark, table)) == rounded(summarize_scores(spark.createDataFrame(rows, schema)))


def test_audience_stream_stays_within_its_bounds(spark, tmp_path):
    """Made-up reviews: one game of many authors, a small one, and one without a readable playtime."""
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    draw = np.random.default_rng(5)
    times = {"big": draw.lognormal(5, 2, 30000).round(1), "small": np.array([3.0, 3.0, 9.0]), "none": np.array([np.nan, np.nan])}
    rows = [("text", g, f"{i % 20000}", "english", str(t)) for g, held in times.items() for i, t in enumerate(held)]
    columns = "review string, app_id string, author_steamid string, language string, author_playtime_forever string"
    source = landing + "/*/*.parquet"
    for part in range(4):
        spark.createDataFrame(rows[part::4], columns).coalesce(1).write.parquet(f"{landing}/{part}")
        if part != 2:
            start_audience_stream(spark, source, table, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {r.app_id: r for r in read_audience_profile(spark, table).collect()}
    assert {g: r.reviews for g, r in got.items()} == {g: len(held) for g, held in times.items()}
    assert abs(got["big"].reviewers - 20000) <= 1000 and got["small"].reviewers == 3
    assert tuple(got["none"])[3:] == (None, None, None)
    for game in ("big", "small"):
        for rank, estimate in zip((0.25, 0.5, 0.75), tuple(got[game])[3:]):
            assert (times[game] < estimate).mean() <= rank + 0.01 and (times[game] <= estimate).mean() >= rank - 0.01
