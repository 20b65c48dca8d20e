"""Queries read the export's columns as stored: dotted, missing or with odd numbers."""

from __future__ import annotations

import pytest

from reviewlens.plans import cleaning_jobs, profiling_jobs
from reviewlens.streaming.clean_stream import read_clean_table, start_clean_stream
from tests.rows import raw_frame


def stored(df, tmp_path) -> str:
    df.write.parquet(str(tmp_path / "raw_reviews.parquet"))
    return str(tmp_path)


def dotted(df):
    return df.toDF(*[c.replace("author_", "author.") for c in df.columns])


def test_dotted_names_are_read_in_batch_and_stream(spark, tmp_path):
    data = stored(dotted(raw_frame(spark, [{"review_id": "1"}, {"review_id": "2"}])), tmp_path)
    rows = cleaning_jobs.clean_reviews_standard(spark, data).collect()
    assert [r.author_steamid for r in rows] == ["76561198000000001"] * 2
    assert "author.steamid" in {r.column_name for r in profiling_jobs.dataset_overview(spark, data).collect()}
    sink = str(tmp_path / "clean")
    start_clean_stream(spark, f"{data}/raw_reviews.parquet", sink, str(tmp_path / "checkpoint")).awaitTermination()
    assert read_clean_table(spark, sink).count() == 2


def test_missing_column_is_named_and_not_made_up(spark, tmp_path):
    data = stored(raw_frame(spark, [{}]).drop("recommended"), tmp_path)
    with pytest.raises(ValueError, match="recommended"):
        cleaning_jobs.clean_reviews_core(spark, data)
    assert "recommended" not in {r.column_name for r in profiling_jobs.key_null_rates(spark, data).collect()}


def test_code_like_numbers_and_far_times_are_null(spark, tmp_path):
    odd = [{"author_playtime_forever": x} for x in ("5d", "7F", "0x1p3", "1.5e1")]
    data = stored(raw_frame(spark, [*odd, {"timestamp_created": "9223372036854775807", "author_playtime_forever": "1"}]), tmp_path)
    rows = cleaning_jobs.standardize_review_types(spark, data).collect()
    assert sorted((r.author_playtime_forever or 0) for r in rows) == [0, 0, 0, 1, 15]
    assert sum(r.timestamp_created is None for r in rows) == 1
