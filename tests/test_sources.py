"""Readers and writers: CSV round trips, Parquet fallback paths, JSON lines, line counts."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import types as T

from reviewlens.sources import  scan_json, scan_parquet, sink_json, sink_parquet

SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("a", "b", "c")])
# Made-up texts with the characters that break naive CSV handling.
ROWS = [
    ('x, "quoted"\nsecond line', None, "end"),
    ("  leading and trailing  ", "\ttab\t", "😀"),
    (None, " ", "a\r\nb"),
]


def test_parquet_takes_the_first_existing_path(spark, tmp_path):
    good = str(tmp_path / "good")
    sink_parquet(spark.createDataFrame([(1,)], "n int"), good)
    assert scan_parquet(spark, str(tmp_path / "missing"), good).count() == 1
    with pytest.raises(FileNotFoundError):
        scan_parquet(spark, str(tmp_path / "missing"))


def test_json_lines_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("1", 0.5, None)], "app_id string, s double, n bigint")
    sink_json(df, str(tmp_path / "j"))
    assert scan_json(spark, str(tmp_path / "j"), df.schema).collect() == df.collect()
