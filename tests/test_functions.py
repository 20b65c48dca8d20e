"""Reading rules for text columns and the text cleaners."""

from __future__ import annotations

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


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_normalize_replaces_each_punctuation_by_one_space(spark):
    df = one_column(spark, [" Don't BUY!! ", "a😀b", "x\u000by", "café_1"])
    got = [r[0] for r in df.select(normalize_text("s")).collect()]
    assert got == ["don t buy  ", "a b", "x\u000by", "caf _1"]


def test_strip_deletes_punctuation_then_trims(spark):
    df = one_column(spark, [" Don't BUY!! ", "café_1", None])
    got = [r[0] for r in df.select(strip_punctuation("s")).collect()]
    assert got == ["Dont BUY", "caf_1", None]


def test_integer_reading_truncates_and_rejects(spark):
    df = one_column(spark, ["19.7", "abc", "4294967295", " 42 ", "-3.9", None, "NaN"])
    got = [r[0] for r in df.select(parse_int("s")).collect()]
    assert got == [19, None, None, 42, -3, None, None]


def test_long_reading_is_exact_above_2_pow_53(spark):
    df = one_column(spark, ["76561198004858779", "76561198004858779.9", "x"])
    got = [r[0] for r in df.select(parse_long("s")).collect()]
    assert got == [76561198004858779, 76561198004858779, None]


def test_double_reading_drops_non_finite(spark):
    df = one_column(spark, ["19.0", " 2.5", "Infinity", "NaN", "n/a"])
    got = [r[0] for r in df.select(parse_double("s")).collect()]
    assert got == [19.0, 2.5, None, None, None]


def test_boolean_readings(spark):
    df = one_column(spark, ["True", "False", "true", None, "yes", " True"])
    got = [(r[0], r[1]) for r in df.select(parse_bool("s"), exact_true("s")).collect()]
    assert got == [(True, True), (False, False), (True, False), (None, False), (None, False), (None, False)]


def test_epoch_is_utc(spark):
    df = one_column(spark, ["0", "1600000000.0"])
    got = [r[0] for r in df.select(F.date_format(parse_epoch("s"), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["1970-01-01 00:00:00", "2020-09-13 12:26:40"]
