"""Global positions computed without a single-task window, against brute force."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlens.operators.ordering import dense_index, exact_quantiles, with_global_position

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.sets(st.text(alphabet="ab79é😀 ", max_size=4), max_size=40), st.integers(1, 5))
def test_dense_index_is_a_bijection_in_text_order(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.i for r in dense_index(df, [F.col("k")], "i", num_partitions=parts).collect()}
    ordered = sorted(keys, key=lambda s: s.encode("utf-8"))
    assert got == {k: i for i, k in enumerate(ordered)}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(1, 4)), min_size=1, max_size=30, unique_by=lambda t: t[0]))
def test_weighted_positions_are_running_totals(spark, rows):
    df = spark.createDataFrame(rows, "v int, w int")
    got = {r.v: r.pos for r in with_global_position(df, [F.col("v")], "pos", weight="w", num_partitions=3).collect()}
    total, want = 0, {}
    for v, w in sorted(rows):
        total += w
        want[v] = total
    assert got == want


@SETTINGS
@given(st.lists(st.integers(-5, 20), min_size=1, max_size=40))
def test_exact_quantiles_match_the_definition(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    q = exact_quantiles(df, "x", [0.25, 0.75], num_partitions=3).first()
    s = sorted(values)
    n = len(s)
    assert (q.q0, q.q1) == (s[math.ceil(0.25 * n) - 1], s[math.ceil(0.75 * n) - 1])


@SETTINGS
@given(st.lists(st.integers(0, 50), min_size=1, max_size=60))
def test_splits_are_disjoint_and_complete(spark, ids):
    from reviewlens.operators.encoding import split_ratings

    df = spark.createDataFrame([(str(i), float(n)) for n, i in enumerate(ids)], "review_id string, rating double")
    for key in ("review_id", None):
        train, test = split_ratings(df, (0.8, 0.2), 42, key=key)
        tr = sorted(tuple(r) for r in train.collect())
        te = sorted(tuple(r) for r in test.collect())
        assert sorted(tr + te) == sorted(tuple(r) for r in df.collect())
        assert not set(tr) & set(te)
        if key:
            assert not {r[0] for r in tr} & {r[0] for r in te}
