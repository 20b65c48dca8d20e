"""Physical plans: pushdown, pruning, no Python in native stages, no one-task windows."""

from __future__ import annotations

import os

from reviewlens.plans import inputs


def plan_of(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_clean_filters_reach_the_scan(spark, data_root, capsys):
    plan = plan_of(inputs.clean_rows(spark, os.path.join(data_root, "sf0.01")), capsys)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed
    for f in ("IsNotNull(review)", "IsNotNull(app_id)", "IsNotNull(author_steamid)", "EqualTo(language,english)"):
        assert f in pushed[0]


def test_projection_prunes_the_scan(spark, data_root, capsys):
    plan = plan_of(inputs.clean_rows(spark, os.path.join(data_root, "sf0.01")).select("app_id"), capsys)
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("votes_helpful" not in line and "weighted_vote_score" not in line for line in read)


def test_index_numbering_is_partitioned(spark, data_root, capsys):
    """Rows are numbered inside range partitions; only the per-partition sizes are ordered globally."""
    from reviewlens.operators.encoding import author_mapping

    clean = inputs.clean_rows(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_of(author_mapping(clean), capsys)
    windows = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
    assert all("_size" in w for w in windows)


def test_profile_reads_the_raw_table_once_with_one_shuffle(spark, data_root, capsys):
    from reviewlens.operators.profiling import profile_groups

    raw = inputs.raw_reviews(spark, os.path.join(data_root, "sf0.01"))
    plan = plan_of(profile_groups(raw), capsys)
    tree = plan.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
    assert tree.count("Exchange") == 1 and "Expand" in tree


def test_popularity_filter_is_an_aggregate_and_a_semi_join(spark, data_root, capsys):
    from reviewlens.operators.cohorts import filter_popular_items

    plan = plan_of(filter_popular_items(inputs.interaction_rows(spark, os.path.join(data_root, "sf0.01"))), capsys)
    assert "LeftSemi" in plan and "Window" not in plan


def test_quantile_running_counts_stay_inside_range_partitions(spark, data_root, capsys):
    from reviewlens.operators.ordering import with_global_position
    from pyspark.sql import functions as F

    counts = spark.range(100).select((F.col("id") % 17).alias("v")).groupBy("v").count()
    plan = plan_of(with_global_position(counts, [F.col("v")], "cum", weight="count"), capsys)
    windows = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
    assert windows and all("windowspecdefinition(_part" in w or "_size" in w for w in windows)
