"""Statistical cohort filters of the power-user recommender.

Each filter's statistic is an aggregate of its own input, kept lazy as a scalar subquery or a
small aggregate, so the statistic is computed on the cluster and never collected into Python.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ordering import exact_quantiles
from reviewlens.workspace import Workspace, workspace_for

VALID_ID_BOUND = 76560000000000000


def filter_popular_items(df: DataFrame, key: str = "app_name", min_count: int = 200) -> DataFrame:
    """Keep rows whose ``key`` has at least ``min_count`` rows; null keys drop.

    Counting is a partial aggregation and the filter a semi join against the qualifying keys,
    so a hot game never lands in one task with all of its rows.
    """
    popular = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_count)
        .select(key)
    )
    return df.join(popular, key, "left_semi").select(*df.columns)


def _fences(q1, q3, k: float):
    iqr = q3 - q1
    return F.struct((q1 - F.lit(k) * iqr).alias("lo"), (q3 + F.lit(k) * iqr).alias("hi"))


def remove_outliers(
    df: DataFrame,
    col: str,
    k: float = 2.0,
    rel_error: float = 0.01,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Keep rows with ``q1 - k*iqr <= x <= q3 + k*iqr``; null ``x`` drops.

    ``rel_error=0`` uses exact discrete quartiles (smallest value with at least p*n values at
    or below it), computed without a single-task sort.  Otherwise the quartiles come from
    ``percentile_approx`` with accuracy ``1/rel_error``, a mergeable sketch of bounded size.
    """
    if rel_error == 0:
        quart = exact_quantiles(df, col, [0.25, 0.75], workspace=workspace)
        fences = quart.select(_fences(F.col("q0"), F.col("q1"), k).alias("f"))
    else:
        accuracy = max(1, int(round(1.0 / rel_error)))
        pct = F.percentile_approx(F.col(col), [0.25, 0.75], accuracy).alias("pct")
        quart = df.select(F.col(col)).agg(pct)
        fences = quart.select(_fences(F.col("pct")[0].cast("double"), F.col("pct")[1].cast("double"), k).alias("f"))
    # The fences are a one-row aggregate used as a scalar subquery; nothing reaches Python.
    bounds = fences.scalar()
    return df.where(F.col(col).between(bounds.getField("lo"), bounds.getField("hi")))


def filter_power_users(df: DataFrame, col: str, factor: float = 5.0) -> DataFrame:
    """Keep rows whose ``col`` is at least ``factor`` times its mean; rows, not users, are tested."""
    mean = df.agg(F.avg(col)).scalar()
    return df.where(F.col(col) >= F.lit(factor) * mean)


def filter_valid_user_ids(df: DataFrame, col: str = "author_steamid", min_id: int = VALID_ID_BOUND) -> DataFrame:
    """Keep rows whose id, read exactly as a 64-bit integer, is at least ``min_id``.

    The ids exceed 2^53, so they are never compared as doubles; non-numeric ids drop.
    """
    return df.where(F.col(col).try_cast("bigint") >= F.lit(min_id))


def power_user_cohort(
    interactions: DataFrame,
    min_count: int = 200,
    k: float = 2.0,
    factor: float = 5.0,
    min_id: int = VALID_ID_BOUND,
    col: str = "author_playtime_forever",
    workspace: Workspace | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The four filters in order, each statistic taken on the previous step's output.

    Returns the cohort and a ``step, rows`` report of the rows left after each step.  Rows of
    popular games are marked with the later steps' conditions and stored once, so the
    statistics are computed once and both outputs read the stored rows.
    """
    ws = workspace_for(interactions, "power_user_cohort", workspace)
    popular = filter_popular_items(interactions, "app_name", min_count)
    quart = exact_quantiles(popular, col, [0.25, 0.75], workspace=ws)
    fences = quart.select(_fences(F.col("q0"), F.col("q1"), k).alias("f")).scalar()
    x = F.col(col)
    in_fences = F.coalesce(x.between(fences.getField("lo"), fences.getField("hi")), F.lit(False))
    trimmed_mean = popular.where(in_fences).agg(F.avg(col)).scalar()
    heavy = F.coalesce(x >= F.lit(factor) * trimmed_mean, F.lit(False))
    valid = F.coalesce(F.col("author_steamid").try_cast("bigint") >= F.lit(min_id), F.lit(False))
    marked = popular.select("*", in_fences.alias("_trim"), (in_fences & heavy).alias("_heavy"))
    marked = ws.write(marked.withColumn("_valid", F.col("_heavy") & valid), f"cohort-marked-{uuid.uuid4().hex[:8]}")
    cohort = marked.where("_valid").select(*interactions.columns)
    counts = marked.agg(
        F.count(F.lit(1)).alias("popular_games"),
        F.count_if("_trim").alias("playtime_trim"),
        F.count_if("_heavy").alias("heavy_playtime"),
        F.count_if("_valid").alias("valid_author_ids"),
    )
    steps = ["popular_games", "playtime_trim", "heavy_playtime", "valid_author_ids"]
    report = counts.select(
        F.inline(F.array(*[F.struct(F.lit(s_).alias("step"), F.col(s_).alias("rows")) for s_ in steps]))
    )
    return cohort, report
