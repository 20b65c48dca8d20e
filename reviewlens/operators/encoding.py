"""Integer ids for authors and games, rating tables and train/test splits.

Matrix factorisation needs dense 32-bit ids.  The mappings number distinct keys from 0 in a
global order (text order, or frequency order as ``StringIndexer`` does) with the range-based
numbering of :mod:`reviewlens.operators.ordering`, so no dictionary is ever held by the Spark
driver and no window runs over all keys in one task.  Mapping tables are joined back with an
ordinary equi-join; adaptive execution broadcasts them only when their measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import exact_true, parse_bool, split_unit
from reviewlens.operators.ordering import dense_index, with_global_position
from reviewlens.workspace import Workspace


def author_mapping(df: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """``author_steamid, author_index``: distinct authors numbered in text (code point) order."""
    keys = df.select("author_steamid").where(F.col("author_steamid").isNotNull()).distinct()
    return dense_index(keys, [F.col("author_steamid")], "author_index", workspace=workspace, name="author_mapping")


def games_mapping(df: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """``app_id, app_name, app_index``: distinct (id, title) pairs by id, then title (null first).

    A game seen under two titles gets two indexes.
    """
    keys = df.select("app_id", "app_name").where(F.col("app_id").isNotNull()).distinct()
    order = [F.asc("app_id"), F.asc_nulls_first("app_name")]
    return dense_index(keys, order, "app_index", workspace=workspace, name="games_mapping")


def game_name_mapping(df: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """``app_name, app_index``: distinct non-null titles in text order; shared titles share an index."""
    keys = df.select("app_name").where(F.col("app_name").isNotNull()).distinct()
    return dense_index(keys, [F.col("app_name")], "app_index", workspace=workspace, name="game_name_mapping")


def frequency_index(df: DataFrame, col: str, workspace: Workspace | None = None) -> DataFrame:
    """``key, reviews, index``: keys by row count descending, ties by text ascending.

    This is ``StringIndexer``'s default order (``frequencyDesc``), computed as a distributed
    aggregation instead of a label array on the driver.
    """
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("key"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    return dense_index(counts, [F.desc("reviews"), F.asc("key")], "index", workspace=workspace, name=f"freq_{col}")


def key_indexes(
    df: DataFrame, keys: dict[str, str], by: str = "frequency", workspace: Workspace | None = None
) -> DataFrame:
    """Indexes of several key columns from one scan: ``kind, key, reviews, index``.

    ``keys`` maps a kind name to its column.  One ``GROUPING SETS`` aggregation counts rows per
    key of every kind (a single shuffle, combined map-side), and one range-partitioned ordering
    numbers all kinds; each kind's index subtracts the position where the kind starts.
    ``by="frequency"`` orders keys by rows descending, then text (``StringIndexer``'s order);
    ``by="text"`` orders them by text.  Keys are compared as text; null keys are left out.
    """
    if by not in ("frequency", "text"):
        raise ValueError("by must be 'frequency' or 'text'")
    kinds = list(keys)
    cols = [F.col(keys[k]).cast("string").alias(f"_k{i}") for i, k in enumerate(kinds)]
    names = [f"_k{i}" for i in range(len(kinds))]
    grouped = df.select(*cols).groupingSets([[n] for n in names], *names).agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("reviews")
    )
    # In the grouping set of column i, every other column's bit is set.
    full = (1 << len(kinds)) - 1
    kind_of = F.lit(None).cast("string")
    key_of = F.lit(None).cast("string")
    for i, k in enumerate(kinds):
        gid = full ^ (1 << (len(kinds) - 1 - i))
        kind_of = F.when(F.col("_gid") == gid, F.lit(k)).otherwise(kind_of)
        key_of = F.when(F.col("_gid") == gid, F.col(names[i])).otherwise(key_of)
    counts = grouped.select(kind_of.alias("kind"), key_of.alias("key"), "reviews").where(F.col("key").isNotNull())
    order = [F.asc("kind"), F.desc("reviews"), F.asc("key")] if by == "frequency" else [F.asc("kind"), F.asc("key")]
    positioned = with_global_position(counts, order, "_pos", workspace=workspace, name=f"{by}_indexes")
    # One row per kind: bounded by the number of key columns, so broadcasting it is safe.
    starts = positioned.groupBy("kind").agg(F.min("_pos").alias("_start"))
    return positioned.join(F.broadcast(starts), "kind").select(
        "kind", "key", "reviews", (F.col("_pos") - F.col("_start")).cast("int").alias("index")
    )


def index_of(indexes: DataFrame, kind: str, key_col: str, index_col: str) -> DataFrame:
    """One kind of :func:`key_indexes` as a two-column mapping ``key_col, index_col``."""
    return indexes.where(F.col("kind") == kind).select(F.col("key").alias(key_col), F.col("index").alias(index_col))


def attach_indexes(
    df: DataFrame,
    users: DataFrame,
    items: DataFrame,
    user_keys: list[str],
    item_keys: list[str],
) -> DataFrame:
    """Join both mappings on all of their key columns; rows with an unmapped key drop."""
    return df.join(users, user_keys, "inner").join(items, item_keys, "inner")


def ratings_binary(df: DataFrame, col: str = "recommended") -> DataFrame:
    """``rating`` 1.0 for a 'True' vote in any letter case, else 0.0 (null included)."""
    return df.withColumn("rating", F.when(F.coalesce(parse_bool(col), F.lit(False)), 1.0).otherwise(0.0))


def ratings_presence(df: DataFrame) -> DataFrame:
    """``rating`` 1.0 for every review: presence is the signal when no vote exists."""
    return df.withColumn("rating", F.lit(1.0))


def ratings_explicit(df: DataFrame, col: str = "recommended", high: float = 5.0, low: float = 1.0) -> DataFrame:
    """``rating`` ``high`` when recommended, else ``low``.

    A boolean column is used as is (null is not recommended); a text column counts only the
    exact 'True'.
    """
    field = df.schema[col].dataType.simpleString()
    rec = F.coalesce(F.col(col), F.lit(False)) if field == "boolean" else exact_true(col)
    return df.withColumn("rating", F.when(rec, F.lit(high)).otherwise(F.lit(low)))


def keyed_split(df: DataFrame, key: str = "review_id", train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``split``: 'train' when the key's hash unit is below ``train_share``, else 'test'.

    Rows sharing a key share a split, and the split never depends on partitioning.
    """
    unit = split_unit(key, seed)
    return df.withColumn("split", F.when(unit < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")))


def split_ratings(
    df: DataFrame,
    weights: tuple[float, float] = (0.8, 0.2),
    seed: int = 42,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test sets.

    With ``key`` the split is a hash of the key (reproducible anywhere); without it, it is
    ``randomSplit`` with ``seed``.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    marked = keyed_split(df, key, weights[0] / sum(weights), seed)
    return (
        marked.where(F.col("split") == "train").drop("split"),
        marked.where(F.col("split") == "test").drop("split"),
    )
