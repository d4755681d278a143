"""Joins on keys that may be skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.scratch import materialize

# Approximate number of rows on each side of a self-join tile.
TILE_SIDE = 1000
# At a few dozen bytes per row of keys, this limits a broadcast to about 30 MB.
BROADCAST_ROWS = 500_000
# A join key that would produce more rows than this is salted across several shards.
ROWS_PER_SHARD = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows on a possibly skewed key to a summary aggregated by that same key.

    Spark broadcasts the summary if it turns out to be small. Otherwise it can split a skewed key across
    tasks, but only when both sides come directly from a shuffle, which an aggregate by the join key
    does not. The rebalance hint adds that shuffle.
    """
    return rows.join(summary.hint("rebalance"), on, how)


def broadcast_if_small(
    keys: DataFrame, count: int, max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row `count` is at most `max_rows`. Larger ones are shuffled."""
    return F.broadcast(keys) if count <= max_rows else keys


def skew_join(
    rows: DataFrame, other_rows: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Run a many-to-many join, salting hot keys. Both inputs are read twice, so they should be materialized.

    Spark detects skew by input size, so it misses keys with few input rows but a large output. Here each key is
    sharded by output size: `rows` are salted by a hash of `spread_by`, and `other_rows` are replicated to every shard.
    """
    key_counts = (
        rows.groupBy(key)
        .agg(F.count("*").alias("own"))
        .join(other_rows.groupBy(key).count(), key)
    )
    num_shards = F.least(
        "own", F.ceil(F.col("own") / ROWS_PER_SHARD * F.col("count"))
    ).alias("_shards")
    hot_keys = materialize(key_counts.select(key, num_shards).filter("_shards > 1"))
    rows, other_rows = (
        df.join(hot_keys, key, "left").fillna(1, "_shards") for df in (rows, other_rows)
    )
    salted = rows.withColumn("_shard", F.pmod(F.xxhash64(spread_by), "_shards"))
    replicated = other_rows.withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    )
    return salted.join(replicated, [key, "_shard"]).drop("_shard", "_shards")


def self_join_within_groups(
    rows: DataFrame, group_cols: Sequence[str], condition: Column
) -> DataFrame:
    """Return the pairs of rows within each group that satisfy `condition`, as structs `a` and `b`.

    A large group is split into a grid of tiles, each with its own join key, to distribute its comparisons
    across the cluster. Single-row groups are dropped before the join.
    """
    group_sizes = rows.groupBy(*group_cols).count().filter(F.col("count") > 1)
    grid = group_sizes.select(
        *group_cols, F.ceil(F.col("count") / TILE_SIDE).alias("_side")
    )
    payload = F.struct(*(name for name in rows.columns if name not in group_cols))
    with_grid = join_summary(rows, grid, list(group_cols))
    salt = F.pmod(F.xxhash64(payload), "_side") + 1
    all_salts = F.explode(F.sequence(F.lit(1), "_side"))
    left = with_grid.select(
        *group_cols, salt.alias("_row"), all_salts.alias("_column"), payload.alias("a")
    )
    right = with_grid.select(
        *group_cols, all_salts.alias("_row"), salt.alias("_column"), payload.alias("b")
    )
    return (
        left.join(right, [*group_cols, "_row", "_column"])
        .filter(condition)
        .select("a", "b")
    )
