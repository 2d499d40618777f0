"""Generate member pairs within groups. Callers should first prune the groups to plausible candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from shelfline.scratch import store_with_count
from shelfline.session import shuffle_partitions

BLOCK_SIZE = 256


def generate_group_pairs(
    df: DataFrame, group_key: str, member_column: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return all member pairs ``a`` < ``b`` within each group. ``df`` is read twice and must have no duplicates.

    Each task holds at most about ``block_size`` members of a group at a time: larger groups are hashed
    into blocks, and the block pairs are distributed across the cluster.
    """
    sizes = df.groupBy(group_key).count().filter(col("count") > block_size)
    large_groups, large_group_count = store_with_count(
        sizes.select(group_key, ceil(col("count") / block_size).alias("blocks"))
    )
    if not large_group_count:
        return generate_small_group_pairs(df, group_key, member_column)
    pairs = generate_small_group_pairs(
        df.join(large_groups, group_key, "left_anti"), group_key, member_column
    )
    return pairs.union(
        _generate_pairs_by_block(
            df.join(large_groups, group_key), group_key, member_column
        )
    )


def generate_small_group_pairs(
    df: DataFrame, group_key: str, member_column: str
) -> DataFrame:
    """Like ``generate_group_pairs``, but the caller must verify that no group exceeds ``BLOCK_SIZE`` members."""
    return (
        df.groupBy(group_key)
        .agg(sort_array(collect_list(member_column)).alias("members"))
        .filter("size(members) > 1")
        .select("members", posexplode("members").alias("index", "a"))
        .selectExpr("a", "explode(slice(members, index + 2, size(members))) AS b")
    )


def _generate_pairs_by_block(
    df: DataFrame, group_key: str, member_column: str
) -> DataFrame:
    block_id = pmod(xxhash64(member_column), col("blocks")).alias("block")
    blocks = df.groupBy(group_key, "blocks", block_id).agg(
        collect_list(member_column).alias("members")
    )
    left = blocks.selectExpr(
        group_key,
        "block AS i",
        "explode(sequence(block, blocks - 1)) AS j",
        "members AS xs",
    )
    right = blocks.selectExpr(
        group_key, "explode(sequence(0L, block)) AS i", "block AS j", "members AS ys"
    )
    # Each block pair is a small row that explodes into many, so Spark must not coalesce these partitions.
    return (
        left.repartition(shuffle_partitions(df.sparkSession), group_key, "i", "j")
        .join(right, [group_key, "i", "j"])
        .withColumn("x", explode("xs"))
        .withColumn("y", explode("ys"))
        .filter("i < j OR x < y")
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
    )
