"""Find similar token sets without an all-pairs comparison.

MinHash LSH generates candidate pairs (Broder, "On the resemblance and containment of documents", 1997),
lossless filters prune them, and exact Jaccard similarity is computed for the rest. There are no false
positives, and each true match is missed with a probability of at most ``MISS_RATE``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    try_divide,
    xxhash64,
)

from shelfline.operators.pairs import generate_group_pairs
from shelfline.scratch import store
from shelfline.session import shuffle_partitions

HASHES_PER_BAND = 6
MISS_RATE = 0.01


def trigrams(text: Column) -> Column:
    """Return the distinct substrings of three code points."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity (intersection over union) of two sets, or null if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return try_divide(intersection_size, size(left) + size(right) - intersection_size)


def find_similar_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Return (a, b, similarity), with a < b, for pairs of ``items`` (id, tokens) at or above ``threshold``.

    Identical token sets are deduplicated before the search, and pairs of items with identical sets are never missed.
    """
    items = store(items.select("id", sort_array("tokens").alias("tokens"))).filter(
        "size(tokens) > 0"
    )
    token_sets = store(
        items.select("tokens")
        .distinct()
        .withColumn("set_id", monotonically_increasing_id())
    )
    members = store(items.join(token_sets, "tokens").select("set_id", "id"))
    similar_sets = (
        find_candidate_pairs(token_sets, threshold)
        .join(token_sets.toDF("tokens_a", "a"), "a")
        .join(token_sets.toDF("tokens_b", "b"), "b")
        .select("a", "b", jaccard("tokens_a", "tokens_b").alias("similarity"))
        .filter(col("similarity") >= threshold)
    )
    cross_set_pairs = (
        similar_sets.join(members.toDF("a", "x"), "a")
        .join(members.toDF("b", "y"), "b")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b", "similarity")
    )
    return cross_set_pairs.union(
        generate_group_pairs(members, "set_id", "id").withColumn("similarity", lit(1.0))
    )


def assign_lsh_buckets(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Return (bucket, set_id), using enough bands to stay within ``MISS_RATE`` for pairs at the threshold."""
    band_miss_rate = 1 - threshold**HASHES_PER_BAND
    num_bands = (
        math.ceil(math.log(MISS_RATE, band_miss_rate))
        if band_miss_rate > MISS_RATE
        else 1
    )
    minhashes = [
        F.min(xxhash64("token", "band", lit(i))) for i in range(HASHES_PER_BAND)
    ]
    # Repartition before exploding so that the aggregation needs no further shuffle.
    return (
        token_sets.repartition(shuffle_partitions(token_sets.sparkSession), "set_id")
        .select("set_id", explode("tokens").alias("token"))
        .withColumn("token", xxhash64("token"))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("set_id", "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .select("bucket", "set_id")
    )


def find_candidate_pairs(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Return distinct pairs (a, b) of ``token_sets`` (set_id, tokens) that share a bucket and may meet ``threshold``.

    Prefix filtering subdivides each bucket by its sets' rarest tokens, since similar sets must share one of those
    (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006). Sets that
    share only frequent tokens are never paired. Size and bitmap filters prune most other pairs before the shuffle:
    the size difference and the Hamming distance between token bitmaps are lower bounds on the symmetric difference.
    """
    buckets = store(assign_lsh_buckets(token_sets, threshold))
    shared_buckets = buckets.join(
        store(buckets.groupBy("bucket").count().filter("count > 1")),
        "bucket",
        "left_semi",
    )
    bitmaps = [
        f"aggregate(tokens, 0L, (bits, token) -> bits ^ shiftleft(1L, hash(token, {seed})))"
        for seed in (0, 1)
    ]
    member_expr = f"struct(set_id, size(tokens) AS size, {bitmaps[0]} AS bits, {bitmaps[1]} AS more_bits) AS member"
    tokens = token_sets.selectExpr("set_id", member_expr, "tokens").select(
        "set_id", "member", explode("tokens").alias("token")
    )
    # Subtract an epsilon so that floating-point rounding cannot exclude a pair exactly at the threshold.
    min_similarity = threshold - 1e-9
    prefix_tokens = (
        tokens.join(store(tokens.groupBy("token").count()), "token")
        .withColumn(
            "rarer",
            row_number().over(Window.partitionBy("set_id").orderBy("count", "token"))
            - 1,
        )
        .filter(col("rarer") <= (1 - min_similarity) * col("member.size"))
    )
    sub_buckets = store(
        shared_buckets.join(prefix_tokens, "set_id").select(
            xxhash64("bucket", "token").alias("part"), "member"
        )
    )
    min_distance = "greatest(abs(a.size - b.size), bit_count(a.bits ^ b.bits), bit_count(a.more_bits ^ b.more_bits))"
    max_allowed_distance = (
        (1 - min_similarity) / (1 + min_similarity) * expr("a.size + b.size")
    )
    pairs = generate_group_pairs(sub_buckets, "part", "member").filter(
        expr(min_distance) <= max_allowed_distance
    )
    return pairs.selectExpr("a.set_id AS a", "b.set_id AS b").distinct()
