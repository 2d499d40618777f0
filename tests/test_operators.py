"""Tests comparing the generic operators with brute-force results on random synthetic data with one hot key."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, sort_array, xxhash64

from shelfline.functions.dates import utc
from shelfline.matching.duplicates import alphanumeric_key, find_similar_names
from shelfline.operators.batch_step import map_batches
from shelfline.operators.compare import diff_row_counts
from shelfline.operators.latest import get_latest_rows
from shelfline.operators.ordered import (
    count_before,
    next_non_null,
    max_before,
    previous_non_null,
    sum_before,
    with_running_aggregates,
)
from shelfline.operators.pairs import generate_group_pairs
from shelfline.operators.point_in_time import with_value_as_of
from shelfline.operators.similarity import (
    assign_lsh_buckets,
    find_candidate_pairs,
    find_similar_pairs,
    trigrams,
)
from shelfline.plans.entities import current_accounts
from shelfline.reports.baskets import find_product_pairs
from shelfline.sources.bronze import ACCOUNTS, Bronze


def timestamp_at_hour(hour):
    return None if hour is None else utc("2023-01-01") + timedelta(hours=hour)


def test_get_latest_rows_keeps_whole_row_and_breaks_ties_by_greatest_value(spark):
    rows = [
        ("k", "z", "z", 1),
        ("k", "b", None, 2),
        ("k", None, "z", 2),
        ("k", "z", "z", None),
        (None, "a", "a", None),
    ]
    latest_df = get_latest_rows(
        spark.createDataFrame(rows, "key string, x string, y string, at int"),
        ["key"],
        ["at"],
    )
    assert set(map(tuple, latest_df.collect())) == {
        ("k", "b", None, 2),
        (None, "a", "a", None),
    }


@pytest.mark.parametrize(
    ("keys", "sliced"), [(["key"], False), (["key"], True), ([], True)]
)
def test_running_aggregates_match_brute_force(spark, request, keys, sliced):
    if sliced:
        request.getfixturevalue("thin_slices")
    rng = Random(1)
    # Values are sparse so that some slices are all null and must propagate state from neighbouring slices.
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(60)}"]),
            ts,
            ts * 37 % 101 if ts % 29 < 2 else None,
        )
        for ts in rng.sample(range(900), 900)
    ]
    value = col("value")
    aggregates = {
        "n": count_before(),
        "sum": sum_before(value),
        "max": max_before(value),
        "last": previous_non_null(value),
        "next": next_non_null(value),
    }
    result = with_running_aggregates(
        spark.createDataFrame(rows, "key string, at int, value int"),
        keys,
        ["at"],
        **aggregates,
    )

    expected = set()
    for key, ts, current in rows:
        group = sorted(row[1:] for row in rows if row[0] == key or not keys)
        preceding = [value for other_ts, value in group if other_ts < ts]
        non_null = [value for value in preceding if value is not None]
        next_value = next(
            (value for other_ts, value in group if other_ts > ts and value is not None),
            None,
        )
        expected.add(
            (
                key,
                ts,
                current,
                len(preceding),
                sum(non_null),
                max(non_null, default=None),
                [None, *non_null][-1],
                next_value,
            )
        )
    assert Counter(map(tuple, result.collect())) == Counter(expected)


@pytest.mark.parametrize("max_packed", [1000, 4])
def test_as_of_lookup_handles_overlapping_versions(spark, thin_slices, max_packed):
    rng = Random(2)

    def random_key():
        return rng.choice(["hot", "hot", f"k{rng.randrange(25)}"])

    versions = []
    for _ in range(200):
        start = rng.randrange(300)
        end = (
            None
            if rng.random() < 0.02
            else start + rng.choice([-1, 0, 1, 1, 2, 3, 5, 40])
        )
        versions.append((random_key(), rng.choice([None, *range(9)]), start, end))
    events = [
        (
            n,
            rng.choice([None, random_key(), random_key()]),
            rng.choice([None, *range(-2, 350)]),
        )
        for n in range(900)
    ]

    result = with_value_as_of(
        spark.createDataFrame(
            [(n, k, timestamp_at_hour(t)) for n, k, t in events],
            "n int, key string, at timestamp",
        ),
        spark.createDataFrame(
            [
                (k, price, timestamp_at_hour(start), timestamp_at_hour(end))
                for k, price, start, end in versions
            ],
            "key string, price int, __START_AT timestamp, __END_AT timestamp",
        ),
        "key",
        "at",
        "found",
        col("price"),
        max_packed,
    )

    def get_price_at(lookup_key, ts):
        valid_versions = [
            (start, price is not None, price)
            for key, price, start, end in versions
            if key == lookup_key
            and ts is not None
            and start <= ts
            and (end is None or ts < end)
        ]
        return max(valid_versions, default=[None])[-1]

    assert sorted((row.n, row.found) for row in result.collect()) == [
        (n, get_price_at(k, t)) for n, k, t in events
    ]


def test_generates_all_pairs_for_small_and_large_groups(spark):
    groups = {"alone": [1], "small": [3, 1, 2], "large": list(range(40))}
    members_df = spark.createDataFrame(
        [(name, m) for name in groups for m in groups[name]], "g string, m int"
    )
    expected = Counter(
        pair for group in groups.values() for pair in combinations(sorted(group), 2)
    )
    assert (
        Counter(
            map(
                tuple,
                generate_group_pairs(members_df, "g", "m", block_size=4).collect(),
            )
        )
        == expected
    )


def test_product_pair_counts_are_exact_for_bulk_orders(spark):
    rng = Random(3)
    baskets = [rng.sample(range(40), rng.choice([1, 2, 3, 4])) for _ in range(80)]
    baskets += [rng.sample(range(45), size) for size in (6, 9, 20, 20, 45)]
    line_items = [
        ("A", "S", timestamp_at_hour(i), f"P{p:02d}", 1)
        for i, basket in enumerate(baskets)
        for p in basket
    ]
    schema = "account_id string, store_id string, transaction_ts timestamp, product_id string, quantity int"
    result = find_product_pairs(
        spark.createDataFrame(line_items + line_items[:20], schema), bulk_size=5
    )

    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (f"P{a:02d}", f"P{b:02d}", count)
        for (a, b), count in sorted(counts.items())
        if count >= 3
    ]
    assert sorted(row[:3] for row in result.collect()) == expected


def test_trigrams_use_unicode_code_points(spark):
    df = spark.createDataFrame([("ab",), ("aaaa",), ("𐐨a𐐨b",)], "t string")
    assert [row[0] for row in df.select(trigrams(col("t"))).collect()] == [
        [],
        ["aaa"],
        ["𐐨a𐐨", "a𐐨b"],
    ]


def test_similarity_join_has_high_recall_and_filters_drop_no_matches(spark):
    rng = Random(4)
    common_tokens = [f"c{i}" for i in range(8)]
    bases = [
        common_tokens + [f"t{rng.randrange(500)}" for _ in range(10)] for _ in range(60)
    ]
    token_sets = [
        set(rng.sample(base, rng.randint(15, 18))) for base in bases for _ in range(4)
    ] + [set(), set()]
    items_df = spark.createDataFrame(
        list(enumerate(map(list, token_sets))), "id int, tokens array<string>"
    )
    scored_pairs = (
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(token_sets), 2)
        if a
    )
    expected = {pair for pair in scored_pairs if pair[2] >= 0.7}

    actual = sorted(map(tuple, find_similar_pairs(items_df, 0.7).collect()))
    assert len(set(actual)) == len(actual) >= 0.97 * len(expected)
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected

    sets_df = items_df.toDF("set_id", "tokens")
    buckets = defaultdict(set)
    for bucket, set_id in assign_lsh_buckets(sets_df, 0.7).collect():
        buckets[set_id].add(bucket)
    assert {(a, b) for a, b, _ in expected if buckets[a] & buckets[b]} <= set(
        find_candidate_pairs(sets_df, 0.7).collect()
    )


def test_candidate_pair_count_scales_with_name_match_count(
    spark, extract, large_extract
):
    def candidates_per_match(tables: str) -> float:
        accounts_df = current_accounts(Bronze(spark, tables).read(ACCOUNTS), "Name")
        sets_df = accounts_df.select(
            sort_array(trigrams(alphanumeric_key("Name"))).alias("tokens")
        ).distinct()
        candidates_df = find_candidate_pairs(
            sets_df.withColumn("set_id", xxhash64("tokens")), 0.7
        )
        return candidates_df.count() / find_similar_names(accounts_df).count()

    assert candidates_per_match(large_extract) < 2 * candidates_per_match(extract)


def test_map_batches_matches_columns_by_name(spark):
    def transform(batch):
        return pd.DataFrame({"extra": 0, "twice": batch["id"] * 2, "id": batch["id"]})

    assert map_batches(
        spark.range(2), transform, {"id": "long", "twice": "int"}
    ).collect() == [(0, 0), (1, 2)]
    assert (
        map_batches(
            spark.range(2), lambda batch: pd.DataFrame(), {"id": "long"}
        ).collect()
        == []
    )
    with pytest.raises(PythonException, match="thrice"):
        map_batches(spark.range(2), transform, {"thrice": "int"}).collect()


def test_diff_row_counts_treats_nulls_as_equal(spark):
    before, after = (
        [(value,) for value in values]
        for values in ([None, "a", "b", "b"], [None, "b", "c"])
    )
    diff_df = diff_row_counts(
        *(spark.createDataFrame(rows, "v string") for rows in (before, after)), ["v"]
    )
    assert sorted(diff_df.collect()) == [("a", 1, 0), ("b", 2, 1), ("c", 0, 1)]
