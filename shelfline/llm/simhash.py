"""Near-duplicate detection using SimHash with pigeonhole blocking.

Each fingerprint is split into ``max_distance + 3`` blocks. Two fingerprints within that Hamming distance match on at
least three blocks, so joining on every combination of three blocks finds all such pairs (Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling", 2007). Distance 3 gives 20 blocking keys of about 32 bits, on which
unrelated documents rarely collide, even among billions. Fingerprints are deduplicated before the join, so exact
duplicates count once.

A large cluster of near duplicates still produces hot keys. These are split by the same principle: the bits that vary
within the key are divided into ``max_distance + 1`` blocks, and close fingerprints must match on one of those too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from shelfline.llm.documents import document_key, let, lookup_rows_by_key, text_bytes
from shelfline.operators.graphs import connected_components
from shelfline.scratch import store, store_with_metrics
from shelfline.session import shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BLOCKS_PER_KEY = 3
# Approximate number of fingerprints per tile. A task compares one pair of tiles at a time.
TILE_SIZE = 1024
# Keys with more tiles than this are split into subkeys, which is cheaper than comparing all their tile pairs.
TILES_PER_KEY = 32
SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the text's shingles."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (key, fingerprint, first) for each row, where ``first`` is the minimum key in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. A text shorter than a shingle counts
    as one shingle; a null or blank text has fingerprint zero and is matched like any other. Duplicate rows are
    preserved, rows that share an id are matched on their own texts, and null ids sort last. Empty input gives empty
    output.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
            )

    texts = docs.select(document_key(docs), text_bytes())
    rows = store(
        texts.mapInArrow(
            fingerprint_batches, texts.select("key").schema.add("fingerprint", "long")
        )
    )
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    nodes = store(rows.groupBy("fingerprint").agg(F.min(sort_key).alias("least")))

    components = connected_components(
        near_duplicate_edges(nodes.select("fingerprint"), max_distance)
    )
    component_ids = components.selectExpr("node AS fingerprint", "component")
    nodes = store(nodes.join(component_ids, "fingerprint", "left"))
    members = nodes.filter("component IS NOT NULL")
    min_keys = store(members.groupBy("component").agg(F.min("least").alias("least")))
    labels = (
        members.drop("least")
        .join(min_keys, "component")
        .unionByName(nodes.filter("component IS NULL"))
    )
    return rows.join(labels, "fingerprint").select(
        "key", "fingerprint", col("least.key").alias("first")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each group from ``find_near_duplicate_groups``, with all its columns."""
    return lookup_rows_by_key(
        docs,
        find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
            "key = first"
        ),
    )


def block_masks(max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    n_blocks = max_distance + BLOCKS_PER_KEY
    blocks = [
        sum(1 << bit for bit in range(64 * i // n_blocks, 64 * (i + 1) // n_blocks))
        for i in range(n_blocks)
    ]
    return (
        np.array([*map(sum, combinations(blocks, BLOCKS_PER_KEY))], np.uint64)
        .view(np.int64)
        .tolist()
    )


def assign_blocking_keys(
    fingerprints: DataFrame,
    max_distance: int,
    tile_size: int = TILE_SIZE,
    tiles_per_key: int = TILES_PER_KEY,
) -> DataFrame:
    """Return (block, tiles, fingerprint) such that distinct fingerprints within ``max_distance`` share a blocking key.

    Hot keys, those with more than ``tiles_per_key`` tiles, are split into subkeys. Each pass fixes a fraction of the
    bits that still vary, so few passes are needed and comparisons per fingerprint do not grow with the corpus.
    """
    keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in block_masks(max_distance)
    ]
    candidates = fingerprints.select(
        "fingerprint", explode(array(*keys)).alias("block")
    )
    n_tiles = ceil(col("count") / tile_size).alias("tiles")
    # Above the second bound, more than ``max_distance`` bits must vary, so each subkey fixes at least one.
    is_hot_key = col("count") > max(tiles_per_key * tile_size, 1 << max_distance)
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    masks = _split_bits_round_robin(col("varying"), max_distance + 1).alias("masks")
    subkeys = transform(
        "masks",
        lambda mask: xxhash64("block", mask, mask.bitwiseAND(col("fingerprint"))),
    )
    results = []
    while True:
        key_counts = candidates.groupBy("block").count().filter("count > 1")
        key_counts, metrics = store_with_metrics(
            key_counts, crowded=count_if(is_hot_key)
        )
        # Materialize, or Spark would estimate the exploded keys from the fingerprint count and broadcast them.
        candidates = store(candidates.join(key_counts, "block", "left_semi"))
        results.append(
            candidates.join(key_counts.filter(~is_hot_key), "block").select(
                "block", n_tiles, "fingerprint"
            )
        )
        if not metrics["crowded"]:
            return reduce(DataFrame.union, results)
        hot_key_rows = candidates.join(
            key_counts.filter(is_hot_key), "block", "left_semi"
        )
        split_masks = store(
            hot_key_rows.groupBy("block").agg(varying_bits).select("block", masks)
        )
        candidates = candidates.join(split_masks, "block").select(
            "fingerprint", explode(subkeys).alias("block")
        )


def near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    tile_size: int = TILE_SIZE,
    tiles_per_key: int = TILES_PER_KEY,
) -> DataFrame:
    """Return edges (a, b) over distinct fingerprints with the same connectivity as all pairs within ``max_distance``.

    The fingerprints of each blocking key are split into tiles, and tile pairs are distributed across the cluster, so
    no task holds an entire hot key. Each task emits a spanning forest of its matches instead of every matching pair.
    """
    tiles = (
        assign_blocking_keys(fingerprints, max_distance, tile_size, tiles_per_key)
        .groupBy(
            "block", "tiles", pmod(xxhash64("fingerprint"), col("tiles")).alias("tile")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    left = tiles.selectExpr(
        "block", "tile AS i", "explode(sequence(tile, tiles - 1)) AS j", "members AS xs"
    )
    right = tiles.selectExpr(
        "block", "explode(sequence(0L, tile)) AS i", "tile AS j", "members AS ys"
    )
    # Tile pairs are small but expensive to compare, so Spark must not coalesce these partitions.
    repartitioned = left.repartition(
        shuffle_partitions(fingerprints.sparkSession), "block", "i", "j"
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_pairs = zip(
                *(batch[side].to_numpy(zero_copy_only=False) for side in ("xs", "ys"))
            )
            a, b = _spanning_forest(
                np.hstack(
                    [
                        _pairs_within_distance(xs, ys, max_distance)
                        for xs, ys in tile_pairs
                    ]
                )
            )
            yield pa.record_batch({"a": a, "b": b})

    return (
        repartitioned.join(right, ["block", "i", "j"])
        .select("xs", "ys")
        .mapInArrow(compare_tiles, "a long, b long")
    )


def _split_bits_round_robin(value: Column, n_masks: int) -> Column:
    """Distribute the set bits of ``value`` round-robin across an array of ``n_masks`` masks."""

    def build_mask(bits: Column, idx: int) -> Column:
        return aggregate(
            F.filter(bits, lambda _, i: i % n_masks == idx),
            expr("0L"),
            lambda a, b: a.bitwiseOR(b),
        )

    all_bits = expr("transform(sequence(0, 63), i -> shiftleft(1L, i))")
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(value) != 0)
    return let(
        set_bits, lambda bits: array(*(build_mask(bits, idx) for idx in range(n_masks)))
    )


def _pairs_within_distance(
    xs: np.ndarray, ys: np.ndarray, max_distance: int
) -> np.ndarray:
    i, j = np.nonzero(
        np.bitwise_count((xs[:, None] ^ ys).view(np.uint64)) <= max_distance
    )
    edges = np.array([xs[i], ys[j]])
    return _spanning_forest(edges) if len(i) > 2 * (len(xs) + len(ys)) else edges


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges`` (a 2 x N array) to one edge from each component's minimum node to each of its other nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes[roots], nodes])[:, nodes[roots] != nodes]
