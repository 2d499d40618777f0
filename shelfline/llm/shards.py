"""Reshard a Parquet corpus into evenly sized shards with minimal data movement.

A shard is a list of files in a manifest. A minimum-cost flow determines how many bytes to transfer between shards.
A file that fits within one transfer only needs a new manifest entry. The rest, at most one per transfer, are split
into blocks and rewritten. No text is shuffled and no file is modified or deleted, so the old layout stays readable.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shelfline.folders import Folder, escape_glob
from shelfline.llm.documents import column
from shelfline.llm.transfers import (
    Transfer,
    assign_blocks,
    match_senders_to_receivers,
    plan_transfers,
)

# Within a file, rows are bucketed into blocks by text hash, then into stripes within each block by row index.
BLOCKS = 4096
STRIPES = 256
# The whole manifest is held in memory, like Spark's file listing for any table, and broadcast. Larger ones are rejected.
MAX_FILES = 2_000_000
MANIFEST = "manifest.json"


class ShardFile(NamedTuple):
    shard: int
    root: str  # root path of the table that contains the file
    path: str
    rows: int
    size: int


def row_size() -> Column:
    """Return the size of a ``row``: its text length in bytes (0 if null) plus one."""
    return zeroifnull(octet_length("row.text")).cast("long") + 1


@dataclass(frozen=True)
class Shards:
    """Documents in numbered shards. Rows are identified by file and row index, so ids may be null or duplicated."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_table(cls, spark: SparkSession, location: str) -> Shards:
        """Load a plain Parquet table with a ``text`` column as one shard per file, largest first."""
        schema = spark.read.parquet(escape_glob(location)).schema
        files = sorted(
            _measure_files(spark, schema, location), key=lambda file: -file.size
        )
        return cls(
            spark,
            schema,
            [file._replace(shard=shard) for shard, file in enumerate(files)],
        )

    @classmethod
    def load(cls, folder: Folder) -> Shards:
        """Load the layout that ``reshard`` wrote to ``folder``."""
        manifest = json.loads(folder.read_text(MANIFEST))
        return cls(
            folder.spark,
            StructType.fromJson(manifest["schema"]),
            [*map(ShardFile._make, manifest["files"])],
        )

    def read(self) -> DataFrame:
        """Return (shard, slot, row): each document's shard, 0-based position in it, and all columns as a struct."""
        row_counts, entries = Counter(), []
        for file in self.files:
            entries.append((file.path, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        manifest = broadcast(
            self.spark.createDataFrame(
                entries, "path string, shard int, first_slot long"
            )
        )
        return (
            self._rows(self.files)
            .join(manifest, "path")
            .selectExpr("shard", "first_slot + index AS slot", "row")
        )

    def reshard(
        self,
        weights: int | Sequence[int],
        folder: Folder,
        site: Callable[[int], Hashable] = lambda shard: None,
    ) -> Shards:
        """Write a layout to a new ``folder``, sized in proportion to ``weights``. An int gives that many equal shards.

        Shards end up within a block or two of their target size, unless individual texts are larger. Identical texts
        in a file stay together unless they would exceed half a shard. All rows are preserved, including duplicates;
        empty input gives empty shards. The manifest is written last, so a failed run commits no layout.
        """
        weights = [1] * weights if isinstance(weights, int) else weights
        if min(weights, default=0) < 0 or not sum(weights):
            raise ValueError("shares must not be negative, and one must be positive")
        total_size = sum(file.size for file in self.files)
        bounds = [
            total_size * cum_weight // sum(weights)
            for cum_weight in accumulate(weights, initial=0)
        ]
        transfers = self._portions(
            [end - start for start, end in pairwise(bounds)], site
        )
        files = [
            file._replace(shard=parts[0].target)
            for file, parts in transfers.items()
            if len(parts) == 1
        ]
        if files_to_split := {
            file: parts for file, parts in transfers.items() if len(parts) > 1
        }:
            files += self._rewrite(
                files_to_split,
                total_size / np.count_nonzero(weights),
                str(folder / "files"),
            )
        folder.write_text(
            MANIFEST, json.dumps({"schema": self.schema.jsonValue(), "files": files})
        )
        return Shards(self.spark, self.schema, files)

    def _portions(
        self, capacities: Sequence[int], site: Callable[[int], Hashable]
    ) -> dict[ShardFile, list[Transfer]]:
        """Plan how many bytes of each file go to each target shard."""
        files_by_shard = defaultdict(deque)
        targets_by_shard = defaultdict(deque)
        transfers = defaultdict(list)
        for file in self.files:
            files_by_shard[file.shard].append((file, file.size))
        sizes = [
            sum(size for _, size in files_by_shard[shard])
            for shard in range(max(files_by_shard, default=-1) + 1)
        ]
        for origin, target, size in plan_transfers(sizes, capacities, site):
            targets_by_shard[origin].append((target, size))
        for shard, files in files_by_shard.items():
            for transfer in match_senders_to_receivers(files, targets_by_shard[shard]):
                transfers[transfer.origin].append(transfer)
        return transfers

    def _rewrite(
        self,
        transfers: Mapping[ShardFile, list[Transfer]],
        shard_size: float,
        root: str,
    ) -> list[ShardFile]:
        targets = {
            file.path: [(part.target, part.size) for part in parts]
            for file, parts in transfers.items()
        }
        stripe_id = (
            pmod(xxhash64("row.text"), lit(BLOCKS)) * STRIPES + col("index") % STRIPES
        )
        rows = self._rows(list(transfers)).withColumn("strand", stripe_id)

        def build_routes(stripes: pa.Table) -> pa.Table:
            return _build_routing_table(
                stripes.sort_by("strand"),
                targets[stripes["path"][0].as_py()],
                shard_size,
            )

        stripes = rows.groupBy("path", "strand").agg(F.sum(row_size()).alias("size"))
        routes = stripes.groupBy("path").applyInArrow(
            build_routes, "file string, low long, high long, shard long"
        )
        # Small enough to broadcast: one route per transfer, plus two per large block (at most 64 per shard).
        routed = rows.join(
            broadcast(routes), expr("path = file AND strand BETWEEN low AND high")
        )
        partition_col = f"shard_{uuid.uuid4().hex[:8]}"
        routed.select("row.*", col("shard").alias(partition_col)).write.partitionBy(
            partition_col
        ).parquet(root)
        files = _measure_files(self.spark, self.schema, root)
        return [
            file._replace(
                shard=int(re.search(rf"/{partition_col}=(\d+)/", file.path)[1])
            )
            for file in files
        ]

    def _rows(self, files: Sequence[ShardFile]) -> DataFrame:
        paths = defaultdict(list)
        for file in files:
            paths[file.root].append(unquote(file.path))
        if not paths:
            schema = (
                StructType()
                .add("path", "string")
                .add("index", "long")
                .add("row", self.schema)
            )
            return self.spark.createDataFrame([], schema)
        return reduce(
            DataFrame.union,
            (_scan(self.spark, self.schema, root, paths[root]) for root in paths),
        )


def _build_routing_table(
    stripes: pa.Table, targets: Sequence[tuple[int, int]], shard_size: float
) -> pa.Table:
    """Map contiguous ranges of one file's stripes to their target shards."""
    stripe_ids = stripes["strand"].to_numpy()
    sizes = stripes["size"].to_numpy()
    blocks, (shards, target_sizes) = stripe_ids // STRIPES, zip(*targets)
    is_oversized = np.bincount(blocks, sizes)[blocks] > shard_size / 2
    group_starts = np.flatnonzero((np.diff(blocks, prepend=-1) > 0) | is_oversized)
    assignments = assign_blocks(
        np.add.reduceat(sizes, group_starts), target_sizes, heavy=shard_size / 64
    )
    run_starts = np.flatnonzero(np.diff(assignments, prepend=-1))
    lows = stripe_ids[group_starts[run_starts]]
    highs = np.append(lows[1:], BLOCKS * STRIPES) - 1
    shard = np.array(shards)[assignments[run_starts]]
    return pa.table(
        {
            "file": stripes["path"][: len(lows)],
            "low": lows,
            "high": highs,
            "shard": shard,
        }
    )


def _scan(
    spark: SparkSession, schema: StructType, root: str, paths: Sequence[str]
) -> DataFrame:
    # Partition columns exist only in the directory names under the root, so Spark needs basePath to discover them.
    options = {} if Folder(spark, root).is_file() else {"basePath": root}
    df = spark.read.schema(schema).options(**options).parquet(*map(escape_glob, paths))
    metadata = df.metadataColumn("_metadata")
    row = struct(*map(column, schema.names)).alias("row")
    return df.select(
        metadata["file_path"].alias("path"), metadata["row_index"].alias("index"), row
    )


def _measure_files(
    spark: SparkSession, schema: StructType, root: str
) -> list[ShardFile]:
    stats = (
        _scan(spark, schema, root, [root])
        .groupBy("path")
        .agg(count("*"), F.sum(row_size()))
        .take(MAX_FILES + 1)
    )
    if len(stats) > MAX_FILES:
        raise ValueError(f"{root} has over {MAX_FILES} files; compact it first")
    return [ShardFile(0, root, *file_stats) for file_stats in sorted(stats)]
