"""A multi-index Hamming join (Norouzi et al. 2012) over signatures of small symbols.

Items that share an index key form a *bucket*. Buckets are skewed (one may hold a third of all
items), so pairs are never generated by a self-join on the key. Instead, each bucket is assigned a
*host* group, and the members of all buckets with the same host are partitioned into blocks of
bounded size. A *tile* is a pair of blocks whose signatures are compared in one task.

The tiling functions take ``keys`` (``id``, ``key``) and ``items`` (``id``, ``group``, ``rank``,
``load``), and return ``id``, ``tile`` and ``block``. Items in the same group need not be compared.
The highest-ranked group in a bucket is its host, and items from other groups are *guests*.
``load`` is the fraction of a block's capacity that an item uses.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskframe.llm.tasks import ColumnArrays, flat_map
from riskframe.llm.words import combine, mix64
from riskframe.session import ScratchTables

BLOCK_ITEMS = 64


@dataclass(frozen=True)
class MultiIndex:
    """An index over signatures of ``chunks`` chunks of ``chunk_symbols`` symbols (up to 16 bits).

    By the pigeonhole principle, two signatures that differ in at most ``radius`` symbols have a
    chunk in which they differ in at most ``chunk_errors``. Each chunk yields one key for every way
    of omitting that many symbols, so such signatures always share a key.
    """

    chunks: int = 48
    chunk_symbols: int = 5
    chunk_errors: int = 1

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance within which every pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def matrix(self, signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert an Arrow column to a matrix with one row per signature."""
        return (
            pc.list_flatten(signatures)
            .to_numpy()
            .view(np.uint16)
            .reshape(-1, self.length)
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute all index keys, with one row per signature."""
        symbols = signatures.reshape(-1, self.chunks, self.chunk_symbols).astype(
            np.uint64
        )
        patterns = combinations(
            range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
        )
        keys = []
        for pattern_index, positions in enumerate(patterns):
            key = mix64(
                np.arange(self.chunks, dtype=np.uint64)
                + np.uint64(pattern_index * self.chunks + 1)
            )
            for position in positions:
                key = combine(key, symbols[:, :, position])
            keys.append(key)
        return np.hstack(keys).view(np.int64)

    def near(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the rows in ``candidates`` within the radius of ``row``, nearest first."""
        distances = np.count_nonzero(signatures[candidates] != signatures[row], axis=1)
        within_radius = distances <= self.radius
        return candidates[within_radius][
            np.argsort(distances[within_radius], kind="stable")
        ]


def hamming_join(
    signatures_df: DataFrame, index: MultiIndex, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return all id pairs ``low`` < ``high`` whose signatures are within the index's radius.

    ``id`` must be a unique bigint, and ``signature`` an array of ``index.length`` smallints.
    """

    def find_pairs(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        signatures = index.matrix(tile["signature"])
        row_pairs = [
            (row, neighbour)
            for row, candidates in iter_comparisons(tile["block"].to_numpy())
            for neighbour in index.near(signatures, row, candidates)
        ]
        id_pairs = np.sort(ids[np.array(row_pairs, int).reshape(-1, 2)])
        return pa.table({"low": id_pairs[:, 0], "high": id_pairs[:, 1]})

    with ScratchTables(signatures_df.sparkSession, "hamming") as tables:
        tiling_columns = {
            "group": col("id"),
            "rank": lit(0),
            "load": lit(1 / block_items),
        }
        items = tables.store(
            signatures_df.select("id", "signature").withColumns(tiling_columns)
        )
        tiles = build_covering_tiles(
            find_shared_keys(items, index, tables), items, tables
        )
        pairs = (
            tiles.join(items, "id")
            .groupBy("tile")
            .applyInArrow(find_pairs, "low long, high long")
        )
        return tables.result(pairs.distinct())


def find_shared_keys(
    signatures_df: DataFrame, index: MultiIndex, tables: ScratchTables
) -> DataFrame:
    """Return the ``id`` and ``key`` of every member of a bucket with more than one member."""

    def enumerate_keys(batch: pa.RecordBatch) -> ColumnArrays:
        keys = index.keys(index.matrix(batch["signature"]))
        return np.repeat(batch["id"], keys.shape[1]), keys.ravel()

    signatures_df = signatures_df.select("id", "signature")
    keys = tables.store(
        flat_map(signatures_df, enumerate_keys, "id bigint, key bigint", "signature")
    )
    shared_keys = tables.store(
        keys.groupBy("key").count().where("count > 1").drop("count")
    )
    return tables.replace(keys, keys.join(shared_keys.hint("shuffle_hash"), "key"))


def build_covering_tiles(
    keys: DataFrame, items: DataFrame, tables: ScratchTables
) -> DataFrame:
    """Build tiles covering every pair of items that share a key but belong to different groups.

    Blocks of the host group are never paired with each other, so the tile count for a very large
    group is only proportional to the number of other items in its buckets.
    """
    members = _assign_bucket_hosts(keys, items, tables).select(
        "id", col("host.group").alias("host")
    )
    is_guest = col("group") != col("host")
    members = _assign_blocks(members.distinct(), items, is_guest, tables)
    n_paired_blocks = col("guest_blocks") + when(
        is_guest, col("host_blocks")
    ).otherwise(0)
    block_pairs = members.withColumn(
        "other", explode(sequence(lit(0), n_paired_blocks - 1))
    )
    return _assign_tiles(block_pairs)


def build_seed_tiles(
    keys: DataFrame, items: DataFrame, tables: ScratchTables
) -> DataFrame:
    """Build tiles that compare each item with one block of its most likely matches.

    Each item must be its own group. It is assigned only to its highest-ranked host, and the host is
    added to each of its blocks. This takes linear work and finds enough pairs to merge large
    clusters of similar items before ``build_covering_tiles``.
    """
    best_hosts = (
        _assign_bucket_hosts(keys, items, tables)
        .groupBy("id")
        .agg(F.max("host")["group"].alias("host"))
    )
    guests = _assign_blocks(
        best_hosts.where(col("id") != col("host")), items, lit(True), tables
    )
    with_host = guests.select(explode(array("id", "host")).alias("id"), "host", "block")
    return _assign_tiles(with_host.distinct().withColumn("other", col("block")))


def iter_comparisons(blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row of a tile's first block with the candidate rows to compare it against."""
    left_rows = np.flatnonzero(blocks == blocks.min())
    right_rows = np.flatnonzero(blocks != blocks.min())
    for i, row in enumerate(left_rows):
        yield row, right_rows if len(right_rows) else left_rows[i + 1 :]


def _assign_bucket_hosts(
    keys: DataFrame, items: DataFrame, tables: ScratchTables
) -> DataFrame:
    """Return the members of each multi-group bucket, with its ``host`` struct (rank, group)."""
    ranked = items.select("id", struct("rank", "group").alias("host"))
    hosts = keys.join(ranked.hint("shuffle_hash"), "id").groupBy("key")
    hosts = hosts.agg(F.max("host").alias("host"), F.min("host").alias("last"))
    hosts = tables.store(hosts.where(col("host") != col("last")).drop("last"))
    return keys.join(hosts.hint("shuffle_hash"), "key")


def _assign_blocks(
    members: DataFrame, items: DataFrame, is_guest: Column, tables: ScratchTables
) -> DataFrame:
    """Hash-partition each host's members into blocks, numbering guest blocks before host blocks."""
    members = tables.store(members.join(items.select("id", "group", "load"), "id"))
    block_counts = members.groupBy("host").agg(
        ceil(F.sum(when(is_guest, col("load")).otherwise(0))).alias("guest_blocks"),
        ceil(F.sum(when(is_guest, 0).otherwise(col("load")))).alias("host_blocks"),
    )
    guest_block = pmod(xxhash64("id"), "guest_blocks")
    host_block = col("guest_blocks") + pmod(xxhash64("id"), "host_blocks")
    block = when(is_guest, guest_block).otherwise(host_block)
    return members.join(tables.store(block_counts), "host").withColumn("block", block)


def _assign_tiles(block_pairs: DataFrame) -> DataFrame:
    ordered_pair = least("block", "other").alias("first"), greatest(
        "block", "other"
    ).alias("second")
    return block_pairs.select(
        "id", struct("host", *ordered_pair).alias("tile"), "block"
    )
