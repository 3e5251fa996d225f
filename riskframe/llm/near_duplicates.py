"""Near-duplicate detection using a Hamming join of b-bit MinHash signatures.

1. Exact duplicates are collapsed, and texts that share too few shingles with the rest of the
   corpus to reach the threshold are pruned. Neither step can lose a match.
2. The multi-index join co-locates all signatures within its radius in tiles of bounded size, where
   candidate pairs are verified against their full shingle sets.
3. Only the connected components matter, so pairs that are already connected are never verified or
   emitted. A first, linear pass merges large clusters of near duplicates; a second pass covers
   every remaining pair.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from riskframe.llm import hamming
from riskframe.llm.shingles import ShingleSets, profile_shared_shingles
from riskframe.llm.tasks import ColumnArrays, flat_map
from riskframe.operators.graph import connected_components
from riskframe.operators.lookup import lookup_join
from riskframe.session import ScratchTables

_BLOCK_SHINGLES = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    The default index tolerates 95 differing symbols out of 240. A pair at exactly 75% similarity
    differs in 60 on average and exceeds the radius with a probability of two in ten million. The
    false negative rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    signature_bits: int = 16
    index: hamming.MultiIndex = hamming.MultiIndex()
    block_items: int = hamming.BLOCK_ITEMS

    def __post_init__(self) -> None:
        if not 1 <= self.signature_bits <= 16:
            raise ValueError("signature_bits must lie between 1 and 16")
        mismatch_prob = (1 - self.min_percent / 100) * (1 - 0.5**self.signature_bits)
        mean_distance = mismatch_prob * self.index.length
        if (
            self.index.radius
            < mean_distance + 3 * (mean_distance * (1 - mismatch_prob)) ** 0.5
        ):
            raise ValueError(
                f"The index's radius is too small for {self.min_percent}% similarity"
            )

    def reached(
        self, overlap: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return 100 * overlap >= self.min_percent * (size_sum - overlap)


def find_duplicate_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` and ``kept``.

    Documents match if the Jaccard similarity of their shingle sets reaches the threshold.
    ``component_id`` is the lowest id in the connected component, and that document is the one kept.

    Null or blank texts have no shingles and no matches. Rows with a null id are dropped. Rows that
    share an id count as one document; if their texts differ, the one with the lowest SHA-256 is used.
    """
    digest = unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")
    docs = docs.where(isnotnull("doc_id")).select(
        col("doc_id").cast("bigint"), digest, "text"
    )
    with ScratchTables(docs.sparkSession, "duplicates") as tables:
        doc_digests, texts = _profile_distinct_texts(docs, config, tables)
        signatures = tables.store(_compute_candidate_signatures(docs, texts, config))
        components = _find_components(signatures, config, tables).toDF(
            "id", "component"
        )
        texts = tables.replace(texts, texts.join(components, "id", "left"))
        min_id = when(col("n_shingles") > 0, coalesce("component", "id"))
        component_id = coalesce(min_id, "doc_id")
        is_canonical = (component_id == col("doc_id")).alias("kept")
        doc_components = doc_digests.join(texts, "digest")
        return tables.result(
            doc_components.select(
                "doc_id", "n_shingles", component_id.alias("component_id"), is_canonical
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group of near duplicates, plus all rows with a null ``doc_id``."""
    canonical_ids = (
        find_duplicate_components(docs, config).where("kept").select("doc_id")
    )
    deduplicated = docs.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return docs.where(isnull("doc_id")).unionByName(deduplicated)


def _profile_distinct_texts(
    docs: DataFrame, config: SimilarityConfig, tables: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return document digests, and each digest's lowest ``id``, ``n_shingles`` and ``n_shared``."""
    profile = profile_shared_shingles(docs, config.shingle_words, tables)
    stats = F.min(struct("digest", "owner", "n_shingles", "n_shared")).alias("figures")
    doc_stats = profile.where(isnotnull("doc_id")).groupBy("doc_id").agg(stats)
    doc_stats = tables.store(doc_stats.select("doc_id", "figures.*"))
    texts = doc_stats.groupBy("digest", "owner", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.min("n_shared").alias("nearby")
    )
    remote_counts = profile.where(isnull("doc_id")).groupBy("owner")
    texts = texts.join(
        remote_counts.agg(F.sum("n_shared").alias("elsewhere")), "owner", "left"
    )
    n_shared = least("n_shingles", col("nearby") + zeroifnull("elsewhere")).alias(
        "n_shared"
    )
    texts = tables.replace(
        profile, texts.select("id", "digest", "n_shingles", n_shared)
    )
    return doc_stats.select("doc_id", "digest"), texts


def _compute_candidate_signatures(
    docs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute shingles and signatures for distinct texts with enough shared shingles to match."""
    signature_length = config.index.length

    def compute_signatures(batch: pa.RecordBatch) -> ColumnArrays:
        shingle_sets = ShingleSets.of(batch["text"], config.shingle_words)
        symbols = (
            shingle_sets.signatures(signature_length, config.signature_bits)
            .view(np.int16)
            .ravel()
        )
        signatures = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * signature_length, symbols
        )
        return (
            batch["doc_id"],
            shingle_sets.sizes,
            batch["n_shared"],
            signatures,
            shingle_sets.as_lists(),
        )

    can_match = 100 * col("n_shared") >= config.min_percent * col("n_shingles")
    candidates = texts.where(can_match & (col("n_shingles") > 0)).drop("n_shingles")
    candidate_docs = lookup_join(
        docs, candidates.toDF("doc_id", "wanted", "n_shared"), ["doc_id"]
    )
    candidate_docs = candidate_docs.where(col("digest") == col("wanted")).select(
        "doc_id", "n_shared", "text"
    )
    schema = "id long, n_shingles long, n_shared long, signature array<short>, shingles array<long>"
    return flat_map(candidate_docs.distinct(), compute_signatures, schema)


def _find_components(
    signatures: DataFrame, config: SimilarityConfig, tables: ScratchTables
) -> DataFrame:
    keys = hamming.find_shared_keys(signatures, config.index, tables)
    load = greatest(col("n_shingles") / _BLOCK_SHINGLES, lit(1 / config.block_items))
    # The text with the highest fraction of shared shingles is likely the source of the others.
    centrality = col("n_shared") / col("n_shingles")
    items = signatures.select(
        "id", col("id").alias("group"), centrality.alias("rank"), load.alias("load")
    )
    seed_tiles = hamming.build_seed_tiles(keys, items, tables)
    seed_components = tables.store(
        connected_components(_links(seed_tiles, items, signatures, config))
    )

    items = items.select("id", "load").join(
        seed_components.toDF("id", "group"), "id", "left"
    )
    items = tables.store(items.withColumn("group", coalesce("group", "id")))
    group_sizes = tables.store(items.groupBy("group").agg(count("*").alias("rank")))
    items = tables.replace(items, items.join(group_sizes, "group"))
    edges = _links(
        hamming.build_covering_tiles(keys, items, tables), items, signatures, config
    )
    return connected_components(edges.union(seed_components))


def _links(
    tiles: DataFrame, items: DataFrame, signatures: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return a spanning forest of verified edges between the groups in each tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        groups = tile["group"].to_numpy().copy()
        sizes = tile["n_shingles"].to_numpy()
        n_shared = tile["n_shared"].to_numpy()
        signature_matrix = config.index.matrix(tile["signature"])
        hashes = tile["shingles"].combine_chunks().flatten().to_numpy().view(np.uint64)
        shingle_sets = np.split(hashes, np.cumsum(sizes)[:-1])
        edges = []
        for row, candidates in hamming.iter_comparisons(tile["block"].to_numpy()):
            max_overlap = np.minimum(n_shared[row], n_shared[candidates])
            can_match = config.reached(max_overlap, sizes[row] + sizes[candidates])
            candidates = candidates[can_match & (groups[candidates] != groups[row])]
            for other in config.index.near(signature_matrix, row, candidates):
                if groups[other] != groups[row] and config.reached(
                    _intersection_size(shingle_sets[row], shingle_sets[other]),
                    sizes[row] + sizes[other],
                ):
                    edges.append((groups[row], groups[other]))
                    groups[groups == groups[other]] = groups[row]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["src", "dst"]
        )

    tile_rows = tiles.join(items.select("id", "group"), "id").join(signatures, "id")
    return tile_rows.groupBy("tile").applyInArrow(find_edges, "src bigint, dst bigint")


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
