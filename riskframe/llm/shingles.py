"""Word shingle sets, b-bit MinHash signatures and counts of shingles shared between texts."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64, zeroifnull

from riskframe.llm.tasks import SLICE_BYTES, ColumnArrays, flat_map, sizes_to_offsets
from riskframe.llm.words import (
    TokenizedTexts,
    combine,
    mix64,
    concat_ranges,
    run_starts,
    window_hashes,
)
from riskframe.session import ScratchTables

# Minimum and maximum bytes of input text per bucket. The minimum applies until there are enough
# buckets to saturate a cluster.
_BUCKET_BYTES = (512 * 1024, 16 * 1024**2)
_TARGET_BUCKETS = 128
_BYTES_PER_ROW = 32
_SHINGLES_PER_STEP = 1024
_PROFILE_SCHEMA = "doc_id: bigint, digest: binary, owner: bigint, n_shingles: bigint, n_shared: bigint"


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes; text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build ASCII-lowercased shingles of ``width`` words. A shorter text forms one shingle."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        hashes, word_counts = words.hashes(), words.counts
        sizes = np.maximum(word_counts - width + 1, word_counts > 0)
        offsets = sizes_to_offsets(sizes)
        values = np.empty(offsets[-1], np.uint64)
        has_full_window = word_counts >= width
        shingles = window_hashes(hashes, width)[words.window_starts(width)]
        values[concat_ranges(offsets[:-1][has_full_window], sizes[has_full_window])] = (
            shingles
        )
        for length in range(1, width):
            short_rows = np.flatnonzero(word_counts == length)
            short_hashes = hashes[
                concat_ranges(words.offsets[short_rows], word_counts[short_rows])
            ]
            text_hashes = window_hashes(short_hashes, length)[::length]
            values[offsets[short_rows]] = combine(text_hashes, np.uint64(length))
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        distinct_mask = run_starts(values, np.repeat(np.arange(len(sizes)), sizes))
        return cls(values[distinct_mask], sizes_to_offsets(distinct_mask)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)

    def as_lists(self) -> pa.Array:
        """Return the sets as an Arrow ``array<bigint>`` column."""
        return pa.LargeListArray.from_arrays(self.offsets, self.values.view(np.int64))

    def signatures(self, n_permutations: int, bits: int) -> np.ndarray:
        """Compute each set's MinHash signature, keeping ``bits`` bits per permutation."""
        multipliers = mix64(np.arange(1, n_permutations + 1, dtype=np.uint64))[
            :, None
        ] | np.uint64(1)
        min_hashes = np.full(
            (len(self.sizes), n_permutations), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, (start, end) in zip(min_hashes, pairwise(self.offsets.tolist())):
            for offset in range(start, end, _SHINGLES_PER_STEP):
                permuted = (
                    multipliers
                    * self.values[offset : min(offset + _SHINGLES_PER_STEP, end)]
                )
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return (mix64(min_hashes) >> np.uint64(64 - bits)).astype(np.uint16)


def profile_shared_shingles(
    docs_df: DataFrame, width: int, tables: ScratchTables
) -> DataFrame:
    """Count each text's shingles and compute an upper bound on how many occur in other texts.

    ``docs_df`` requires ``doc_id``, ``text`` and the text's ``digest``. The materialized result has
    one row per document with ``n_shingles`` and the ``n_shared`` count within its input batch, plus
    rows with a null ``doc_id`` for cross-batch counts. ``owner`` identifies the text in both.

    Each batch emits one posting per distinct shingle, packed into one row per bucket, so frequent
    shingles do not cause skew. Posting hashes are truncated, which can only overcount.
    """
    total_bytes = (
        docs_df.agg(F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_ROW)).first()[0]
        or 0
    )
    max_buckets, min_buckets = (1 + total_bytes // size for size in _BUCKET_BYTES)
    n_buckets = max(min(max_buckets, _TARGET_BUCKETS), min_buckets)
    postings_df = flat_map(
        docs_df.select("doc_id", "digest", xxhash64("digest").alias("owner"), "text"),
        lambda batch: _build_postings(batch, width, n_buckets),
        f"bucket int, shingles array<int>, owners array<bigint>, docs array<struct<{_PROFILE_SCHEMA}>>",
        slice_bytes=2 * SLICE_BYTES,
    )
    # Materialize first: a retried task may batch rows differently, and buckets must not mix attempts.
    postings_df = tables.store(postings_df)
    grouped = postings_df.repartitionById(n_buckets, "bucket").groupBy("bucket")
    return tables.replace(
        postings_df, grouped.applyInArrow(_count_shared, f"struct<{_PROFILE_SCHEMA}>")
    )


def _build_postings(batch: pa.RecordBatch, width: int, n_buckets: int) -> ColumnArrays:
    """Group a batch's postings by bucket. Shingles shared within the batch get a null owner."""
    owners, first_rows, row_to_text = np.unique(
        batch["owner"], return_index=True, return_inverse=True
    )
    sets = ShingleSets.of(batch["text"].take(first_rows), width)
    shingle_to_text = np.repeat(np.arange(len(owners)), sets.sizes)
    order = np.argsort(sets.values)
    is_run_start = run_starts(sets.values[order])
    is_emitted, is_unique = np.empty((2, len(order)), bool)
    is_emitted[order], is_unique[order] = is_run_start, is_run_start & np.roll(
        is_run_start, -1
    )
    n_shared = np.bincount(shingle_to_text[~is_unique], minlength=len(owners))

    bucket_ids = (sets.values[is_emitted] >> np.uint64(32)) % np.uint64(n_buckets)
    bucket_order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable"
    )
    indices = np.flatnonzero(is_emitted)[bucket_order]
    bucket_ids = bucket_ids[bucket_order].astype(np.int64)
    doc_bucket_ids = (batch["owner"].to_numpy() + np.arange(len(batch))) % n_buckets
    doc_order = np.argsort(doc_bucket_ids)
    profiles = pa.StructArray.from_arrays(
        [*batch.columns[:3], sets.sizes[row_to_text], n_shared[row_to_text]],
        ["doc_id", "digest", "owner", "n_shingles", "n_shared"],
    )
    nonempty_buckets = np.union1d(bucket_ids[run_starts(bucket_ids)], doc_bucket_ids)

    def group_by_bucket(sorted_buckets: np.ndarray, values: pa.Array) -> pa.Array:
        offsets = np.append(
            np.searchsorted(sorted_buckets, nonempty_buckets), len(values)
        )
        return pa.LargeListArray.from_arrays(offsets, values)

    return (
        nonempty_buckets,
        group_by_bucket(bucket_ids, pa.array(sets.values[indices].astype(np.int32))),
        group_by_bucket(
            bucket_ids,
            pa.array(owners[shingle_to_text[indices]], mask=~is_unique[indices]),
        ),
        group_by_bucket(doc_bucket_ids[doc_order], profiles.take(doc_order)),
    )


def _count_shared(bucket: pa.Table) -> pa.Table:
    shingles = pc.list_flatten(bucket["shingles"]).to_numpy()
    owners = pc.list_flatten(bucket["owners"])
    order = np.argsort(shingles)
    is_run_start = run_starts(shingles[order])
    duplicate_indices = order[~(is_run_start & np.roll(is_run_start, -1))]
    pairs = pa.table(
        {
            "shingle": shingles[duplicate_indices],
            "owner": owners.take(duplicate_indices),
        }
    )
    pairs = pairs.group_by(["shingle", "owner"], use_threads=False).aggregate([])
    _, pair_to_shingle, owner_counts = np.unique(
        pairs["shingle"], return_inverse=True, return_counts=True
    )
    shared_counts = pc.value_counts(
        pairs["owner"].filter(owner_counts[pair_to_shingle] > 1).drop_null()
    )
    cross_batch_counts = pa.table(shared_counts.flatten(), names=["owner", "n_shared"])
    profiles = pa.Table.from_struct_array(
        pc.list_flatten(bucket["docs"]).combine_chunks()
    )
    return pa.concat_tables([profiles, cross_batch_counts], promote_options="default")
