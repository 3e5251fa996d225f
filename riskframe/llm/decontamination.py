"""Detection of benchmark contamination in training documents, including reordered passages.

Tokens are lower-cased runs of letters and digits, so case, punctuation and spacing are ignored.
Documents are joined to benchmark items on n-grams of ``min_tile`` tokens. Every tile consists of
shared n-grams, so an item's n-gram coverage is an upper bound on its tile coverage, and only pairs
that can reach the threshold are tiled. The benchmark is broadcast in shards sized by bytes, with
one pass over the documents per shard. With a single shard, the documents are not shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from riskframe.llm.tasks import (
    annotate,
    row_key,
    share,
    unique_column_name,
    with_struct_fields,
)
from riskframe.llm.tiling import Tile, find_greedy_tiles
from riskframe.llm.words import TokenizedTexts, concat_ranges, run_starts, window_hashes
from riskframe.operators.lookup import lookup_join
from riskframe.operators.rows import union_all

_TOKEN_CHARACTERS = r"\pL\pM\pN"
_OVERLAP_SCHEMA = (
    "item_id: bigint, coverage: double,"
    " tiles: array<struct<item_start: int, doc_start: int, length: int>>"
)


@dataclass(frozen=True)
class OverlapRules:
    """An item has leaked if tiles of ``min_tile`` tokens or more cover ``min_coverage`` of it."""

    min_tile: int = 4
    min_coverage: float = 0.5
    shard_bytes: int = 16 * 1024**2


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` per document and leaked item.

    ``benchmark`` has ``item_id`` and ``text``. Tiles are given in token positions, longest first.
    Null texts and items shorter than ``min_tile`` never match. Benchmark items are deduplicated.
    """
    annotated = _with_overlaps(
        docs.select("doc_id", "text"), benchmark, rules, "overlaps"
    )
    return annotated.select("doc_id", inline("overlaps"))


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` that leaked and their highest ``coverage``.

    A clean document has no item ids and a coverage of 0. Each row is evaluated on its own text,
    even if its ``doc_id`` is null or duplicated.
    """
    overlaps_col = unique_column_name(docs, "overlaps")
    overlaps = col(overlaps_col)
    contamination = struct(
        (size(overlaps) > 0).alias("contaminated"),
        sort_array(array_distinct(array_compact(overlaps["item_id"]))).alias(
            "item_ids"
        ),
        zeroifnull(array_max(overlaps["coverage"])).alias("coverage"),
    )
    return with_struct_fields(
        _with_overlaps(docs, benchmark, rules, overlaps_col), contamination
    ).drop(overlaps_col)


def _with_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules, output_col: str
) -> DataFrame:
    """Add each row's overlaps, searching the first shard in place and joining in the rest."""
    items = benchmark.select(
        "item_id", make_valid_utf8("text").alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / rules.shard_bytes)

    def search_shard(df: DataFrame, shard_index: int) -> DataFrame:
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_index
        )
        shard = share(docs.sparkSession, _BenchmarkShard(shard_items.toArrow(), rules))
        schema = f"{output_col} array<struct<{_OVERLAP_SCHEMA}>>"
        return annotate(df, "text", lambda texts: [shard.value.overlaps(texts)], schema)

    if n_shards == 1:
        return search_shard(docs, 0)
    join_key = unique_column_name(docs, "key")
    extra_col = unique_column_name(docs, "more")
    keyed_docs = docs.withColumn(join_key, row_key())
    extra_overlaps = union_all(
        search_shard(keyed_docs, shard_index) for shard_index in range(1, n_shards)
    )
    extra_overlaps = (
        extra_overlaps.select(join_key, explode(output_col).alias(extra_col))
        .groupBy(join_key)
        .agg(collect_set(extra_col))
    )
    annotated = search_shard(
        lookup_join(
            keyed_docs, extra_overlaps.toDF(join_key, extra_col), [join_key], "left"
        ),
        0,
    )
    return annotated.withColumn(
        output_col, concat(output_col, coalesce(extra_col, array()))
    ).drop(join_key, extra_col)


class _BenchmarkShard:
    """A shard of benchmark items as token hashes, with a positional index of n-grams (seeds)."""

    def __init__(self, items: pa.Table, rules: OverlapRules) -> None:
        words = TokenizedTexts.of(items["text"].combine_chunks()).folded(
            _TOKEN_CHARACTERS
        )
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        self._tokens = words.hashes()
        self._offsets = words.offsets
        positions = words.window_starts(rules.min_tile)
        ngrams = window_hashes(self._tokens, rules.min_tile)[positions]
        order = np.argsort(ngrams)
        self._seeds = ngrams[order]
        self._places = positions[order].astype(np.int32)

    def overlaps(self, texts: pa.Array) -> list[list[tuple[int, float, list[Tile]]]]:
        """Return the id, coverage and tiles of every leaked item, for each text in a batch."""
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        if not len(self._seeds):
            return matches
        words = TokenizedTexts.of(texts).folded(_TOKEN_CHARACTERS)
        tokens = words.hashes()
        positions = words.window_starts(self._rules.min_tile)
        ngrams = window_hashes(tokens, self._rules.min_tile)[positions]
        is_indexed = (
            self._seeds.take(self._seeds.searchsorted(ngrams), mode="clip") == ngrams
        )
        rows = words.owners[positions[is_indexed]]
        group_starts = np.flatnonzero(run_starts(rows))
        for row, shared_ngrams in zip(
            rows[group_starts].tolist(), np.split(ngrams[is_indexed], group_starts[1:])
        ):
            doc_tokens = tokens[words.offsets[row] : words.offsets[row + 1]]
            for item in self._candidates(np.unique(shared_ngrams)):
                item_tokens = self._tokens[
                    self._offsets[item] : self._offsets[item + 1]
                ]
                tiles = find_greedy_tiles(item_tokens, doc_tokens, self._rules.min_tile)
                coverage = sum(tile.length for tile in tiles) / len(item_tokens)
                if coverage >= self._rules.min_coverage:
                    matches[row].append((self._ids[item], coverage, tiles))
        return matches

    def _candidates(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the indices of items whose coverage by ``ngrams`` reaches ``min_coverage``."""
        match_starts = self._seeds.searchsorted(ngrams)
        match_counts = self._seeds.searchsorted(ngrams, "right") - match_starts
        positions = np.sort(self._places[concat_ranges(match_starts, match_counts)])
        covered_lengths = np.minimum(
            np.diff(positions, append=len(self._tokens)), self._rules.min_tile
        )
        item_indices = self._offsets.searchsorted(positions, "right") - 1
        group_starts = np.flatnonzero(run_starts(item_indices))
        items = item_indices[group_starts]
        max_coverage = np.add.reduceat(covered_lengths, group_starts) / (
            self._offsets[items + 1] - self._offsets[items]
        )
        return items[max_coverage >= self._rules.min_coverage]
