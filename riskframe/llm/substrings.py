"""Exact substring deduplication of long passages using suffix automaton matching statistics.

The corpus is matched against itself. Matching every document against every shard would be
quadratic, so windows are partitioned by their *anchor*, the minimum hash of their word n-grams
(winnowing, Schleimer et al. 2003). Identical windows have identical anchors. A *segment* is the
text of consecutive windows that share the same anchor at the same position.

1. The most frequent segments form a few reference shards of bounded size. Their automata are
   broadcast and matched against all documents, so boilerplate is never shuffled.
2. The remaining reference data grows with the corpus and cannot be broadcast. Its distinct
   segments are partitioned by anchor, and each shard's automaton is built within its partition.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    when,
)

from riskframe.llm.suffix_automaton import SuffixAutomaton
from riskframe.llm.tasks import (
    ColumnArrays,
    annotate,
    chunk_by_size,
    flat_map,
    map_rows,
    row_key,
    share,
    unique_column_name,
)
from riskframe.llm.words import (
    TokenizedTexts,
    combine,
    coverage_mask,
    concat_ranges,
    run_starts,
    sliding_reduce,
    window_hashes,
)
from riskframe.session import ScratchTables

_KEY_SCHEMA = "key struct<first: bigint, second: bigint>"
_SEGMENT_SCHEMA = f"{_KEY_SCHEMA}, start int, size int, anchor bigint, digest bigint"
_MAX_BROADCAST_BYTES_PER_WORD = 64


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Repeat search settings. Only ``min_words`` affects the result; the rest tune performance."""

    min_words: int = 35
    anchor_words: int = 12
    shard_words: int = 32_768
    broadcast_shards: int = 4
    max_variants: int = 128

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError("anchor_words must lie between 1 and min_words")


@dataclass(frozen=True)
class _Shard:
    anchors: np.ndarray
    automaton: SuffixAutomaton


def remove_repeated_spans(
    docs_df: DataFrame, config: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs at more than one position.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    repeats within a document. Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal ranges of
    word indices, end exclusive) and ``kept_text`` (the remaining words, joined by single spaces).

    Null or empty text has no words. ``doc_id`` need not be unique or non-null, and a duplicate row
    counts as another occurrence of its text.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(row_key().alias("key"), "text")
    with ScratchTables(spark, "repeats") as tables:
        spans_df = _find_repeated_spans(
            texts_df, _build_frequent_shards(texts_df, config, tables), config, tables
        )
        spans_df = tables.result(
            spans_df.groupBy("key").agg(
                collect_set(struct("start", "size")).alias("spans")
            )
        )
    key_col = unique_column_name(docs_df, "key")
    spans_col = unique_column_name(docs_df, "found")
    joined_df = docs_df.withColumn(key_col, row_key()).join(
        spans_df.toDF(key_col, spans_col).hint("shuffle_hash"), key_col, "left"
    )
    text_with_spans = struct(
        make_valid_utf8("text").alias("text"), col(spans_col).alias("spans")
    )
    return annotate(
        joined_df.withColumn(spans_col, text_with_spans),
        spans_col,
        _remove_spans,
        "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>,"
        " kept_text string",
    ).drop(key_col, spans_col)


def _build_frequent_shards(
    texts_df: DataFrame, config: RepeatSearchConfig, tables: ScratchTables
) -> list[_Shard]:
    """Build suffix automata for the segments that repeat most often within input batches."""

    def find_batch_repeats(batch: pa.RecordBatch) -> ColumnArrays:
        words = TokenizedTexts.of(batch["text"])
        start, size, anchor, digest = _Windows(words, config).segments()
        _, indices, counts = np.unique(digest, return_index=True, return_counts=True)
        indices = indices[counts > 1]
        counts = counts[counts > 1]
        return (
            anchor[indices],
            words.joined(concat_ranges(start[indices], size[indices]), size[indices]),
            counts,
        )

    max_segment_words = 2 * config.min_words - config.anchor_words
    repeated_df = tables.store(
        flat_map(
            texts_df.select("text"),
            find_batch_repeats,
            "anchor bigint, text string, copies bigint",
        )
        .where(
            octet_length("text") <= max_segment_words * _MAX_BROADCAST_BYTES_PER_WORD
        )
        .groupBy("anchor", "text")
        .agg(F.sum("copies").alias("copies"))
    )
    max_segments = config.broadcast_shards * config.shard_words // max_segment_words
    # Rank only the counts. Ranking full rows would send every task's top rows to the driver.
    top_counts_df = (
        repeated_df.select("copies").orderBy(desc("copies")).limit(max_segments + 1)
    )
    cutoff = top_counts_df.agg(
        when(count("*") > max_segments, F.min("copies")).otherwise(0)
    ).first()[0]
    shards = _build_shards(
        sorted(repeated_df.where(col("copies") > cutoff).collect()), config
    )
    tables.drop(repeated_df)
    return [
        _Shard(np.unique([row[0] for row in rows]), automaton)
        for rows, automaton in shards
    ]


def _find_repeated_spans(
    texts_df: DataFrame,
    frequent_shards: list[_Shard],
    config: RepeatSearchConfig,
    tables: ScratchTables,
) -> DataFrame:
    """Return the ``key``, ``start`` and ``size`` of spans that together cover all repeated windows."""
    segments_df = tables.store(
        _match_frequent_segments(texts_df, frequent_shards, config)
    )
    broadcast_matches_df = tables.store(
        segments_df.where(isnull("anchor")).select("key", "start", "size")
    )
    unmatched_df = segments_df.where(isnotnull("anchor"))
    shared_anchors_df = tables.store(
        unmatched_df.groupBy("anchor").count().where("count > 1").drop("count")
    )
    candidates_df = tables.replace(
        segments_df, unmatched_df.join(shared_anchors_df.hint("shuffle_hash"), "anchor")
    )

    reference_df = _build_reference_segments(candidates_df, texts_df, config, tables)
    matches_df = _match_within_shards(reference_df.where(~col("crowded")), config)
    skewed_df = reference_df.where("crowded")
    if config.anchor_words < config.min_words and not skewed_df.isEmpty():
        matches_df = matches_df.unionByName(_match_by_window(skewed_df, config, tables))
    matches_df = tables.replace(
        reference_df, matches_df.withColumnRenamed("start", "offset")
    )

    occurrences_df = candidates_df.drop("size").join(matches_df, ["anchor", "digest"])
    start = (col("start") + col("offset")).alias("start")
    return broadcast_matches_df.union(occurrences_df.select("key", start, "size"))


def _match_frequent_segments(
    texts_df: DataFrame, frequent_shards: list[_Shard], config: RepeatSearchConfig
) -> DataFrame:
    """Return spans matched by the broadcast automata (null anchor) and all unmatched segments."""
    broadcast_shards = share(texts_df.sparkSession, frequent_shards)

    def match_batch(batch: pa.RecordBatch) -> ColumnArrays:
        words = TokenizedTexts.of(batch["text"])
        windows = _Windows(words, config)
        spans = np.array(
            [
                span
                for shard in broadcast_shards.value
                for span in windows.matches(shard)
            ],
            int,
        )
        match_start, match_end = spans.reshape(-1, 2).T
        is_matched = coverage_mask(
            match_start, match_end - config.min_words + 1, len(words.codes)
        )
        start, size, *hashes = windows.segments(~is_matched)
        start = np.concatenate([match_start, start])
        size = np.concatenate([match_end - match_start, size])
        row_indices = words.owners[start]
        null_hashes = pa.nulls(len(match_start), pa.int64())
        hashes = (
            pa.concat_arrays([null_hashes, pa.array(column)]) for column in hashes
        )
        return (
            batch["key"].take(row_indices),
            start - words.offsets[row_indices],
            size,
            *hashes,
        )

    return flat_map(texts_df, match_batch, _SEGMENT_SCHEMA)


def _build_reference_segments(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    config: RepeatSearchConfig,
    tables: ScratchTables,
) -> DataFrame:
    """Deduplicate candidates and add their text, count and anchor skew flag (``crowded``)."""

    def extract_segments(batch: pa.RecordBatch) -> ColumnArrays:
        words = TokenizedTexts.of(batch["text"])
        start, size, *metadata = batch["wanted"].flatten().flatten()
        start = (
            words.offsets[pc.list_parent_indices(batch["wanted"])] + start.to_numpy()
        )
        return *metadata, words.joined(
            concat_ranges(start, size.to_numpy()), size.to_numpy()
        )

    variants_df = tables.store(
        candidates_df.groupBy("anchor", "digest").agg(
            count("*").alias("copies"),
            F.min(struct("key", "start", "size")).alias("place"),
        )
    )
    skewed_anchors_df = variants_df.groupBy("anchor").agg(
        (count("*") > config.max_variants).alias("crowded")
    )
    skewed_anchors_df = tables.store(skewed_anchors_df.where("crowded"))
    segment_struct = struct(
        "place.start", "place.size", "anchor", "digest", "copies", "crowded"
    )
    segments_by_key_df = (
        variants_df.join(skewed_anchors_df, "anchor", "left")
        .fillna(False, "crowded")
        .groupBy(col("place.key").alias("key"))
        .agg(collect_list(segment_struct).alias("wanted"))
    )
    schema = "anchor bigint, digest bigint, copies bigint, crowded boolean, text string"
    sources_df = texts_df.join(segments_by_key_df.hint("shuffle_hash"), "key").drop(
        "key"
    )
    return tables.replace(variants_df, flat_map(sources_df, extract_segments, schema))


def _match_within_shards(
    reference_df: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Partition segments by anchor and match each one against its shard's automaton."""

    def match_partition(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        for shard, automaton in _build_shards(rows, config):
            yield [
                (anchor, digest, start, end - start)
                for anchor, words, _, digest in shard
                for start, end in automaton.spans(words, config.min_words)
            ]

    # Deduplicate, because each copy of a duplicate input row emits the same segments.
    distinct_df = reference_df.select("anchor", "text", "copies", "digest").distinct()
    sorted_df = distinct_df.repartition("anchor").sortWithinPartitions("anchor")
    return map_rows(
        sorted_df, match_partition, "anchor bigint, digest bigint, start int, size int"
    )


def _match_by_window(
    skewed_df: DataFrame, config: RepeatSearchConfig, tables: ScratchTables
) -> DataFrame:
    """Rerun the search on segments with skewed anchors, using whole windows as anchors.

    A whole-window anchor has one distinct text however often it occurs, so shard size stays bounded.
    """
    key = struct(col("anchor").alias("first"), col("digest").alias("second"))
    capped_copies = explode(array_repeat("text", least("copies", lit(2)).cast("int")))
    texts_df = skewed_df.distinct().select(
        key.alias("key"), capped_copies.alias("text")
    )
    window_config = replace(config, anchor_words=config.min_words)
    spans_df = _find_repeated_spans(tables.store(texts_df), [], window_config, tables)
    return spans_df.select("key.*", "start", "size").toDF(
        "anchor", "digest", "start", "size"
    )


def _build_shards(
    rows: Iterable[tuple], config: RepeatSearchConfig
) -> Iterator[tuple[list[tuple], SuffixAutomaton]]:
    """Pack sorted ``(anchor, text, copies)`` rows into shards, keeping each anchor in one shard."""
    tokenized_rows = ((anchor, text.split(" "), *rest) for anchor, text, *rest in rows)
    anchor_groups = (
        list(variants) for _, variants in groupby(tokenized_rows, itemgetter(0))
    )
    for chunk in chunk_by_size(
        anchor_groups, lambda group: sum(len(r[1]) for r in group), config.shard_words
    ):
        shard = [row for variants in chunk for row in variants]
        yield shard, SuffixAutomaton((row[1:3] for row in shard), min_count=2)


class _Windows:
    """The sliding word windows of a batch of texts, with their anchors."""

    def __init__(self, words: TokenizedTexts, config: RepeatSearchConfig) -> None:
        self._words, self._width = words, config.min_words
        hashes = words.hashes()
        self._contents = window_hashes(hashes, self._width)
        ngram_hashes = window_hashes(hashes, config.anchor_words)
        # Store the position in the low bits so that the leftmost n-gram wins ties for the anchor.
        ranks = (ngram_hashes << np.uint64(32)) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        min_ranks = sliding_reduce(
            ranks, self._width - config.anchor_words + 1, np.minimum
        )
        self._starts = words.window_starts(self._width)
        self._places = min_ranks[self._starts].astype(np.uint32)
        self._phrases = ngram_hashes.view(np.int64)

    def segments(self, start_mask: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Return each segment's start, size, anchor and digest for the windows in ``start_mask``."""
        selection = slice(None) if start_mask is None else start_mask[self._starts]
        starts = self._starts[selection]
        anchor_positions = self._places[selection]
        run_offsets = np.flatnonzero(
            run_starts(anchor_positions, starts - np.arange(len(starts)))
        )
        segment_starts = starts[run_offsets]
        extra_windows = np.diff(run_offsets, append=len(starts)) - 1
        # The first and last windows overlap, so together with the size they determine the text.
        boundary_hashes = combine(
            self._contents[segment_starts],
            self._contents[segment_starts + extra_windows],
        )
        digest = combine(boundary_hashes, extra_windows.astype(np.uint64)).view(
            np.int64
        )
        return (
            segment_starts,
            extra_windows + self._width,
            self._phrases[anchor_positions[run_offsets]],
            digest,
        )

    def matches(self, shard: _Shard) -> Iterator[tuple[int, int]]:
        """Yield the maximal spans matched by a shard. Only windows with its anchors can match."""
        run_offsets = np.flatnonzero(run_starts(self._places))
        in_shard = np.isin(self._phrases[self._places[run_offsets]], shard.anchors)
        starts = self._starts[
            np.repeat(in_shard, np.diff(run_offsets, append=len(self._starts)))
        ]
        run_offsets = np.flatnonzero(run_starts(starts - np.arange(len(starts))))
        passage_starts = starts[run_offsets]
        sizes = np.diff(run_offsets, append=len(starts)) + self._width - 1
        passages = self._words.joined(
            concat_ranges(passage_starts, sizes), sizes
        ).to_pylist()
        for offset, passage in zip(passage_starts.tolist(), passages):
            for start, end in shard.automaton.spans(passage.split(" "), self._width):
                yield offset + start, offset + end


def _remove_spans(marked: pa.StructArray) -> ColumnArrays:
    texts, spans = marked.flatten()
    words = TokenizedTexts.of(texts)
    start, size = (column.to_numpy() for column in spans.flatten().flatten())
    start = (
        np.repeat(words.offsets[:-1], pc.list_value_length(spans).fill_null(0)) + start
    )
    is_removed = coverage_mask(start, start + size, len(words.codes))
    n_removed = words.totals(is_removed)

    row_indices = words.owners
    run_offsets = np.flatnonzero(run_starts(is_removed, row_indices))
    sizes = np.diff(run_offsets, append=len(is_removed))[is_removed[run_offsets]]
    run_offsets = run_offsets[is_removed[run_offsets]]
    span_starts = run_offsets - words.offsets[row_indices[run_offsets]]
    merged_spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + sizes], ["start", "end"]
    )
    merged_spans = pa.LargeListArray.from_arrays(
        np.searchsorted(run_offsets, words.offsets), merged_spans
    )
    kept_text = words.joined(np.flatnonzero(~is_removed), words.counts - n_removed)
    return words.counts, n_removed, merged_spans, kept_text
