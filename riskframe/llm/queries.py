"""Queries that run each corpus operator on a full table and return per-document or per-page metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, sha2, size

from riskframe.llm import warc
from riskframe.llm.decontamination import mark_contaminated
from riskframe.llm.identifiers import BASE_KINDS
from riskframe.llm.language import identify_languages, train_language_model
from riskframe.llm.near_duplicates import find_duplicate_components
from riskframe.llm.personal_data import sanitise
from riskframe.llm.pieces import encode_texts
from riskframe.llm.quality import assess_quality
from riskframe.llm.secret_scan import (
    BASE_RULES,
    generate_labelled_samples,
    scan_secrets,
    train_secret_model,
)
from riskframe.llm.spans import format_spans
from riskframe.llm.substrings import remove_repeated_spans
from riskframe.llm.tables import load_piece_model, read_corpus_table
from riskframe.llm.token_files import TokenFormat, count_tokens, write_token_files
from riskframe.session import materialize_table, new_result_folder


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word sequences and return word counts and a hash of the remaining text."""
    return remove_repeated_spans(_texts(spark, folder)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return find_duplicate_components(_texts(spark, folder))


def encoded_documents(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs and check that it round-trips."""
    encoded_df = encode_texts(_texts(spark, folder), load_piece_model(model_path))
    return encoded_df.select("doc_id", "n_tokens", "round_trip", "token_ids")


def token_counts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write flat token files to ``output`` and read them back to count tokens per document."""
    model = load_piece_model(model_path)
    output = output or new_result_folder(spark, "tokens")
    manifest_df = write_token_files(_texts(spark, folder), model, output)
    counts_df = count_tokens(manifest_df, TokenFormat.of(model))
    return manifest_df.join(counts_df, ["path", "ordinal"]).select(
        "doc_id", "n_tokens", "terminated"
    )


def archive_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC files in ``output``, read them back and return each record's metadata."""
    pages_df = read_corpus_table(spark, folder, "pages")
    index_df = warc.write_archive(pages_df, output or new_result_folder(spark, "warc"))
    records_df = warc.read_records(index_df).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    resolved_df = warc.resolve_revisits(
        materialize_table(records_df.drop("payload")), "payload_bytes"
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and its rule and per-source outlier check results."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = assess_quality(read_corpus_table(spark, folder, "documents"))
    distance = F.round("distance", 4).alias("distance")
    return quality_df.select("doc_id", *count_columns, "base_failed", "kept", distance)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contaminated documents and report which benchmark items they contain."""
    benchmark_df = read_corpus_table(spark, folder, "benchmark")
    return mark_contaminated(_texts(spark, folder), benchmark_df).drop("text")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return PII spans (identifiers and terms that reveal them) and a hash of the sanitised text."""
    return sanitise(_texts(spark, folder)).select(
        "doc_id",
        *_span_summary_columns(col("pii_spans"), [kind.name for kind in BASE_KINDS]),
        sha2("sanitised_text", 256).alias("sanitised_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding a 20% ``held_out`` split from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs_df = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(docs_df.where(~col("held_out")))
    predictions_df = identify_languages(docs_df, model)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of credentials and random-looking tokens in each document."""
    docs_df = _texts(spark, folder)
    scanned_df = scan_secrets(
        docs_df, train_secret_model(generate_labelled_samples(docs_df))
    )
    kinds = [rule.kind for rule in BASE_RULES]
    return scanned_df.select(
        "doc_id", *_span_summary_columns(col("secret_spans"), kinds)
    )


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _span_summary_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build columns for the span count per base kind, a hash of those spans and the full span list."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
