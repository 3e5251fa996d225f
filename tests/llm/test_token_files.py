"""Tests for token counts in flat token files, checked against a sequential scan."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from riskframe.llm import queries, storage
from riskframe.llm.token_files import (
    SUFFIX,
    TokenFormat,
    count_tokens,
    write_token_files,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import collect_tuples


def expected_document_spans(name, tokens, separator):
    spans, start = [], 0
    for i, token in enumerate(tokens):
        if token == separator:
            spans.append((name, len(spans), start, i - start, True))
            start = i + 1
    return spans + [(name, len(spans), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(("width", "block_tokens"), [(2, 1), (2, 7), (4, 64)])
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, rng, width, block_tokens
):
    # A read misaligned by one byte would decode 512 followed by 0 as the separator 2.
    tokens_by_file = {
        "mixed file": rng.choices([0, 1, 2, 512], k=300),
        "long": [512, 0] * 100 + [2, 2, 2] + [1] * 90,
        "aligned": ([1] * 6 + [2]) * 4,
        "endless": [1] * 20,
        "empty": [],
    }
    token_format = TokenFormat(2, width)
    for name, tokens in tokens_by_file.items():
        (tmp_path / f"{name}.bin").write_bytes(
            np.array(tokens, token_format.dtype).tobytes()
        )
    counts_df = count_tokens(
        storage.list_files(spark, str(tmp_path), "*.bin"), token_format, block_tokens
    )
    actual = sorted(
        (Path(path).stem, *rest) for path, *rest in collect_tuples(counts_df)
    )
    assert actual == sorted(
        row
        for item in tokens_by_file.items()
        for row in expected_document_spans(*item, 2)
    )


def test_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "torn.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(PythonException, match="whole number"):
        count_tokens(storage.list_files(spark, str(tmp_path), "*.bin"), TokenFormat(2))


def test_write_handles_edge_cases_and_is_idempotent(spark, tmp_path, piece_model):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, "</s>", (50, "a"), (50, "a"), (None, "b c")]
    )
    clashing_df = with_clashing_columns(docs_df, "path")
    for _ in range(2):
        manifest_df = write_token_files(clashing_df, piece_model, str(tmp_path))
    files_df = storage.list_files(spark, str(tmp_path), f"*{SUFFIX}")
    counts_df = count_tokens(files_df, TokenFormat.of(piece_model))
    joined_df = manifest_df.join(counts_df, ["path", "ordinal"], "full")
    expected = [
        (doc_id, len(piece_model.encode(pa.array([text or ""]))[0]))
        for doc_id, text in collect_tuples(docs_df)
    ]
    assert collect_tuples(joined_df, "doc_id", "n_tokens") == expected


def test_empty_table(spark, tmp_path, piece_model):
    manifest_df = write_token_files(documents(spark, []), piece_model, str(tmp_path))
    assert count_tokens(manifest_df, TokenFormat.of(piece_model)).count() == 0


def test_token_counts_query_matches_encoder(spark, sample_dir):
    expected = collect_tuples(
        queries.encoded_documents(spark, sample_dir), "doc_id", "n_tokens"
    )
    assert (
        collect_tuples(queries.token_counts(spark, sample_dir), "doc_id", "n_tokens")
        == expected
    )
