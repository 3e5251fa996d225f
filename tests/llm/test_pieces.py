"""Test SentencePiece encoding against the official library and brute-force segmentation."""

import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskframe.llm import queries
from riskframe.llm.pieces import PieceModel, decode_texts, encode_texts
from riskframe.operators.rows import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import collect_dicts, collect_tuples

# A synthetic unigram vocabulary with log probabilities.
UNIGRAM = {
    "▁": -3,
    "a": -2.5,
    "b": -2.75,
    "ab": -4,
    "ba": -3.125,
    "▁a": -4.25,
    "abb": -7.0625,
}


def unigram_proto():
    def encode_field(number, data):
        return bytes([number << 3 | 2, len(data)]) + data

    def encode_piece(text, score, piece_type):
        score_field = b"\x15" + struct.pack("<f", score)
        return encode_field(
            1, encode_field(1, text.encode()) + score_field + bytes([0x18, piece_type])
        )

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(*entry, 1) for entry in UNIGRAM.items()
    )


@pytest.fixture(scope="module")
def official():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")
    )


@settings(deadline=None, database=None, max_examples=400)
@given(text=st.text() | st.text("ab e▁\n.-=_", max_size=80))
def test_bpe_model_matches_official_encoder(piece_model, official, text):
    ids = piece_model.encode(pa.array([text]))
    assert ids.to_pylist() == [official.encode(text)]
    assert piece_model.decode(ids).to_pylist() == [text.replace("▁", " ")]


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=1, max_size=10))
def test_unigram_model_finds_the_best_segmentation(word):
    def score_segmentations(suffix):
        prefixes = [piece for piece in UNIGRAM if suffix.startswith(piece)]
        return [
            UNIGRAM[p] + tail_score
            for p in prefixes
            for tail_score in score_segmentations(suffix[len(p) :])
        ] or [0]

    (ids,) = PieceModel(unigram_proto()).encode(pa.array([word])).to_pylist()
    pieces = [list(UNIGRAM)[token_id - 1] for token_id in ids]
    assert "".join(pieces) == f"▁{word}"
    assert sum(map(UNIGRAM.get, pieces)) == max(score_segmentations(f"▁{word}"))


def test_unigram_model_matches_official_encoder_on_unknown_characters():
    texts = ["abba  baab", "a??b ?", " b "]
    expected = SentencePieceProcessor(model_proto=unigram_proto()).encode(texts)
    assert PieceModel(unigram_proto()).encode(pa.array(texts)).to_pylist() == expected


def test_round_trip_preserves_edge_case_rows(spark, piece_model):
    edge_case_id_rows = [(1, "a"), (1, "a"), (None, "b")]
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "</s> <0x41>", " " * 1000, *edge_case_id_rows]
    )
    encoded = encode_texts(with_clashing_columns(docs, "token_ids"), piece_model)
    assert collect_tuples(encoded.select("round_trip").distinct()) == [(True,)]
    decoded = decode_texts(encoded.drop("text"), piece_model)
    assert collect_tuples(decoded, "doc_id", "text") == collect_tuples(docs)
    assert_other_columns_preserved(decoded)
    assert encode_texts(documents(spark, []), piece_model).count() == 0


def test_decoding_tolerates_invalid_ids_and_truncated_utf8(
    spark, piece_model, official
):
    hello_ids = official.encode("hello")
    lead_byte_id = official.piece_to_id("<0xC3>")
    rows = [
        (0, [1, *hello_ids, 2]),
        (1, [*hello_ids, None, 10**6]),
        (2, [lead_byte_id]),
    ]
    decoded = decode_texts(
        create_local_df(spark, rows, "at int, token_ids array<int>"), piece_model
    )
    assert collect_tuples(decoded, "at", "text") == [
        (0, "hello"),
        (1, "hello ⁇  ⁇ "),
        (2, "�"),
    ]


def test_query_matches_official_encoder(spark, sample_dir, sample_texts, official):
    rows = collect_dicts(queries.encoded_documents(spark, sample_dir))
    expected = {doc_id: official.encode(text) for doc_id, text in sample_texts.items()}
    assert {row["doc_id"]: row["token_ids"] for row in rows} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )
