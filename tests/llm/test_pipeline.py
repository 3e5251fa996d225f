"""Test the pipeline end to end on a synthetic corpus with one injected case per stage."""

import pytest

import corpus_pipeline
from riskframe.llm.pieces import decode_texts
from riskframe.llm.tables import SCHEMAS
from riskframe.operators.rows import create_local_df
from riskframe.session import materialize_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    make_full_documents,
    make_language_generator,
    with_clashing_columns,
)
from tests.support import collect_dicts

TEXT_GENERATORS = {name: make_language_generator(name) for name in ("aa", "bb", "cc")}


@pytest.fixture
def question(spark, tmp_path, rng):
    text = TEXT_GENERATORS["aa"](rng, 30)
    benchmark = create_local_df(spark, [(1, text)], SCHEMAS["benchmark"])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return text


@pytest.fixture
def clean(rng):
    return [
        (doc_id, TEXT_GENERATORS[lang](rng, 150), lang, "web")
        for doc_id, lang in enumerate([*TEXT_GENERATORS] * 15)
    ]


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, rng, question, clean, piece_model
):
    prefix = TEXT_GENERATORS["aa"](rng, 80)
    injected_texts = [
        "12345 !!!",
        clean[0][1],
        f"{clean[3][1]} tail",
        f"{TEXT_GENERATORS['aa'](rng, 80)} {question}",
        f"{prefix} password=not-a-real-one",
    ]
    rows = clean + [
        (doc_id, text, "aa", "web") for doc_id, text in enumerate(injected_texts, 100)
    ]
    make_full_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    result = collect_dicts(
        decode_texts(corpus_pipeline.run(spark, str(tmp_path)), piece_model)
    )
    expected = {doc_id: text for doc_id, text, *_ in clean} | {
        104: f"{prefix} <SECRET>"
    }
    assert {row["doc_id"]: row["text"] for row in result} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in result)


def test_stages_handle_edge_cases_and_preserve_input_schema(
    spark, tmp_path, question, clean
):
    edge_case_rows = [
        (i % 3 and i + 100 or None, text, None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    output_columns = ("score", "ambiguous", "kept", "contaminated", "redacted_text")
    docs = with_clashing_columns(
        make_full_documents(spark, clean + clean[:2] + edge_case_rows), *output_columns
    )
    for name, stage in corpus_pipeline.STAGES:
        result = materialize_table(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes or name == "sentencepiece"
        assert {row["doc_id"] for row in collect_dicts(result)} >= {
            row[0] for row in clean
        }
        assert_other_columns_preserved(result)


def test_empty_corpus(spark, tmp_path, question):
    make_full_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
