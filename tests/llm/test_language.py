"""Test language identification on held-out texts in synthetic languages."""

import zlib

import numpy as np
import pytest

from riskframe.llm import queries
from riskframe.llm.language import (
    LanguageModel,
    TrainingConfig,
    generate_codewords,
    identify_languages,
    train_language_model,
)
from riskframe.llm.tables import read_corpus_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    make_full_documents,
    make_language_generator,
    with_clashing_columns,
)
from tests.support import collect_dicts, collect_tuples


def make_labelled_documents(spark, rng, num_languages, docs_per_language, length):
    labels = [f"l{number}" for number in range(num_languages)] * docs_per_language
    generators = {lang: make_language_generator(lang) for lang in set(labels)}
    rows = [
        (doc_id, generators[lang](rng, length), lang, None)
        for doc_id, lang in enumerate(labels)
    ]
    return make_full_documents(spark, rows)


@pytest.mark.parametrize("languages", [4, 6, 40])
def test_decoding_tolerates_20_percent_bit_errors(languages):
    codewords = generate_codewords(languages)
    num_bits = codewords.shape[1]
    model = LanguageModel(
        tuple(range(languages)), codewords, np.full(codewords.shape, 1 / num_bits), None
    )
    margins = 3.0 * codewords
    margins[:, : num_bits // 5] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -2.0]])
    uniform_model = LanguageModel(("a", "b"), codewords, np.full((2, 2), 0.5), None)
    weighted_model = LanguageModel(
        ("a", "b"), codewords, np.array([[0.9, 0.1]] * 2), None
    )
    assert (
        uniform_model.decode(margins).argmax(),
        weighted_model.decode(margins).argmax(),
    ) == (1, 0)


@pytest.mark.parametrize("languages", [1, 2, 12])
def test_identifies_language_of_short_unseen_texts(spark, rng, languages):
    model = train_language_model(
        make_labelled_documents(spark, rng, languages, 60, 80), TrainingConfig(30)
    )
    rows = collect_dicts(
        identify_languages(make_labelled_documents(spark, rng, languages, 40, 6), model)
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) > 0.98
    assert np.mean([row["ambiguous"] for row in rows]) < 0.03


def test_marks_unknown_scripts_ambiguous_and_handles_edge_cases(spark, rng):
    edge_case_docs = make_full_documents(
        spark, [(None, text, None, None) for text in EDGE_CASE_TEXTS]
    )
    model = train_language_model(
        make_labelled_documents(spark, rng, 4, 40, 80).union(edge_case_docs)
    )
    docs = with_clashing_columns(
        documents(spark, ["жук", *EDGE_CASE_TEXTS, (None, "")]), "score"
    )
    result = identify_languages(docs, model)
    for row in collect_dicts(result):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (model.languages if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter
    assert collect_tuples(result.where("doc_id = 0"), "ambiguous") == [(True,)]
    assert_other_columns_preserved(result)
    assert identify_languages(documents(spark, []), model).count() == 0


def test_predicts_undetermined_without_training_labels(spark):
    model = train_language_model(make_full_documents(spark, []))
    result = identify_languages(documents(spark, ["words"]), model)
    assert collect_tuples(result, "lang_pred", "score", "ambiguous") == [
        ("und", 0.0, False)
    ]


def test_query_is_accurate_on_holdout_set(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = collect_dicts(
        queries.document_languages(spark, sample_dir).join(labels, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.97
    )
