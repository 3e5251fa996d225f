"""Test secret scanning against reference regexes and on unseen tokens. All credentials are fake."""

import base64
import hashlib
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import queries
from riskframe.llm.secret_scan import (
    generate_labelled_samples,
    scan_secrets,
    train_secret_model,
)
from riskframe.operators.rows import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import collect_dicts

KEYWORD = "(?ai)(password|passwd|secret|token|api_?key)"
RULES = {
    "assign": (KEYWORD + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def expected_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(generate_labelled_samples(documents(spark, [])))


def test_base_rules_match_reference_regexes(model, rng):
    parts = [
        *" =:'\"\n😀x",
        "TOKEN=",
        "api_Key",
        "ſecret=",
        "AKIA",
        "B7" * 3,
        "0a" * 8,
        "passwd",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    actual = [
        [span for span in spans if span[0] in RULES]
        for spans in model.spans(pa.array(texts))
    ]
    assert actual == [expected_base_spans(text) for text in texts]


def test_flags_unseen_keys_but_not_code_identifiers(model, rng):
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        encode(rng.randbytes(rng.randint(16, 32))).decode() for encode in encoders * 250
    ]
    namespaces = (DataFrame, SparkSession, pd, pa, pa.compute, np)
    identifiers = sorted(
        {name for namespace in namespaces for name in dir(namespace) if len(name) >= 16}
    )
    assert len(identifiers) > 150
    assert np.mean([bool(spans) for spans in model.spans(pa.array(keys))]) > 0.97
    assert np.mean([bool(spans) for spans in model.spans(pa.array(identifiers))]) < 0.01


def test_training_labels_determine_randomness_scores(spark):
    samples = [
        ("abab" * 500, True),
        ("aabb" * 500, False),
        (None, True),
        ("", False),
        ("b", None),
    ]
    trained_model = train_secret_model(
        create_local_df(spark, samples, "token string, is_random boolean")
    )
    alternating_score, paired_score = trained_model.ratios(["ab" * 10, "aabb" * 5])
    assert alternating_score > 20 > -20 > paired_score


def test_redacts_secrets_and_leaves_edge_case_texts_unchanged(spark, model):
    secret_text = f"😀 token = '{'3f' * 16}' and q8Zr0LxV2mKp9WbT4nYc7Hd1== in getUserAccountBalance"
    edge_case_id_rows = [(70, secret_text), (70, secret_text), (None, secret_text)]
    docs = documents(spark, [*EDGE_CASE_TEXTS, "4111111111111111", *edge_case_id_rows])
    result = scan_secrets(with_clashing_columns(docs, "secret_spans"), model)
    for row in collect_dicts(result):
        redacted = "😀 <SECRET>' and <SECRET> in getUserAccountBalance"
        assert row["redacted_text"] == (
            redacted if row["text"] == secret_text else row["text"]
        )
    assert_other_columns_preserved(result)
    assert scan_secrets(documents(spark, []), model).count() == 0


def test_query_preserves_base_spans(spark, sample_dir, sample_texts):
    for row in collect_dicts(queries.secret_spans(spark, sample_dir)):
        text = sample_texts[row["doc_id"]]
        expected = ",".join(
            ":".join(map(str, span)) for span in expected_base_spans(text)
        )
        assert row["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in RULES] == [
            expected.count(kind) for kind in RULES
        ]
        assert set(expected.split(",")) <= set(row["spans"].split(","))
