import random

import pytest

from riskframe.llm.tables import load_piece_model, read_corpus_table
from tests.support import collect_dicts


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(scope="session")
def piece_model():
    return load_piece_model()


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir):
    rows = collect_dicts(read_corpus_table(spark, sample_dir, "documents"))
    return {row["doc_id"]: row["text"] for row in rows}
