"""Test the helpers shared by all operators, including on slices that contain no words."""

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from riskframe.llm import queries
from riskframe.llm.tables import SCHEMAS
from riskframe.llm.tasks import bounded_slices
from riskframe.llm.words import TokenizedTexts, window_hashes
from riskframe.operators.rows import create_local_df
from tests.llm.corpora import make_full_documents, split_words

TEXTS = st.lists(st.none() | st.text("aB é-1\t\n\x0b\x1c\x85\xa0"), max_size=6)


def unpack_words(tokenized):
    flat_words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
    return [
        flat_words[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_of_sliced_array_matches_reference_regex(texts):
    tokenized = TokenizedTexts.of(
        pa.array(["before the slice", *texts], pa.string())[1:]
    )
    assert unpack_words(tokenized) == [split_words(text) for text in texts]
    expected_folded = [regex.findall(r"\p{L}+", (text or "").lower()) for text in texts]
    assert unpack_words(tokenized.folded(r"\pL")) == expected_folded


@settings(deadline=None, database=None)
@given(st.text("ab", max_size=60), st.integers(1, 9))
def test_window_hashes_are_equal_iff_windows_are_equal(letters, width):
    hashes = window_hashes(
        TokenizedTexts.of(pa.array([" ".join(letters)])).hashes(), width
    ).tolist()
    windows = [
        letters[start : start + width] for start in range(len(letters) - width + 1)
    ]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 20))
def test_slices_cover_all_rows_and_split_at_byte_limit(texts, byte_limit):
    batches = [
        texts[row_slice]
        for row_slice in bounded_slices(pa.array(texts, pa.string()), byte_limit)
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(
        sum(len((text or "").encode()) for text in batch[:-1]) < byte_limit
        for batch in batches
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.encoded_documents,
        queries.token_counts,
        queries.document_quality,
        queries.benchmark_leaks,
        queries.personal_data_spans,
        queries.document_languages,
        queries.secret_spans,
    ],
)
def test_query_handles_partitions_with_only_nulls_or_invalid_utf8(
    spark, tmp_path, query
):
    # Deliberately invalid UTF-8. The email address and password are fake.
    corrupted_text = concat(lit(b"\xff\xc3 ").cast("string"), "text")
    for rows in (
        [(1, None, None, None)],
        [(2, "a@b.example password=not-a-real-one", "xx", None)],
    ):
        docs = (
            make_full_documents(spark, rows)
            .withColumn("text", corrupted_text)
            .coalesce(1)
        )
        docs.write.parquet(f"{tmp_path}/documents.parquet", mode="append")
    benchmark = create_local_df(
        spark, [(1, "one two three four")], SCHEMAS["benchmark"]
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(row["doc_id"] for row in query(spark, str(tmp_path)).collect()) == [
        1,
        2,
    ]
