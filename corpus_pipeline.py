"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input schema. ``run`` materializes each result to shared storage before the next stage
reads it, so losing an executor only recomputes part of one stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from riskframe.llm.decontamination import mark_contaminated
from riskframe.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from riskframe.llm.near_duplicates import drop_near_duplicates
from riskframe.llm.pieces import encode_texts
from riskframe.llm.secret_scan import (
    generate_labelled_samples,
    scan_secrets,
    train_secret_model,
)
from riskframe.llm.tables import load_piece_model, read_corpus_table
from riskframe.session import ScratchTables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous.

    The model is trained on the ``lang`` column. Without any labels, the ambiguity check is skipped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    scored = identify_languages(_to_operator_input(docs), model)
    return scored.where((col("lang_pred") != UNDETERMINED) & ~col("ambiguous")).select(
        "row.*"
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    flagged = mark_contaminated(
        _to_operator_input(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.where(~col("contaminated")).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for redacted documents."""
    scanned = scan_secrets(
        _to_operator_input(docs), train_secret_model(generate_labelled_samples(docs))
    )
    has_secrets = size("secret_spans") > 0
    n_chars = when(has_secrets, length("redacted_text")).otherwise(col("row.n_chars"))
    row = (
        col("row").withField("text", col("redacted_text")).withField("n_chars", n_chars)
    )
    return scanned.select(row.alias("row")).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a flag for a lossless round trip."""
    return encode_texts(docs, load_piece_model()).drop("text")


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_tables = []
    with ScratchTables(spark, "corpus") as tables:
        for _, stage in cleaning_stages:
            docs = tables.store(stage(spark, docs, sf_dir))
            tables.drop(*previous_tables)
            previous_tables = [docs]
        return tables.result(final_stage(spark, docs, sf_dir))


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select operator inputs, nesting all columns in ``row`` so outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
