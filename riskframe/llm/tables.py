"""Loaders for the corpus tables and the tokenizer used by the built-in queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.pieces import PieceModel

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}
_DEFAULT_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at ``path``, or the default model from ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
    )
