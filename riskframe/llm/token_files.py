"""Write flat token files and count their tokens per document without an index.

A token file contains only little-endian token ids, with a separator id after each document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    zeroifnull,
)

from riskframe.llm import storage
from riskframe.llm.pieces import PieceModel
from riskframe.llm.tasks import SLICE_BYTES, chunk_by_size, map_rows, share
from riskframe.session import ScratchTables
from riskframe.sources.tables import store_table

SUFFIX = ".tokens"
_BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class TokenFormat:
    """The document separator id and the width of a token id in bytes."""

    separator: int
    width: int = 2

    @classmethod
    def of(cls, model: PieceModel) -> Self:
        """Return the narrowest format that fits the model's vocabulary.

        The separator is the end-of-sequence id, which never appears in encoded text.
        """
        if model.end_id < 0:
            raise ValueError(
                "The model has no end-of-sequence piece to separate documents with"
            )
        return cls(model.end_id, 2 if model.size <= 2**16 else 4)

    @property
    def dtype(self) -> np.dtype:
        """The NumPy dtype of a token id."""
        return np.dtype(f"<u{self.width}")


def write_token_files(
    docs: DataFrame, model: PieceModel, output_dir: str, file_bytes: int = 64 * 1024**2
) -> DataFrame:
    """Encode documents into flat files and return a manifest of their ``path`` and ``ordinal``.

    The manifest is stored next to the files as ``manifest`` and has no document offsets or lengths.
    Null or empty text is written as a single separator. Duplicate rows and null ids are kept.
    """
    output_dir = storage.prepare_folder(docs.sparkSession, output_dir)
    broadcast_model = share(docs.sparkSession, model)
    fmt = TokenFormat.of(model)

    def encode_batch(rows: list[tuple]) -> tuple[tuple, bytes]:
        doc_ids, texts = zip(*rows)
        token_ids = broadcast_model.value.encode(pa.array(texts, pa.large_string()))
        ends = np.cumsum(pc.list_value_length(token_ids).to_numpy())
        tokens = token_ids.flatten().to_numpy().astype(fmt.dtype)
        return doc_ids, np.insert(tokens, ends, fmt.separator).tobytes()

    def write_files(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        encoded = map(
            encode_batch, chunk_by_size(rows, lambda row: len(row[1]) + 1, SLICE_BYTES)
        )
        for parts in chunk_by_size(encoded, lambda part: len(part[1]), file_bytes):
            doc_ids, data = [doc_id for ids, _ in parts for doc_id in ids], [
                d for _, d in parts
            ]
            path = storage.publish(output_dir, SUFFIX, data, salt=str(doc_ids).encode())
            length = sum(map(len, data))
            yield [
                (doc_id, path, length, ordinal)
                for ordinal, doc_id in enumerate(doc_ids)
            ]

    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    manifest = map_rows(
        texts, write_files, "doc_id bigint, path string, length bigint, ordinal bigint"
    )
    return store_table(manifest, f"{output_dir}/manifest")


def count_tokens(
    files: DataFrame, fmt: TokenFormat, block_tokens: int = 2**21
) -> DataFrame:
    """Count the tokens per document in token files, given by ``path`` and ``length`` in bytes.

    Returns ``path``, ``ordinal``, ``start`` (in tokens), ``n_tokens`` (excluding the separator) and
    ``terminated``, which is false for tokens after a file's last separator. Consecutive separators
    produce an empty document, and an empty file produces no rows. The job fails if a file's length
    is not a multiple of the token width.

    Files are split into blocks that are scanned independently, so even a single large file uses the
    whole cluster. A prefix scan over each block's document count and last end position then gives
    the ordinal and start of its first document, which may begin any number of blocks earlier.
    """
    with ScratchTables(files.sparkSession, "token-scan") as tables:
        blocks = tables.store(_scan_blocks(files, fmt, block_tokens))
        file_window = Window.partitionBy("path").orderBy("block")
        preceding_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
        block_offsets = blocks.select(
            "path",
            "block",
            zeroifnull(F.sum("n_ends").over(preceding_blocks)).alias(
                "documents_before"
            ),
            coalesce(F.max("last_end").over(preceding_blocks), lit(-1)).alias(
                "end_before"
            ),
        )
        previous_ends = F.slice(
            array_prepend("ends", col("end_before")), 1, size("ends")
        )
        bounds = arrays_zip(previous_ends.alias("previous"), "ends")
        documents = blocks.join(block_offsets, ["path", "block"]).select(
            "path",
            "documents_before",
            "file_tokens",
            posexplode(bounds).alias("at", "bounds"),
        )
        start = col("bounds.previous") + 1
        end = col("bounds.ends")
        return tables.result(
            documents.select(
                "path",
                (col("documents_before") + col("at")).alias("ordinal"),
                start.alias("start"),
                (end - start).alias("n_tokens"),
                (end < col("file_tokens")).alias("terminated"),
            )
        )


def _scan_blocks(files: DataFrame, fmt: TokenFormat, block_tokens: int) -> DataFrame:
    """Find the document end positions in each block. EOF ends an unterminated document."""

    def scan_partition(blocks: Iterator[tuple]) -> Iterator[list[tuple]]:
        for path, length, block in blocks:
            file_tokens, trailing_bytes = divmod(length, fmt.width)
            if trailing_bytes:
                raise ValueError(
                    f"{path} does not hold a whole number of {fmt.width}-byte ids"
                )
            block_start = block * block_tokens
            count = min(block_tokens, file_tokens - block_start)
            with storage.open_file(path) as file:
                data = file.read_at(count * fmt.width, block_start * fmt.width)
            tokens = np.frombuffer(data, fmt.dtype, count)
            ends = block_start + np.flatnonzero(tokens == fmt.separator)
            if block_start + count == file_tokens and tokens[-1] != fmt.separator:
                ends = np.append(ends, file_tokens)
            yield [
                (
                    path,
                    block,
                    file_tokens,
                    len(ends),
                    ends[-1] if len(ends) else None,
                    ends,
                )
            ]

    n_blocks = ceil(col("length") / (block_tokens * fmt.width))
    files = files.select("path", "length").where(col("length") > 0).dropna().distinct()
    total_blocks = files.agg(F.sum(n_blocks)).first()[0] or 1
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    blocks = files.withColumn("block", explode(sequence(lit(0), n_blocks - 1)))
    return map_rows(
        blocks.repartition(
            max(min(total_blocks, parallelism), total_blocks // _BLOCKS_PER_TASK)
        ),
        scan_partition,
        "path string, block long, file_tokens long, n_ends long, last_end long, ends array<long>",
    )
