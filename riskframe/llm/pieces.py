"""Encode text to SentencePiece token ids and decode token ids back to text."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from riskframe.llm.tasks import ColumnArrays, annotate, sizes_to_offsets, share
from riskframe.llm.viterbi import Segmenter
from riskframe.llm.words import concat_ranges, hash_strings

SPACE = "▁"
_CACHE_SLOTS = 2**21
_CACHED_IDS = 8
# Protobuf field numbers and enum values from the published SentencePiece model format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _DUMMY_PREFIX = 3, 3, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


class PieceModel:
    """A unigram or BPE SentencePiece model. The library only parses it and normalises text."""

    def __init__(self, proto: bytes) -> None:
        self._proto = proto
        self._library = processor = SentencePieceProcessor(model_proto=proto)
        fields = list(_fields(proto))
        pieces = (dict(_fields(piece)) for number, piece in fields if number == _PIECES)
        kinds = [piece.get(_PIECE_TYPE, _NORMAL) for piece in pieces]
        model_type = _read_model_setting(fields, _TRAINER, _MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or set(kinds) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "The model must be of unigram or BPE type, with no user-defined piece"
            )
        self._has_dummy_prefix = _read_model_setting(
            fields, _NORMALIZER, _DUMMY_PREFIX, 1
        )
        self.size = len(kinds)
        self.end_id = processor.eos_id()

        vocabulary = processor.id_to_piece(list(range(self.size)))
        self._ids = {
            piece: i for i, piece in enumerate(vocabulary) if kinds[i] == _NORMAL
        }
        self._byte_ids = [i for i, kind in enumerate(kinds) if kind == _BYTE]
        self._surfaces = pa.array(
            map(_piece_to_bytes, vocabulary, kinds), pa.large_binary()
        )
        scores = {piece: processor.get_score(i) for piece, i in self._ids.items()}
        self._segmenter = Segmenter(scores, merges=model_type == _BPE)
        self._spans_words = any(SPACE in piece.lstrip(SPACE) for piece in self._ids)
        self._cache = _WordCache(self.size)

    def __reduce__(self) -> tuple:
        return type(self), (self._proto,)

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a ``.model`` file. The path only needs to be readable by the submitting process."""
        return cls(Path(path).read_bytes())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as piece ids, segmenting only the words that are not cached."""
        words, word_offsets = self._words(texts)
        dict_encoded = words.dictionary_encode()
        keys = hash_strings(dict_encoded.dictionary)
        ids, starts, sizes = self._cache.look_up(keys)
        misses = np.flatnonzero(sizes == 0)
        misses = misses[pc.sort_indices(dict_encoded.dictionary.take(misses))]
        new_ids, ends = [], [len(ids)]
        for pieces in self._segmenter.segment(
            dict_encoded.dictionary.take(misses).to_numpy(False)
        ):
            new_ids += self._piece_ids(pieces)
            ends.append(len(ids) + len(new_ids))
        ids = np.concatenate([ids, np.array(new_ids, np.int32)], dtype=np.int32)
        starts[misses], sizes[misses] = ends[:-1], np.diff(ends)
        self._cache.store(keys[misses], ids, starts[misses], sizes[misses])

        starts = starts[dict_encoded.indices]
        sizes = sizes[dict_encoded.indices]
        offsets = sizes_to_offsets(sizes)[word_offsets]
        tokens = ids[concat_ranges(starts, sizes)]
        return pa.LargeListArray.from_arrays(offsets, tokens, mask=texts.is_null())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and out-of-range ids map to the unknown piece."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.size), ids, self._library.unk_id())
        offsets = sizes_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        surfaces = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(ids))
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()
        prefix = " " if self._has_dummy_prefix else ""
        texts = [
            data.decode("utf-8", "replace").removeprefix(prefix) for data in joined
        ]
        return pa.array(texts, pa.string(), mask=token_ids.is_null().to_numpy(False))

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split normalised texts before each run of spaces; return words and per-text offsets."""
        normalised = [
            self._library.normalize(text or "").encode() for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        text_offsets = sizes_to_offsets(np.array([*map(len, normalised)], int))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if not self._spans_words:
            lead, middle, last = SPACE.encode()
            space_offsets = np.flatnonzero(
                (data[:-2] == lead) & (data[1:-1] == middle) & (data[2:] == last)
            )
            is_boundary[space_offsets[np.diff(space_offsets, prepend=-4) > 3]] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
        return words, offsets.searchsorted(text_offsets)

    def _piece_ids(self, pieces: list[str]) -> list[int]:
        """Map pieces to ids. Each unknown run uses byte fallback if available, or one unknown id."""
        if None not in (ids := list(map(self._ids.get, pieces))):
            return ids
        ids = []
        for in_vocabulary, run in groupby(pieces, self._ids.__contains__):
            if in_vocabulary:
                ids += map(self._ids.get, run)
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in "".join(run).encode()]
            else:
                ids.append(self._library.unk_id())
        return ids


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids per word. A collision evicts the older entry."""

    def __init__(self, vocabulary_size: int) -> None:
        self._keys = np.zeros(_CACHE_SLOTS, np.uint64)
        self._sizes = np.zeros(_CACHE_SLOTS, np.uint8)
        self._ids = np.zeros(
            (_CACHE_SLOTS, _CACHED_IDS), np.min_scalar_type(vocabulary_size)
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat id array and each word's start and size in it. Cache misses have size 0."""
        slots = keys % _CACHE_SLOTS
        sizes = self._sizes[slots].astype(int) * (self._keys[slots] == keys)
        return self._ids[slots].ravel(), np.arange(len(keys)) * _CACHED_IDS, sizes

    def store(
        self, keys: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Cache the words that have at most ``_CACHED_IDS`` ids."""
        cacheable = np.flatnonzero(sizes <= _CACHED_IDS)
        slots, first_indices = np.unique(
            keys[cacheable] % _CACHE_SLOTS, return_index=True
        )
        selected = cacheable[first_indices]
        self._keys[slots], self._sizes[slots] = keys[selected], sizes[selected]
        self._ids[slots] = ids.take(
            starts[selected, None] + np.arange(_CACHED_IDS), mode="clip"
        )


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    A null text yields null ids and an empty text yields an empty array; both have zero tokens and
    pass the round-trip check. The check fails if the model's normaliser changes the text, or if the
    text contains U+2581, which SentencePiece treats as a space. Rows are encoded independently.
    """
    shared_model = share(docs.sparkSession, model)

    def encode_batch(texts: pa.Array) -> ColumnArrays:
        ids = shared_model.value.encode(texts)
        round_trip = pc.equal(shared_model.value.decode(ids), texts).fill_null(True)
        return ids, pc.list_value_length(ids).fill_null(0), round_trip

    schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return annotate(docs, "text", encode_batch, schema)


def decode_texts(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``text`` decoded from ``token_ids``. Nulls stay null and invalid UTF-8 becomes U+FFFD."""
    shared_model = share(encoded.sparkSession, model)
    return annotate(
        encoded,
        "token_ids",
        lambda ids: [shared_model.value.decode(ids)],
        "text string",
    )


def _piece_to_bytes(piece: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes.fromhex(piece[3:5])
    return {_UNKNOWN: " ⁇ ", _CONTROL: ""}.get(kind, piece.replace(SPACE, " ")).encode()


def _read_model_setting(
    fields: Sequence[tuple], section: int, field_number: int, default: int
) -> int:
    message = b"".join(value for number, value in fields if number == section)
    return dict(_fields(message)).get(field_number, default)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field numbers and values of a protobuf message; the library does not expose them."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
