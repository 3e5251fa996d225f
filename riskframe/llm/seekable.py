"""The seekable Zstandard format: independent frames, then a skippable frame with a seek table.

Any Zstandard decoder can read the file sequentially; the seek table adds random access by frame.
"""

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from riskframe.llm.tasks import sizes_to_offsets

# Magic numbers, struct layouts and the checksum flag from the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_TABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class FrameWriter:
    """Packs records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, frame_bytes: int, level: int) -> None:
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._open = bytearray()
        self._frames: list[bytes] = []
        self._entries: list[bytes] = []
        self.raw_bytes = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the uncompressed frame."""
        position = len(self._frames), len(self._open)
        self._open += record
        self.raw_bytes += len(record)
        if len(self._open) >= self._frame_bytes:
            self._close_frame()
        return position

    def finish(self) -> Sequence[bytes]:
        """Flush buffered records and return all compressed frames followed by the seek table."""
        if self._open:
            self._close_frame()
        footer = struct.pack(
            _FOOTER, len(self._frames), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        table = b"".join(self._entries) + footer
        return [
            *self._frames,
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(table)) + table,
        ]

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._open)
        self._frames.append(frame)
        entry = len(frame), len(self._open), _checksum(self._open)
        self._entries.append(struct.pack(_ENTRY, *entry))
        self._open = bytearray()


class FrameReader:
    """Reads individual frames using the file's seek table. Raises ``ValueError`` on corrupt data."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER_BYTES
        if table_end < struct.calcsize(_TABLE_HEADER):
            raise ValueError("The file is too short to have a seek table")
        self.frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, table_end)
        )
        n_columns = 3 if flags & _HAS_CHECKSUMS else 2
        table_bytes = self.frames * n_columns * 4
        if magic != _SEEKABLE_MAGIC or table_bytes > table_end:
            raise ValueError("The file does not end with a seek table")
        entries = file.read_at(table_bytes, table_end - table_bytes)
        self._table = np.frombuffer(entries, "<u4").reshape(-1, n_columns)
        self._offsets = sizes_to_offsets(self._table[:, 0])

    def read(self, frame: int) -> bytes:
        """Read, decompress and validate a single frame."""
        compressed_size, raw_size, *checksum = self._table[frame].tolist()
        data = self._file.read_at(compressed_size, self._offsets[frame])
        try:
            content = self._decompressor.decompress(data, max_output_size=raw_size)
        except zstandard.ZstdError as error:
            raise ValueError(f"Frame {frame} is damaged") from error
        if len(content) != raw_size or checksum not in ([], [_checksum(content)]):
            raise ValueError(f"Frame {frame} is damaged")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
