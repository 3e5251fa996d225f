"""Tests for WARC bundles: round trips, WARC and seekable Zstandard formats, and random access."""

import base64
import hashlib
import io
import re
import struct

import pyarrow as pa
import pytest
import zstandard

from riskframe.llm import queries, warc
from riskframe.llm.seekable import FrameReader, FrameWriter
from riskframe.llm.tables import SCHEMAS
from riskframe.operators.rows import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import collect_dicts, collect_tuples

SMALL_ARCHIVE_OPTIONS = warc.ArchiveOptions(frame_bytes=2000, bundle_bytes=10_000)
# Header injection inputs crafted to break a naive writer or reader.
INJECTION_URL = "http://a.example/é x\r\nWARC-Type: revisit"
INJECTION_HTML = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"


@pytest.fixture
def pages():
    bodies = [
        *EDGE_CASE_TEXTS,
        INJECTION_HTML,
        *(f"<p>{n % 3 and n}</p>" for n in range(60)),
    ]
    rows = [(100 - i, f"http://a.example/{i}", body) for i, body in enumerate(bodies)]
    return [*rows, (0, INJECTION_URL, "one"), (200, None, "<p>0</p>")]


def table(spark, pages):
    return create_local_df(spark, pages, SCHEMAS["pages"]).repartition(3)


def test_query_reports_responses_and_revisits(spark, either_size, tmp_path, pages):
    table(spark, pages).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    expected = []
    for page_id, payload in sorted(payloads.items()):
        original_id = min(
            other_id
            for other_id, other_payload in payloads.items()
            if other_payload == payload
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert (
        collect_tuples(
            queries.archive_pages(spark, str(tmp_path), f"{tmp_path}/my 100%")
        )
        == expected
    )


def test_edge_case_payloads_round_trip(spark, tmp_path, pages):
    pages += [pages[20], pages[20], (None, "http://a.example/", "one")]
    clashing_df = with_clashing_columns(table(spark, pages), "payload", "content")
    records_df = warc.read_records(
        warc.write_archive(clashing_df, str(tmp_path), SMALL_ARCHIVE_OPTIONS)
    )
    resolved_rows = collect_dicts(warc.resolve_revisits(records_df, "payload"))
    actual = [(row["page_id"], row["payload"].decode()) for row in resolved_rows]
    assert sorted(actual, key=repr) == sorted(
        ((page_id, html or "") for page_id, _, html in pages), key=repr
    )
    urls = {row["page_id"]: row["url"] for row in resolved_rows}
    assert urls[0] == "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit"
    assert urls[200] == "about:blank"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [
        (i, "http://a.example/", html)
        for i, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    options = warc.ArchiveOptions(min_revisit_bytes=3)
    records_df = warc.read_records(
        warc.write_archive(table(spark, pages), str(tmp_path), options)
    )
    assert collect_tuples(records_df.where("record_type = 'revisit'"), "page_id") == [
        (3,)
    ]


def test_bundles_match_format_specs_and_index_can_be_rebuilt(spark, tmp_path, pages):
    index_df = warc.write_archive(
        table(spark, pages), str(tmp_path), SMALL_ARCHIVE_OPTIONS
    )
    assert collect_tuples(warc.rebuild_index(spark, str(tmp_path))) == collect_tuples(
        index_df
    )
    record_count = 0
    for path in tmp_path.glob(f"*{warc.SUFFIX}"):
        data = path.read_bytes()
        frame_count, flags, magic = struct.unpack("<IBI", data[-9:])
        assert (flags, magic) == (0x80, 0x8F92EAB1)
        assert struct.unpack_from("<II", data, -17 - 12 * frame_count) == (
            0x184D2A5E,
            9 + 12 * frame_count,
        )
        reader = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        stream = io.BytesIO(reader.read())
        while version := stream.readline():
            headers = b"".join(iter(stream.readline, b"\r\n"))
            stream.read(
                int(re.search(rb"^Content-Length: (\d+)", headers, re.MULTILINE)[1])
            )
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            record_count += 1
    assert record_count == len(pages)

    entry_df = index_df.where("frame > 0 and offset > 0").orderBy("record_id").limit(1)
    assert collect_tuples(warc.read_records(entry_df), "record_id") == collect_tuples(
        entry_df, "record_id"
    )


def test_corrupt_frame_raises_and_other_frames_remain_readable():
    writer = FrameWriter(frame_bytes=10, level=3)
    positions = [writer.add(record) for record in (b"first", b"second", b"third")]
    assert positions == [(0, 0), (0, 5), (1, 0)]
    data = bytearray(b"".join(writer.finish()))
    data[12] ^= 1
    reader = FrameReader(pa.BufferReader(data))
    assert reader.read(1) == b"third"
    with pytest.raises(ValueError, match="damaged"):
        reader.read(0)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(data[:-1]))


def test_empty_table(spark, tmp_path):
    assert (
        warc.read_records(warc.write_archive(table(spark, []), str(tmp_path))).count()
        == 0
    )
