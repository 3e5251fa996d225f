"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, indexed for random access.

The index has one row per record: ``record_id``, ``bundle`` (a path), ``frame``, and the ``offset``
and ``length`` of the record within the decompressed frame. Fetching a record takes two reads: one
for the bundle's seek table and one for the frame.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnotnull,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from riskframe.llm import storage
from riskframe.llm.seekable import FrameReader, FrameWriter
from riskframe.llm.tasks import SLICE_BYTES, map_rows
from riskframe.operators.lookup import lookup_join
from riskframe.sources.tables import store_table

SUFFIX = ".warc.zst"
_INDEX_SCHEMA = (
    "record_id string, bundle string, frame int, offset bigint, length bigint"
)
_RECORD_SCHEMA = (
    "record_id string, page_id bigint, record_type string, url string, refers_to_record string,"
    " payload_digest string, payload binary"
)
# The WARC 1.1 revisit profile for duplicate payloads.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 16
_BYTES_PER_TASK = 32 * 1024**2


@dataclass(frozen=True)
class ArchiveOptions:
    """Archive write options. Payloads under ``min_revisit_bytes`` are never deduplicated."""

    collection: str = "pages"
    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    min_revisit_bytes: int = 0
    frame_bytes: int = 256 * 1024
    bundle_bytes: int = 128 * 1024**2
    level: int = 3


def write_archive(
    pages: DataFrame, output_dir: str, options: ArchiveOptions | None = None
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the stored index.

    Payloads are deduplicated: the page with the lowest id becomes the ``response``, and the others
    become ``revisit`` records that refer to it. A null ``html`` becomes an empty payload, and a
    missing ``url`` becomes ``about:blank``. A page with a null id is always a response. Record ids
    are derived from row contents, so duplicate rows produce identical records.
    """
    options = options or ArchiveOptions()
    output_dir = storage.prepare_folder(pages.sparkSession, output_dir)

    def write_bundles(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        while True:
            writer, entries = FrameWriter(options.frame_bytes, options.level), []
            for row in rows:
                record_id, record = _serialize_record(*row, options)
                entries.append((record_id, *writer.add(record), len(record)))
                if writer.raw_bytes >= options.bundle_bytes:
                    break
            if not entries:
                return
            bundle = storage.publish(output_dir, SUFFIX, writer.finish())
            yield [(record_id, bundle, *location) for record_id, *location in entries]

    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        unhex(sha2(payload, 256)).alias("content"),
        "page_id",
        "url",
        payload.alias("payload"),
    )
    originals = (
        pages.where(
            isnotnull("page_id") & (length("payload") >= options.min_revisit_bytes)
        )
        .groupBy("content")
        .agg(
            F.min(struct("page_id", "url")).alias("first"),
            F.max("page_id").alias("last_id"),
        )
        .where(col("first.page_id") < col("last_id"))
        .select("content", "first.*")
        .toDF("content", "original_id", "original_url")
    )
    joined = lookup_join(pages, originals, ["content"], "left")
    return store_table(
        map_rows(joined, write_bundles, _INDEX_SCHEMA), f"{output_dir}/index"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by the given index rows, reading each required frame once.

    Returns ``record_id``, ``page_id``, ``record_type``, ``url``, ``refers_to_record``,
    ``payload_digest`` (base32 SHA-1) and ``payload``, which is null for a revisit. A corrupt frame
    or a digest mismatch fails the job.
    """

    def read(entries: Iterator[tuple]) -> Iterator[list[tuple]]:
        records, batch_bytes = [], 0
        for bundle, bundle_rows in groupby(entries, itemgetter(0)):
            with storage.open_file(bundle) as file:
                reader = FrameReader(file)
                for frame, rows in groupby(bundle_rows, itemgetter(1)):
                    data = reader.read(frame)
                    records += [
                        _describe(*_parse_record(data, offset)[:2])
                        for *_, offset in rows
                    ]
                    if (batch_bytes := batch_bytes + len(data)) >= SLICE_BYTES:
                        yield records
                        records, batch_bytes = [], 0
        yield records

    # By default, Spark would size partitions by the index rows, not the records they reference.
    n_tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // _BYTES_PER_TASK
    frame_bucket = floor(col("frame") / _FRAMES_PER_READ)
    entries = index.select("bundle", "frame", "offset").repartition(
        n_tasks, "bundle", frame_bucket
    )
    return map_rows(
        entries.sortWithinPartitions("bundle", "frame", "offset"), read, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill ``columns`` of each revisit from its response, whose page id is added as ``refers_to``.

    ``records`` is read twice, so pass a materialized table. Unmatched revisits get nulls.
    """
    is_revisit = col("record_type") == "revisit"
    responses = records.where(~is_revisit)
    targets = responses.dropDuplicates(["record_id"]).select(
        "record_id", "page_id", *columns
    )
    targets = targets.toDF("refers_to_record", "refers_to", *columns)
    revisits = records.where(is_revisit).drop(*columns)
    targets = targets.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record"
    )
    resolved = lookup_join(revisits, targets, ["refers_to_record"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def rebuild_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Rebuild the index by scanning all bundles in ``archive_dir``."""

    def scan(bundles: Iterator[tuple]) -> Iterator[list[tuple]]:
        for (bundle,) in bundles:
            with storage.open_file(bundle) as file:
                reader = FrameReader(file)
                for frame in range(reader.frames):
                    data, offset, entries = reader.read(frame), 0, []
                    while offset < len(data):
                        headers, _, end = _parse_record(data, offset)
                        record_id = headers["warc-record-id"]
                        entries.append((record_id, bundle, frame, offset, end - offset))
                        offset = end
                    yield entries

    return map_rows(
        storage.list_files(spark, archive_dir, f"*{SUFFIX}").select("path"),
        scan,
        _INDEX_SCHEMA,
    )


def _serialize_record(
    payload_hash: bytes,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
    options: ArchiveOptions,
) -> tuple[str, bytes]:
    def make_record_id(page_id: int | None, url: str | None) -> str:
        name = f"{options.collection} {page_id} {_escape_target_uri(url)} {payload_hash.hex()}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"

    is_revisit = page_id is not None and original_id not in (None, page_id)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    date = options.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original_id, original_url),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original_url),
            "WARC-Refers-To-Date": date,
        }
    return (
        headers["WARC-Record-ID"],
        _serialize_headers("WARC/1.1", headers) + block + _BLANK_LINE,
    )


def _serialize_headers(first_line: str, headers: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header line."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _parse_record(data: bytes, offset: int) -> tuple[dict[str, str], bytes, int]:
    """Parse the record at ``offset`` and return its headers, content block and end offset."""
    if not data.startswith(b"WARC/", offset):
        raise ValueError(f"No WARC record starts at offset {offset}")
    header_end = data.index(_BLANK_LINE, offset)
    fields = (
        line.partition(":")
        for line in data[offset:header_end].decode().split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in fields}
    start = header_end + len(_BLANK_LINE)
    end = start + int(headers["content-length"])
    return headers, data[start:end], end + len(_BLANK_LINE)


def _describe(headers: dict[str, str], block: bytes) -> tuple:
    record_id = headers["warc-record-id"]
    record_type = headers["warc-type"]
    digest = headers.get("warc-payload-digest")
    payload = None
    if record_type != "revisit":
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        expected_digest, digest = digest, _digest(payload)
        if (
            expected_digest
            and expected_digest.startswith("sha1:")
            and expected_digest != digest
        ):
            raise ValueError(f"The payload of {record_id} does not match its digest")
    page_id = headers.get("warc-page-id")
    return (
        record_id,
        page_id and int(page_id),
        record_type,
        headers.get("warc-target-uri"),
        headers.get("warc-refers-to"),
        digest and digest.removeprefix("sha1:"),
        payload,
    )
