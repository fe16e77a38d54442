"""Read and write web archives in the WARC 1.1 format, with one gzip member per record.

The writer deduplicates payloads, storing repeat captures as revisit records. The reader streams and
decompresses each file sequentially, so a task parses one record at a time regardless of file size.
"""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courtcast.execution import register_module_by_value
from courtcast.llm.columns import text_of
from courtcast.llm.shards import Shard, repartition_by_file, open_shard, write_shards
from courtcast.operators.columns import named
from courtcast.operators.skew import with_group_aggregates
from courtcast.sources.folders import Folder

register_module_by_value(__name__)

RESPONSE, REVISIT = "response", "revisit"
RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "path": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4
_READ_BYTES = 1 << 14
_BATCH_BYTES = 1 << 23
_MAX_HEADER_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated, malformed, or has a record that fails digest verification."""


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _format_target_uri(url: str) -> str:
    return _INVALID_URL_CHARS.sub(lambda match: quote(match[0]), url) or "about:blank"


def _make_record_id(capture: Mapping, digest: str, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{capture['url']} {capture['page_id']} {digest} {date}').urn}>"


def _encode_gzip_member(page: Mapping, date: str) -> bytes:
    """Encode a capture as a gzipped record. A revisit keeps the HTTP header and omits the payload."""
    payload = page["payload"]
    original = page["original"]
    digest = _sha1_base32(page["payload"])
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return gzip.compress(
        _encode_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR,
        _GZIP_LEVEL,
        mtime=0,
    )


def _take_until_size_limit(
    members: Iterator[bytes], remaining_bytes: int
) -> Iterator[tuple[bytes, int]]:
    for member in members:
        yield member, 1
        remaining_bytes -= len(member)
        if remaining_bytes <= 0:
            return


def _build_archive_shards(
    date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Shard]:
    members = (
        _encode_gzip_member(page, date)
        for batch in batches
        for page in batch.to_pylist()
    )
    for shard_index, first_member in zip(count(), members):
        name = f"part-{TaskContext.get().partitionId():05d}-{shard_index:03d}.warc.gz"
        yield name, _take_until_size_limit(chain([first_member], members), file_bytes)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per row to the folder ``path``, moving any existing archive aside.

    Among pages with the same payload of at least ``min_revisit_bytes``, the one with the largest id
    is written as a response and the rest as revisits. Rows tied on that id are all responses, and
    null ids sort lowest. Null HTML becomes an empty payload, a missing URL becomes ``about:blank``,
    and spaces and control characters in URLs are percent-encoded. Other columns are ignored. Files
    roll over once they reach ``file_bytes``. Empty input produces a folder with no archives.
    """
    captures = pages.select(
        named(id_column).cast("long").alias("page_id"),
        text_of(url_column).alias("url"),
        text_of(html_column).cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    aggregates = {"latest": F.max(F.struct("page_id", "url"))}
    is_latest = F.col("page_id").eqNullSafe(F.col("latest.page_id"))
    is_revisit = ~is_latest & (F.length("payload") >= min_revisit_bytes)
    records = with_group_aggregates(
        captures, ["content"], aggregates, salt_by="page_id"
    ).select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("latest")).alias("original"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        write_shards,
        records,
        shards_of=partial(_build_archive_shards, date, file_bytes),
    )
    Folder(pages.sparkSession, path).replace(write)


def _decompress_gzip(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress concatenated gzip members in small chunks. zlib checks each member's CRC."""
    decompressor = None
    while compressed := stream.read(_READ_BYTES):
        while compressed:
            decompressor = decompressor or zlib.decompressobj(_GZIP_WBITS)
            try:
                yield decompressor.decompress(compressed)
            except zlib.error as error:
                raise CorruptArchiveError(f"Damaged gzip member: {error}") from error
            compressed = decompressor.unused_data
            if decompressor.eof:
                decompressor = None
    if decompressor:
        raise CorruptArchiveError("The file ends within a gzip member")


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line into a dict keyed by lowercase name."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")
    pairs = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _parse_int_field(fields: Mapping[str, str], name: str) -> int | None:
    value = fields.get(name, "")
    return int(value) if value.removeprefix("-").isdecimal() else None


def _split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and block. Only ``Content-Length`` delimits the block."""
    buffer = bytearray()
    fields = None
    for chunk in chunks:
        buffer += chunk
        while True:
            if fields is None:
                header_end = buffer.find(_HEADER_TERMINATOR)
                if header_end < 0 and len(buffer) <= _MAX_HEADER_BYTES:
                    break
                fields = _parse_header_fields(bytes(buffer[: max(header_end, 0)]))
                length = _parse_int_field(fields, "content-length")
                if not buffer.startswith(b"WARC/") or length is None or length < 0:
                    raise CorruptArchiveError(
                        "Expected a WARC header with a Content-Length"
                    )
                del buffer[: header_end + len(_HEADER_TERMINATOR)]
            if len(buffer) < length + len(_HEADER_TERMINATOR):
                break
            if not buffer.startswith(_HEADER_TERMINATOR, length):
                raise CorruptArchiveError(
                    "A block does not end where its Content-Length says"
                )
            yield fields, bytes(buffer[:length])
            del buffer[: length + len(_HEADER_TERMINATOR)]
            fields = None
    if buffer or fields is not None:
        raise CorruptArchiveError("The file ends within a record")


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    """Verify ``content`` against the base32 or hex digest in field ``name``, if present."""
    if name in fields:
        algorithm, _, expected = fields[name].partition(":")
        digest = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        )
        if expected.upper().rstrip("=") not in encoded_digests:
            raise CorruptArchiveError(
                f"Record {fields.get('warc-record-id')} does not match its {name}"
            )


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of a compressed archive in order, verifying their digests."""
    for fields, block in _split_records(_decompress_gzip(stream)):
        _verify_digest(fields, "warc-block-digest", block)
        is_http = fields.get("content-type", "").startswith("application/http")
        http_header, _, payload = (
            block.partition(_HEADER_TERMINATOR) if is_http else (b"", b"", block)
        )
        payload_bytes = len(payload)
        if fields.get("warc-type") == REVISIT:
            payload = None
            payload_bytes = _parse_int_field(
                _parse_header_fields(http_header), "content-length"
            )
        elif "warc-truncated" not in fields:
            _verify_digest(fields, "warc-payload-digest", payload)
        yield {
            "record_type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
            "page_id": _parse_int_field(fields, "page-id"),
            "refers_to": _parse_int_field(fields, "refers-to-page-id"),
            "payload_bytes": payload_bytes,
            "payload_digest": fields.get("warc-payload-digest", "").partition(":")[2]
            or None,
            "payload": payload,
        }


def _read_archive(path: str) -> Iterator[pa.RecordBatch]:
    records, remaining_bytes = [], _BATCH_BYTES
    with open_shard(path) as stream:
        for record in parse_records(stream):
            records.append(record | {"path": path})
            remaining_bytes -= len(record["payload"] or b"") + len(path)
            if remaining_bytes <= 0:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, remaining_bytes = [], _BATCH_BYTES
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _read_archives(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for listing in listings for path in listing["path"].to_pylist()):
        try:
            yield from _read_archive(path)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from error


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` as one ``RECORD_SCHEMA`` row per record.

    Archives written by other tools are supported. Block and payload digests are verified, and a
    corrupt file fails the job with its path in the error. A revisit has a null ``payload`` but
    carries the size and digest of the original payload. Missing fields are null.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.warc.gz")
        .select("path")
    )
    return repartition_by_file(files).mapInArrow(
        _read_archives, from_arrow_schema(RECORD_SCHEMA)
    )
