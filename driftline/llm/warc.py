"""Read and write web archives (WARC 1.1, ISO 28500) using Spark's built-in file I/O.

Only capture records are supported: `response` records with a payload, and `revisit` records that refer to one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    md5,
    nullif,
    regexp_replace,
    sha1,
    struct,
    to_json,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from driftline.llm.texts import split_batch_by_size, decoded
from driftline.sources.files import FileSystem, escape_glob
from driftline.sources.scratch import output_folder

# The digest is the payload's SHA-1 in hex. A revisit has an empty payload and the digest of the original payload.
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, date string, payload_digest string, "
    "payload_bytes bigint, refers_to_id string, refers_to_url string, refers_to_date string, "
    "http_head binary, payload binary"
)

# Columns that map directly to WARC header fields. Page-ID is an extension field.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "page_id": "Page-ID",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_INVALID_FIELD_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_MAX_MEMBER_BYTES = (1 << 24) - 1
_BYTES_PER_BATCH = 4 << 20


def records_from_pages(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Build a response record for each `page_id`, `url`, `html` row, dated `captured_at` (default: now).

    A null `html` becomes an empty payload, and a null or empty `url` becomes `about:invalid`. A null id stays null.
    The record id is a hash of the row and date, so duplicate rows share an id. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = pages.select(
        col("page_id").cast("bigint"),
        coalesce(nullif("url", lit("")), lit("about:invalid")).alias("url"),
        lit(date).alias("date"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumns(
        {
            "payload_digest": sha1("payload"),
            "payload_bytes": F.length("payload").cast("bigint"),
        }
    )
    record_hash = md5(to_json(struct("page_id", "url", "date", "payload_digest")))
    derived_cols = {
        "record_id": regexp_replace(
            record_hash,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-8$3-8$4-$5>",
        ),
        "record_type": lit("response"),
        "http_head": format_string(_HTTP_HEADER_TEMPLATE, "payload_bytes").cast(
            "binary"
        ),
    }
    return records.withColumns(derived_cols).to(StructType.fromDDL(RECORD_SCHEMA))


def write_archives(
    records: DataFrame,
    folder: str | None = None,
    records_per_file: int = 10_000,
    compression_level: int = 3,
) -> str:
    """Write `.warc.gz` files to an unused `folder` (default: a new one in the shared folder) and return its path.

    Each record's header is regenerated with the length and digests of the written content. Records are compressed
    individually to allow random access by offset. Spaces and control characters in a field are
    percent-encoded. Spark commits the files, so task retries do not create duplicates.
    """

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["payload"]).fill_null(0).to_numpy()
            for chunk in split_batch_by_size(batch, sizes, _BYTES_PER_BATCH):
                lines = [
                    _gzip_line(_serialize_record(record), compression_level)
                    for record in chunk.to_pylist()
                ]
                yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    folder = output_folder(records.sparkSession, folder)
    lines = records.to(StructType.fromDDL(RECORD_SCHEMA)).mapInArrow(
        serialize, "line binary"
    )
    writer = lines.select(col("line").cast("string")).write.mode("append")
    writer.option("maxRecordsPerFile", records_per_file).text(
        folder, compression="none", lineSep="\0"
    )
    fs = FileSystem(records.sparkSession, folder)
    for path in fs.data_files(escape_glob(folder)):
        fs.move(path, path.removesuffix(".txt") + ".warc.gz")
    return folder


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read responses and revisits as `RECORD_SCHEMA` from a file, folder or glob of plain or gzipped archives.

    Each task holds one file (at most 2 GB) and a few megabytes of parsed records in memory. A response's digest and
    size are computed from its payload. A truncated or invalid archive fails the job with an error naming the file.
    """
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(RECORD_SCHEMA)
            if field.name != "payload"
        ]
    )
    arrow_schema = to_arrow_schema(
        schema.add("payload", "binary") if with_payloads else schema
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _iter_captures(file_path, content.as_buffer()):
                    records.append(record)
                    n_bytes += len(record["http_head"]) + len(record["payload"]) + 512
                    if n_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse, schema)
    )


def _serialize_record(record: dict[str, Any]) -> bytes:
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    fields = {
        field: _INVALID_FIELD_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), str(record[name])
        )
        for name, field in _HEADER_FIELDS.items()
        if record[name] is not None
    }
    if record["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
    if record["payload_digest"]:
        fields["WARC-Payload-Digest"] = _format_digest(
            bytes.fromhex(record["payload_digest"])
        )
    fields["WARC-Block-Digest"] = _format_digest(hashlib.sha1(block).digest())
    fields["Content-Type"] = (
        "application/http; msgtype=response"
        if record["http_head"]
        else "application/octet-stream"
    )
    fields["Content-Length"] = len(block)
    header = "".join(f"{field}: {value}\r\n" for field, value in fields.items())
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _gzip_line(data: bytes, level: int) -> bytes:
    """Compress `data` into gzip members and drop the final byte, which the text writer restores as its line separator.

    A member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB.
    """
    parts = (
        data[start : start + _MAX_MEMBER_BYTES]
        for start in range(0, len(data), _MAX_MEMBER_BYTES)
    )
    return b"".join(zlib.compress(part, level, wbits=31) for part in parts)[:-1]


def _iter_captures(file_path: str, content: pa.Buffer) -> Iterator[dict[str, Any]]:
    raw = pa.BufferReader(content)
    stream = io.BufferedReader(
        gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw
    )
    try:
        for fields, block in _iter_records(stream):
            if fields.get("warc-type") in ("response", "revisit"):
                yield _parse_capture(fields, block)
    except (EOFError, OSError, ValueError, KeyError, zlib.error) as error:
        raise ValueError(f"the archive {file_path} is damaged: {error!r}") from error


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields, name = {}, None
        while (line := decoded(stream.readline()).rstrip("\r\n")) != "":
            if line[0] in " \t":
                fields[name] = f"{fields[name]} {line.strip()}".lstrip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = int(fields["content-length"])
        if len(block := stream.read(length)) != length:
            raise EOFError("the last record is cut off")
        yield fields, block


def _parse_capture(fields: dict[str, str], block: bytes) -> dict[str, Any]:
    record: dict[str, Any] = {
        name: fields.get(field.lower()) for name, field in _HEADER_FIELDS.items()
    }
    record["page_id"] = int(record["page_id"]) if record["page_id"] else None
    if record["record_type"] == "revisit":
        digest = _digest_to_hex(fields.get("warc-payload-digest", ""))
        return record | {
            "http_head": block,
            "payload": b"",
            "payload_bytes": 0,
            "payload_digest": digest,
        }
    header_end = (
        _HEADER_END_PATTERN.search(block) if block.startswith(b"HTTP/") else None
    )
    payload_offset = header_end.end() if header_end else 0
    header = block[:payload_offset]
    payload = block[payload_offset:]
    digest = hashlib.sha1(payload).hexdigest()
    return record | {
        "http_head": header,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _digest_to_hex(labelled_digest: str) -> str | None:
    """Convert a base32 or base16 SHA-1 digest to hex. Return None for any other algorithm."""
    algorithm, _, digest = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(digest, casefold=True).hex()
        if len(digest) == 32
        else digest.lower()
    )
