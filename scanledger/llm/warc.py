"""Read and write web pages as WARC 1.1 archives, with one gzip member per record and deduplicated payloads."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    date_format,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    unhex,
)

from scanledger.llm.frames import store
from scanledger.llm.shards import (
    ShardFolder,
    read_partitioned_manifest,
    create_shard_folder,
    write_manifest,
)
from scanledger.llm.tasks import arrow_schema, chunk_slices, batch_by_size
from scanledger.operators.joins import skew_aware_join

ARCHIVE_BYTES = 256 << 20

_RECORD_SCHEMA = (
    "page_id long, url string, timestamp string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, file string, offset long, length long"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:invalid"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = b"\r\n\r\n"
_GZIP, _GZIP_LEVEL = 31, 3
_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 13
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder and return its manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    ``page_id`` becomes a response record, and the others become revisit records that refer to it.
    ``captured_at`` is a timestamp column and defaults to the current time.

    Null html is written as an empty payload, and a null timestamp as the current time. Null ids sort
    lowest, and rows tied for the largest id are all responses. Null ids and URLs round-trip as null.
    Empty input produces a folder with no archives.
    """
    shards = create_shard_folder(pages.sparkSession, folder)
    now = lit(datetime.now(timezone.utc))
    captured_at_utc = convert_timezone(
        None, lit("UTC"), now if captured_at is None else coalesce(captured_at, now)
    )
    captures = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        date_format(captured_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    )
    captures = captures.withColumns(
        {"sha1": unhex(sha1("payload")), "size": F.length("payload")}
    )
    by_payload = captures.filter(col("size") >= min_revisit_bytes).groupBy("sha1")
    original = F.max(struct("page_id", "url", "timestamp")).alias("original")
    originals = (
        by_payload.agg(original, count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    with_original = captures.join(store(originals), "sha1", "left")
    manifest = with_original.mapInArrow(
        partial(_write, shards, archive_bytes),
        "file string, n_records long, n_bytes long",
    )
    return write_manifest(manifest, folder)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Return one row per record, with its byte range in ``file`` and, optionally, the response ``payload``.

    ``payload_bytes`` and the base32 SHA-1 ``payload_digest`` describe the full payload, even for a
    revisit, whose ``refers_to`` is the response's ``page_id``. A corrupt archive raises an error.
    """
    schema_ddl = f"{_RECORD_SCHEMA}, payload binary" if payloads else _RECORD_SCHEMA
    read_partition = partial(
        _read, ShardFolder(spark, folder), arrow_schema(schema_ddl)
    )
    return read_partitioned_manifest(spark, folder).mapInArrow(
        read_partition, schema_ddl
    )


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived ``page_id``, ``url`` and ``html`` rows, resolving revisits to their response payloads."""
    responses = read_archives(spark, folder).filter("record_type = 'response'")
    revisits = read_archives(spark, folder, payloads=False).filter(
        "record_type = 'revisit'"
    )
    resolved_revisits = skew_aware_join(
        revisits,
        responses.select("payload_digest", "payload").distinct(),
        "payload_digest",
    )
    return responses.unionByName(resolved_revisits).select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url) if url else _NO_URL


def _record_id(capture: Mapping, digest: str) -> str:
    name = f"{capture['page_id']} {capture['timestamp']} {digest} {capture['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _serialize_record(capture: Mapping) -> bytes:
    digest = f"sha1:{base64.b32encode(capture['sha1']).decode()}"
    original = capture["original"]
    url = capture["url"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["timestamp"],
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": capture["page_id"],
        # Only written when the target URI differs from the URL or collides with the missing-URL sentinel.
        "Page-URL": (
            quote(url)
            if url is not None and (url != _target_uri(url) or url == _NO_URL)
            else None
        ),
    }
    block = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": capture["size"]},
    )
    if original is None or original["page_id"] == capture["page_id"]:
        block += capture["payload"]
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": original["timestamp"],
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + _BLANK_LINE


def _write(
    shards: ShardFolder, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        zlib.compress(_serialize_record(capture), _GZIP_LEVEL, _GZIP)
        for batch in batches
        for chunk in chunk_slices(batch["payload"])
        for capture in batch[chunk].to_pylist()
    )
    for first_member in members:
        (file_name, stream), n_records, n_bytes = shards.create(".warc.gz"), 0, 0
        with stream:
            for member in chain([first_member], members):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                if n_bytes >= limit:
                    break
        yield pa.record_batch(
            {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def iter_gzip_members(file: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    blocks = iter(partial(file.read, _READ_BYTES), b"")
    chunks = (
        block[start : start + _FEED_BYTES]
        for block in blocks
        for start in range(0, len(block), _FEED_BYTES)
    )
    decompressor = zlib.decompressobj(_GZIP)
    parts = []
    offset = 0
    bytes_read = 0
    for data in chunks:
        bytes_read += len(data)
        while data:
            parts.append(decompressor.decompress(data))
            data = decompressor.unused_data
            if decompressor.eof:
                yield offset, bytes_read - len(data) - offset, b"".join(parts)
                decompressor = zlib.decompressobj(_GZIP)
                parts = []
                offset = bytes_read - len(data)
    if parts:
        raise ValueError(f"The archive ends inside the record at byte {offset}")


def _parse_header(header: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" ") for name, _, value in pairs}


def parse_record(record: bytes) -> dict[str, object]:
    """Parse an uncompressed record into column values, validating payload length and digest for responses."""
    warc_header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_header(warc_header)
    http_header, _, payload = body[: int(fields["content-length"])].partition(
        _BLANK_LINE
    )
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    size = int(_parse_header(http_header)["content-length"])
    is_response = fields["warc-type"] == "response"
    target_uri = fields["warc-target-uri"]
    if is_response and (digest, size) != (
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        len(payload),
    ):
        raise ValueError(
            f"The payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": (
            unquote(fields["page-url"])
            if "page-url" in fields
            else None if target_uri == _NO_URL else target_uri
        ),
        "timestamp": fields["warc-date"],
        "record_type": fields["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": refers_to,
        "payload": payload if is_response else None,
    }


def _read_records(shards: ShardFolder, file_name: str) -> Iterator[dict[str, object]]:
    with shards.open(file_name) as file:
        for offset, length, record in iter_gzip_members(file):
            yield {
                **parse_record(record),
                "file": file_name,
                "offset": offset,
                "length": length,
            }


def _read(
    shards: ShardFolder, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for batch in batches
        for file_name in batch["file"].to_pylist()
        for record in _read_records(shards, file_name)
    )
    for chunk in batch_by_size(
        records, _BATCH_BYTES, lambda record: record["length"] + record["payload_bytes"]
    ):
        yield pa.RecordBatch.from_pylist(chunk, schema)
