"""Read and write web archives in WARC 1.1 (ISO 28500) format, with one gzip member per record.

I/O goes through Spark's file source and output committer, so archives can be stored on any file
system that Spark supports, and an executor failure does not leave a partially written archive.
"""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wickline.llm.arrays import chunk_texts
from wickline.llm.rows import use_small_batches
from wickline.plans.joins import salted_join
from wickline.session import materialize
from wickline.sources.files import ensure_min_partitions
from wickline.sources.folders import Folder

RESPONSE, REVISIT = "response", "revisit"
SUFFIX = ".warc.gz"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)

# The standard WARC revisit profile for a payload that has already been archived.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC_PATTERN = re.compile(b"\x1f\x8b\x08")
_DECOMPRESS_CHUNK_BYTES = 1 << 13
_MAX_BATCH_BYTES = 1 << 22


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 128 << 20,
    date: datetime | None = None,
) -> None:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html`` to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID is written as a response, and the others as revisits that refer to it. Each file holds up to
    roughly ``archive_bytes`` of payloads, but a page is never split.

    Null HTML becomes an empty payload, and the header for a null ID or URL is omitted. Null IDs
    sort lowest. Ties are broken by the greatest URL, and duplicate rows produce duplicate records.
    Spaces and control characters in a URL are percent-encoded. Other columns are ignored, and
    empty input produces archives with no records.
    """
    use_small_batches(pages.sparkSession)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page_id = col("page_id").cast("long")
    captures = ensure_min_partitions(pages).select(
        struct(page_id.alias("id"), make_valid_utf8("url").alias("url")).alias("page"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
        F.length(payload).alias("size"),
    )
    originals = materialize(
        captures.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), count("*").alias("captures"))
        .where(col("captures") > 1)
    )
    is_revisit = coalesce(col("page") != col("original"), lit(False))
    records = salted_join(
        captures, originals, ["digest"], spread_by="page", how="left"
    ).select(
        "page",
        "digest",
        "size",
        when(is_revisit, col("original")).alias("original"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["payload"], _MAX_BATCH_BYTES):
                members = [
                    _compress_record(_serialize_record(timestamp, **row))
                    for row in batch[chunk].to_pylist()
                ]
                # The text writer appends a NUL separator to every row. A gzip member under 16 MiB
                # uncompressed also ends in NUL, so drop that byte and let the writer restore it.
                if members[-1][-1]:
                    members.append(_compress_record(b""))
                yield pa.record_batch({"members": [b"".join(members)[:-1]]})

    (
        records.mapInArrow(serialize_batches, "members binary")
        .select(col("members").cast("string"))
        .write.option("maxRecordsPerFile", max(1, archive_bytes // _MAX_BATCH_BYTES))
        .text(path, compression="none", lineSep="\0")
    )
    folder = Folder(pages.sparkSession, path)
    for name in folder.names("part-"):
        (folder / name).rename(folder / (name.removesuffix(".txt") + SUFFIX))


def read_archives(
    spark: SparkSession, path: str, keep_payload: bool = True
) -> DataFrame:
    """Read every ``*.warc.gz`` under ``path`` into a DataFrame with ``RECORD_SCHEMA``.

    Each record is framed by its ``Content-Length``, and its block and payload digests are verified.
    ``payload_digest`` is the payload's unprefixed base32 SHA-1, or a revisit's declared digest.

    A corrupt record becomes a row with ``error`` set, and reading resumes at the next gzip member.
    Empty files and directories produce no rows. Each file is read by a single task, so it must fit
    in that task's memory and be under 2 GB.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                records = _iter_records(
                    archive_path, memoryview(content.as_buffer()), keep_payload
                )
                yield from _to_record_batches(records)

    use_small_batches(spark)
    options = {"pathGlobFilter": f"*{SUFFIX}", "recursiveFileLookup": True}
    files = spark.read.format("binaryFile").options(**options).load(path)
    return files.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's ``payload_bytes`` and ``original_page_id`` from its response.

    A revisit gets an ``error`` if no valid response matches both its referenced ID and its digest.
    """
    records = materialize(records)
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    join_keys = ["refers_to", "payload_digest"]
    revisits = records.where(is_revisit)
    responses = (
        records.where((col("record_type") == RESPONSE) & col("error").isNull())
        .withColumn("refers_to", col("record_id"))
        .join(revisits.select(join_keys).distinct(), join_keys, "left_semi")
        .groupBy(join_keys)
        .agg(
            F.max("page_id").alias("original_page_id"),
            F.max("payload_bytes").alias("found"),
        )
    )
    lookup_error = when(col("found").isNull(), "missing_response")
    resolved = (
        salted_join(revisits, responses, join_keys, spread_by="offset", how="left")
        .withColumns(
            {"payload_bytes": col("found"), "error": coalesce("error", lookup_error)}
        )
        .drop("found")
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _compress_record(record: bytes) -> bytes:
    return gzip.compress(record, compresslevel=4, mtime=0)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _serialize_record(
    date: str,
    page: dict,
    digest: bytes,
    size: int,
    original: dict | None,
    payload: bytes,
) -> bytes:
    def make_record_id(capture: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((capture['id'], capture['url'], digest))).urn}>"

    def encode_uri(capture: dict) -> str | None:
        return capture["url"] and re.sub(
            r"[\0- \x7f]", lambda match: quote(match[0]), capture["url"]
        )

    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    block = http_headers.encode() + _BLANK_LINE + payload
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Page-ID": page["id"],
        "WARC-Profile": original and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original and make_record_id(original),
        "WARC-Refers-To-Target-URI": original and encode_uri(original),
        "WARC-Refers-To-Date": original and date,
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "WARC-Payload-Digest": f"sha1:{_base32(digest)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def _iter_gzip_members(archive: memoryview) -> Iterator[tuple[int, bytes | None]]:
    """Yield each gzip member's offset and decompressed contents (None if it is corrupt)."""
    start = 0
    while start < len(archive):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        position = start
        parts = []
        while not decompressor.eof and position < len(archive):
            chunk = archive[position : position + _DECOMPRESS_CHUNK_BYTES]
            position += len(chunk)
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error:
                break
        if decompressor.eof:
            yield start, b"".join(parts)
            start = position - len(decompressor.unused_data)
        else:
            yield start, None
            next_header = _GZIP_MAGIC_PATTERN.search(archive, start + 1)
            start = next_header.start() if next_header else len(archive)


def _iter_records(
    archive_path: str, archive: memoryview, keep_payload: bool
) -> Iterator[dict]:
    for offset, member in _iter_gzip_members(archive):
        if member != b"":
            record = {"error": "bad_gzip"} if member is None else _parse_record(member)
            payload = record.get("payload") if keep_payload else None
            yield {
                **record,
                "archive": archive_path,
                "offset": offset,
                "payload": payload,
            }


def _parse_record(member: bytes) -> dict:
    header, separator, body = member.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if not separator or not version.startswith("WARC/"):
        return {"error": "bad_header"}
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    record = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "page_id": _parse_int64(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
    }
    length = _parse_int64(fields.get("content-length"))
    if length is None or length < 0 or body[length:] != _BLANK_LINE:
        return {**record, "error": "bad_length"}
    block = body[:length]
    declared_digest = fields.get("warc-payload-digest")
    if not _matches_digest(block, fields.get("warc-block-digest")):
        return {**record, "error": "bad_block_digest"}
    if record["record_type"] == REVISIT:
        return {
            **record,
            "payload_digest": declared_digest
            and declared_digest.rpartition(":")[2].upper(),
        }
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    digest = _base32(hashlib.sha1(payload).digest())
    if declared_digest != f"sha1:{digest}" and not _matches_digest(
        payload, declared_digest
    ):
        return {**record, "error": "bad_payload_digest"}
    return {
        **record,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_int64(text: str | None) -> int | None:
    is_number = text and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None


def _matches_digest(data: bytes, declared_digest: str | None) -> bool:
    """Check ``data`` against a base32 or hex digest such as ``sha1:...``. None always matches."""
    if declared_digest is None:
        return True
    algorithm, _, value = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") in (_base32(digest).lower().rstrip("="), digest.hex())


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += max(record.get("payload_bytes", 0), _DECOMPRESS_CHUNK_BYTES)
        if buffered_bytes >= _MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
