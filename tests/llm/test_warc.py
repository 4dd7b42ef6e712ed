import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

from tests.llm.corpus import random_text, with_conflicting_columns
from wickline.llm.warc import read_archives, resolve_revisits, write_archives

PAGE_SCHEMA = "page_id long, url string, html string"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def round_trip(spark, output, rows, **options):
    write_archives(
        with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA)),
        output,
        **options,
    )
    records = resolve_revisits(read_archives(spark, output)).collect()
    assert [record.error for record in records] == [None] * len(rows)
    return records


def make_warc_record(block: bytes, *headers: str, length: int | None = None) -> bytes:
    lines = [
        "WARC/1.0",
        *headers,
        f"Content-Length: {len(block) if length is None else length}",
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def test_round_trip_preserves_arbitrary_payloads(spark, output):
    pages = [
        "é\0",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        random_text(1, 99_000),
        "x" * 2**24,
    ]
    rows = [
        (page_id, f"http://a.example/{page_id} é\r\nX: y", html)
        for page_id, html in enumerate(pages)
    ]
    records = sorted(round_trip(spark, output, rows), key=lambda row: row.page_id)
    assert [row.payload.decode() for row in records] == pages
    assert [row.payload_digest for row in records] == [
        digest(html.encode()) for html in pages
    ]
    assert records[0].url == "http://a.example/0%20é%0D%0AX:%20y"
    for row in records:
        archive = Path(output, Path(row.archive).name).read_bytes()
        assert gzip.decompress(archive[row.offset :]).startswith(
            b"WARC/1.1\r\nWARC-Type: response"
        )


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, output):
    rows = [
        (1, "u", "abc"),
        (7, None, "abc"),
        (None, "u", "abc"),
        (2, "u", None),
        (3, "u", ""),
    ]
    rows += [(4, "a", "tie"), (4, "b", "tie"), (5, "u", "twice"), (5, "u", "twice")]
    actual = Counter(
        (
            row.page_id,
            row.record_type,
            row.original_page_id,
            row.payload_bytes,
            row.payload_digest,
        )
        for row in round_trip(spark, output, rows)
    )
    assert actual == {
        (7, "response", None, 3, digest(b"abc")): 1,
        (1, "revisit", 7, 3, digest(b"abc")): 1,
        (None, "revisit", 7, 3, digest(b"abc")): 1,
        (3, "response", None, 0, digest(b"")): 1,
        (2, "revisit", 3, 0, digest(b"")): 1,
        (4, "response", None, 3, digest(b"tie")): 1,
        (4, "revisit", 4, 3, digest(b"tie")): 1,
        (5, "response", None, 5, digest(b"twice")): 2,
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, output):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    records = round_trip(spark, output, rows, min_revisit_bytes=4)
    assert [row.page_id for row in records if row.record_type == "revisit"] == [3]


def test_empty_input_produces_empty_archive(spark, output):
    assert round_trip(spark, output, []) == []


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    # Synthetic records: all except the two copies of valid_record are deliberately corrupted.
    digest_header = (
        f"warc-block-digest:\r\n sha256:{hashlib.sha256(b'abc').hexdigest()}"
    )
    valid_record = make_warc_record(b"abc", "WARC-Type: resource", digest_header)
    members = [
        (valid_record, None),
        (make_warc_record(b"abd", digest_header), "bad_block_digest"),
        (
            make_warc_record(b"abd", f"WARC-Payload-Digest: sha1:{digest(b'abc')}"),
            "bad_payload_digest",
        ),
        (make_warc_record(b"abc", length=2), "bad_length"),
        (make_warc_record(b"abc", length=99), "bad_length"),
        (gzip.compress(b"no record"), "bad_header"),
        (valid_record[:-8] + bytes(8), "bad_gzip"),
        (
            make_warc_record(b"", "WARC-Type: revisit", "WARC-Refers-To: <urn:x>"),
            "missing_response",
        ),
        (valid_record, None),
        (valid_record[:20], "bad_gzip"),
    ]
    (tmp_path / "damaged.warc.gz").write_bytes(
        b"".join(member for member, _ in members)
    )
    records = (
        resolve_revisits(read_archives(spark, str(tmp_path)))
        .orderBy("offset")
        .collect()
    )
    assert [row.error for row in records] == [error for _, error in members]
    assert records[-2].payload == b"abc"
