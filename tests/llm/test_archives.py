"""Round-trip and byte-level tests for WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import io

import pyarrow.parquet as pq
import pytest

from tests.llm.support import VERY_LONG_TEXT, with_conflicting_columns
from tests.support import SMALL_DATA_DIR, collect_sorted_tuples
from volspark.llm import jobs, warc
from volspark.llm.archives import (
    read_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from volspark.runtime import create_small_dataframe

COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
WARC_LIKE_PAYLOAD = b"HTTP/1.1\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\xff\x00"


def make_captures_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "page_id bigint, url string, payload binary"
        )
    )


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(rows, min_bytes: int = 0) -> list[tuple]:
    first_ids, records = {}, []
    for page_id, _, content in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0])
    ):
        payload = content or b""
        first_id = (
            first_ids.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        records.append((page_id, len(payload), base32_sha1(payload), *type_and_ref))
    return sorted(records, key=lambda row: (row[0] is not None, row[0]))


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_edge_case_pages_are_deduplicated_and_round_trip(
    spark, small_pieces, tmp_path, min_bytes
):
    rows = [
        *((900 - n, f"http://hot.example/{n}", b"<p>popular</p>") for n in range(200)),
        *[(1, None, None), (2, "http://a.example/\r\nWARC-Type: revisit", b"")] * 2,
        *((n, "http://é.example", WARC_LIKE_PAYLOAD) for n in (3, 4, None)),
        *((n, "http://long.example", VERY_LONG_TEXT.encode()) for n in (5, 6)),
    ]
    archive_dir = f"{tmp_path}/my archives"
    assert (
        write_archives(
            make_captures_df(spark, rows), archive_dir, min_bytes, archive_bytes=5000
        )
        == 207
    )
    resolved_df = resolve_revisits(read_records(spark, archive_dir))
    assert collect_sorted_tuples(resolved_df, *COLUMNS) == expected_records(
        rows, min_bytes
    )
    restored = dict(
        collect_sorted_tuples(read_captures(spark, archive_dir), "page_id", "payload")
    )
    assert restored == {page_id: payload or b"" for page_id, _, payload in rows}

    contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    ]
    assert len(contents) > 10 and b"".join(contents).count(b"<p>popular</p>") == 1
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in contents
    )
    headers = [
        fields for fields, _ in warc.parse_records(io.BytesIO(b"".join(contents)))
    ]
    headers_by_id = {fields["warc-record-id"]: fields for fields in headers}
    assert len(headers_by_id) == len(headers)
    for revisit in (fields for fields in headers if fields["warc-type"] == "revisit"):
        original = headers_by_id[revisit["warc-refers-to"]]
        assert original["warc-type"] == "response"
        assert original["warc-payload-digest"] == revisit["warc-payload-digest"]
        assert original["warc-target-uri"] == revisit["warc-refers-to-target-uri"]


def test_external_archives_are_compacted_with_new_headers(spark, tmp_path):
    def make_record(index: int, record_type: str, payload: bytes) -> bytes:
        body = payload * (record_type != "revisit")
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n\r\n" + body
        header = (
            f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:made-up:{index}>\r\n"
            f"WARC-Date: 2020-01-0{index}T00:00:00Z\r\nWARC-Target-URI: http://{index}.test\r\n"
            f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}\r\nContent-Length: {len(block)}\r\n"
        )
        return header.encode() + b"\r\n" + block + b"\r\n\r\n"

    record_types = ["response", "response", "revisit", "request"]
    duplicates = b"".join(
        make_record(index, record_type, b"same")
        for index, record_type in enumerate(record_types, start=1)
    )
    (tmp_path / "old").mkdir()
    (tmp_path / "old/crawl.warc").write_bytes(
        duplicates + make_record(5, "revisit", b"elsewhere")
    )
    source_df = resolve_revisits(read_records(spark, f"{tmp_path}/old"))
    assert [
        size for _, size in collect_sorted_tuples(source_df, "url", "payload_bytes")
    ] == [4, 4, 4, None]
    write_archives(read_captures(spark, f"{tmp_path}/old"), f"{tmp_path}/new")
    compacted_df = read_records(spark, f"{tmp_path}/new").where(
        "record_id LIKE '<urn:uuid:%'"
    )
    assert collect_sorted_tuples(
        compacted_df, "captured_at", "record_type", "content_type"
    ) == [
        (f"2020-01-0{index}T00:00:00Z", record_type, "text/plain")
        for index, record_type in enumerate(["response", "revisit", "revisit"], start=1)
    ]


def test_corrupt_record_raises():
    record = gzip.decompress(
        warc.build_gzip_record({"WARC-Type": "resource"}, b"content")
    )
    # Corrupt the record by truncating it, altering its content, or prepending non-WARC bytes.
    for corrupted in (
        record[:-8],
        record.replace(b"content", b"CONTENT"),
        b"<html>" + record,
    ):
        with pytest.raises(ValueError):
            list(warc.parse_records(io.BytesIO(corrupted)))


def test_empty_input_writes_no_records_and_orphan_files_are_ignored(spark, tmp_path):
    assert write_archives(make_captures_df(spark, []), str(tmp_path)) == 0
    (tmp_path / "left.warc.gz").write_bytes(
        warc.build_gzip_record({"WARC-Type": "response"}, b"")
    )
    assert resolve_revisits(read_records(spark, str(tmp_path))).isEmpty()


def test_job_lists_sample_pages(spark):
    pages = pq.read_table(f"{SMALL_DATA_DIR}/pages.parquet").to_pylist()
    rows = [(page["page_id"], page["url"], page["html"].encode()) for page in pages]
    assert collect_sorted_tuples(
        jobs.archived_pages(spark, SMALL_DATA_DIR)
    ) == expected_records(rows)
