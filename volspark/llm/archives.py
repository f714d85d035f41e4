"""Deduplicated WARC archives: each payload is stored once, and duplicates become revisit records.

A capture has a ``page_id``, a ``url``, a binary ``payload``, a ``content_type`` and a
``captured_at`` UTC timestamp string such as ``2025-01-31T12:00:00Z``. To compact existing archives,
load them with ``read_captures`` and pass the result to ``write_archives``.
"""

import gzip
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from volspark.llm.frames import Batches, filter_by_keys, drop_and_deduplicate_keys
from volspark.llm.task_files import (
    create_output_dir,
    open_file,
    part_file_name,
    publishing,
)
from volspark.llm.warc import (
    BLANK_LINE,
    LINE_END,
    build_gzip_record,
    compute_digest,
    format_digest,
    build_header_block,
    parse_fields,
    parse_records,
)
from volspark.operators.joins import lookup_join
from volspark.operators.rows import (
    count_row_occurrences,
    keep_first,
    aggregate_by,
    union_all,
)
from volspark.runtime import checkpoint
from volspark.sources.storage import exists

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, captured_at string,"
    " content_type string, payload_digest string, payload_bytes bigint, payload binary"
)
# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID_FIELD = "X-Page-ID"
PLACEHOLDER_URL = "about:invalid"
ARCHIVE_BYTES = 1 << 30
OUTPUT_BATCH_BYTES = 1 << 22
_CAPTURE_COLUMNS = ("page_id", "url", "captured_at", "content_type")
_DEDUP_ORDER = ("page_id IS NULL", "page_id", "captured_at", "record_id")


def write_archives(
    captures_df: DataFrame,
    folder: str,
    min_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> int:
    """Write captures as ``.warc.gz`` files in a new ``folder`` and return the record count.

    Among captures with identical payloads of at least ``min_bytes``, the one with the smallest
    ``page_id`` is written as the response and the rest as revisits. Only headers are shuffled by
    digest, and hot digests are salted. IDs, digests and lengths are regenerated for every record.
    The file ``manifest`` is written last and marks the output as complete.

    Null payloads are treated as empty. A null ``page_id`` sorts last, and ties are broken by the
    earliest capture time. Missing timestamps default to the time of this call. Rows that match on
    all five columns are deduplicated. Large payloads are never split across records. Other columns
    are ignored, and empty input produces a directory with no archives.
    """
    spark = captures_df.sparkSession
    uri = create_output_dir(spark, folder)
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records_df = _with_digests_and_record_ids(captures_df, now)
    headers_df = checkpoint(count_row_occurrences(records_df.drop("payload")))

    eligible_df = headers_df.where(f"payload_bytes >= {min_bytes}")
    original_expr = f"min_by(struct(record_id, url, captured_at), struct({', '.join(_DEDUP_ORDER)}))"
    originals_df = aggregate_by(
        eligible_df, ["sha1"], f"{original_expr} AS original", "count(*) AS count"
    )
    duplicated_df = checkpoint(originals_df.where("count > 1"))
    # URL length is unbounded, so never broadcast the originals.
    joined_df = lookup_join(
        eligible_df,
        duplicated_df,
        ["sha1"],
        "record_id",
        duplicated_df,
        broadcast_cells=0,
    )
    revisits_df = checkpoint(
        joined_df.where("record_id != original.record_id").drop("count", "n_copies")
    )

    duplicate_ids_df = headers_df.where("n_copies > 1").select("record_id")
    responses_df = drop_and_deduplicate_keys(
        records_df, revisits_df.select("record_id"), duplicate_ids_df, ["record_id"]
    )
    manifest_df = union_all([responses_df, revisits_df]).mapInArrow(
        partial(_write_files, uri, now, archive_bytes), "file string, n_records bigint"
    )
    manifest_df = checkpoint(manifest_df)
    manifest_df.coalesce(1).write.json(f"{folder}/manifest")
    return manifest_df.agg(F.sum("n_records")).first()[0] or 0


def read_records(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Read response and revisit records from the ``.warc`` and ``.warc.gz`` files under ``folder``.

    Files are streamed regardless of size. A response's digest and size are computed from its
    payload; a revisit has only the digest in its header. Digests are base32 with no prefix. If a
    manifest exists, files not listed in it are skipped as orphaned output from failed tasks.
    """
    files_df = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    files_df = files_df.selectExpr("_metadata.file_path", "_metadata.file_name AS file")
    if exists(spark, f"{folder}/manifest"):
        manifest_df = spark.read.json(f"{folder}/manifest", "file string")
        files_df = filter_by_keys(files_df, manifest_df, "semi")
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    records_df = files_df.select("file_path").mapInArrow(
        partial(_read_files, schema, payloads), RECORD_SCHEMA
    )
    return records_df if payloads else records_df.drop("payload")


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Join each revisit to the first response with the same payload digest.

    The revisit inherits the response's ``page_id`` as ``refers_to``, its ``payload_bytes`` and, if
    loaded, its ``payload``. These columns are null if ``records_df`` has no matching response.
    """
    records_df = checkpoint(records_df)
    responses_df = records_df.where("record_type = 'response'")
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records_df.columns
    ]
    revisits_df = records_df.where("record_type = 'revisit'").drop(*payload_columns)
    referenced_df = filter_by_keys(
        responses_df, revisits_df.select("payload_digest").distinct(), "semi"
    )
    originals_df = keep_first(
        referenced_df, ["payload_digest"], _DEDUP_ORDER
    ).selectExpr("payload_digest", "page_id AS refers_to", *payload_columns)
    resolved_df = lookup_join(
        revisits_df, originals_df, ["payload_digest"], "record_id", broadcast_cells=0
    )
    return union_all([responses_df, resolved_df])


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read all captures under ``folder`` whose payload is stored or resolvable from a revisit."""
    resolved_df = resolve_revisits(read_records(spark, folder, payloads=True))
    return resolved_df.where("payload IS NOT NULL").select(*_CAPTURE_COLUMNS, "payload")


def _with_digests_and_record_ids(captures_df: DataFrame, now: str) -> DataFrame:
    """Add payload digests and deterministic record IDs that are stable across task retries."""
    missing_columns = {
        name: F.lit(None)
        for name in _CAPTURE_COLUMNS
        if name not in captures_df.columns
    }
    normalised_df = captures_df.withColumns(missing_columns).selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        f"coalesce(string(captured_at), '{now}') AS captured_at",
        "string(content_type) AS content_type",
        "coalesce(binary(payload), X'') AS payload",
    )
    hashed_df = normalised_df.selectExpr(
        "*", "unhex(sha1(payload)) AS sha1", "bigint(length(payload)) AS payload_bytes"
    )
    record_key = f"to_json(struct({', '.join(_CAPTURE_COLUMNS)}, sha1))"
    return hashed_df.selectExpr(
        "*", f"unhex(left(sha1({record_key}), 32)) AS record_id"
    )


def _format_urn(record_id: bytes) -> str:
    return f"<{uuid.UUID(bytes=record_id, version=5).urn}>"


def _build_capture_record(row: dict) -> bytes:
    original = row["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_urn(row["record_id"]),
        "WARC-Date": row["captured_at"],
        "WARC-Target-URI": row["url"] or PLACEHOLDER_URL,
        PAGE_ID_FIELD: row["page_id"],
        "WARC-Payload-Digest": format_digest(row["sha1"]),
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _format_urn(original["record_id"]),
            "WARC-Refers-To-Target-URI": original["url"] or PLACEHOLDER_URL,
            "WARC-Refers-To-Date": original["captured_at"],
        }
    http_headers = {
        "Content-Type": row["content_type"],
        "Content-Length": row["payload_bytes"],
    }
    block = build_header_block(b"HTTP/1.1 200 OK", http_headers) + (
        row["payload"] or b""
    )
    return build_gzip_record(fields, block)


def _build_warcinfo_record(folder: str, file_name: str, now: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _format_urn(
            uuid.uuid5(uuid.NAMESPACE_URL, f"{folder}/{file_name}").bytes
        ),
        "WARC-Date": now,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return build_gzip_record(
        fields, b"software: volspark\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_files(
    folder: str, now: str, archive_bytes: int, batches: Batches
) -> Batches:
    chunks = (
        batch[start : start + 256]
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    records = (
        _build_capture_record(row) for chunk in chunks for row in chunk.to_pylist()
    )
    for file_index, first_record in enumerate(records):
        file_name = part_file_name(file_index, ".warc.gz")
        n_records = 0
        with publishing(folder, file_name) as stream:
            bytes_written = stream.write(_build_warcinfo_record(folder, file_name, now))
            for record in chain([first_record], records):
                bytes_written += stream.write(record)
                n_records += 1
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch({"file": [file_name], "n_records": [n_records]})


def _read_files(schema: pa.Schema, payloads: bool, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
        for row in _iter_file_records(uri):
            rows.append(row if payloads else row | {"payload": None})
            buffered_bytes += 1024 + (row["payload_bytes"] or 0)
            if buffered_bytes >= OUTPUT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_file_records(uri: str) -> Iterator[dict]:
    with io.BufferedReader(open_file(uri), OUTPUT_BATCH_BYTES) as stream:
        for fields, block in parse_records(
            gzip.open(stream) if uri.endswith(".gz") else stream
        ):
            record_type = fields.get("warc-type")
            if record_type not in ("response", "revisit"):
                continue
            http_headers, payload = b"", block
            if block.startswith(b"HTTP/"):
                http_headers, _, payload = block.partition(BLANK_LINE)
            is_response = record_type == "response"
            digest = (
                compute_digest(payload)
                if is_response
                else fields.get("warc-payload-digest", "")
            )
            page_id, url = fields.get(PAGE_ID_FIELD.lower()), fields.get(
                "warc-target-uri"
            )
            yield {
                "record_id": fields.get("warc-record-id"),
                "record_type": record_type,
                "page_id": int(page_id) if page_id else None,
                "url": None if url == PLACEHOLDER_URL else url,
                "captured_at": fields.get("warc-date"),
                "content_type": parse_fields(http_headers.split(LINE_END)[1:]).get(
                    "content-type"
                ),
                "payload_digest": digest.upper().removeprefix("SHA1:") or None,
                "payload_bytes": len(payload) if is_response else None,
                "payload": payload if is_response else None,
            }
