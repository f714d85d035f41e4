"""Serialization and streaming parsing of WARC 1.1 records."""

import base64
import gzip
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION = b"WARC/1.1"
LINE_END = b"\r\n"
BLANK_LINE = 2 * LINE_END
GZIP_LEVEL = 3


def format_digest(sha1: bytes) -> str:
    """Format a raw SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` as a WARC header value."""
    return format_digest(hashlib.sha1(content).digest())


def build_header_block(start_line: bytes, fields: Mapping[str, object]) -> bytes:
    """Serialize the start line and the non-null header fields, followed by a blank line."""
    header_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    escaped_lines = (
        line.replace("\r", "%0D").replace("\n", "%0A").encode() for line in header_lines
    )
    return LINE_END.join([start_line, *escaped_lines]) + BLANK_LINE


def parse_fields(lines: list[bytes]) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, unfolding indented continuation lines."""
    fields, name = {}, ""
    for line in (raw.decode(errors="replace") for raw in lines):
        if line.startswith((" ", "\t")) and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def build_gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, adding block digest and length headers."""
    headers = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    return gzip.compress(
        build_header_block(VERSION, headers) + block + BLANK_LINE, GZIP_LEVEL, mtime=0
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record. Raise ``ValueError`` if one is truncated or corrupt."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        fields = parse_fields(
            list(iter(lambda: stream.readline().rstrip(LINE_END), b""))
        )
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        expected_digest = fields.get("warc-block-digest", "")
        if (
            len(block) != length
            or expected_digest.startswith("sha1:")
            and expected_digest != compute_digest(block)
        ):
            raise ValueError(f"record {fields.get('warc-record-id')} is damaged")
        yield fields, block
