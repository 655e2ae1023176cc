"""Serialize and parse individual WARC records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WARCINFO_BLOCK = b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n"
PAYLOAD_TYPE = "text/html; charset=utf-8"
PLACEHOLDER_URL = "about:blank"
GZIP_LEVEL = 3

# Some web servers end their header lines without a carriage return.
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")

SCAN_BYTES = 2**14
MAX_RECORD_BYTES = 256 * 2**20


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the `warcinfo` record that starts each file."""
    return _serialize_record(
        "warcinfo",
        date,
        {"WARC-Filename": name, "Content-Type": "application/warc-fields"},
        WARCINFO_BLOCK,
    )


def build_page_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response or as a revisit of its `original`, depending on its `record_type`."""
    headers = {
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": PAYLOAD_TYPE, "Content-Length": len(page["payload"])},
    )
    if page["record_type"] == "response":
        return _serialize_record(
            "response", date, headers, http_headers + page["payload"]
        )
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To-Target-URI": _encode_uri(page["original"]["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": page["original"]["page_id"],
    }
    return _serialize_record("revisit", date, headers | revisit_headers, http_headers)


def parse_page(record: bytes) -> dict | None:
    """Parse the page from an uncompressed response or revisit record. Return None for other record types.

    The payload is hashed with the algorithm declared in the record (SHA-256 by default), so that revisits can be
    matched to it by digest.
    """
    headers, body = _split_headers(record)
    record_type = headers["warc-type"]
    length = int(headers["content-length"])
    if len(body) < length or body[length:].strip():
        raise ValueError("a gzip member does not hold exactly one record")
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = (
        _split_headers(body[:length])
        if body.startswith(b"HTTP/")
        else ({}, body[:length])
    )
    algorithm, _, declared_digest = headers.get(
        "warc-payload-digest", "sha256:"
    ).partition(":")
    payload_hash = hashlib.new(algorithm.lower().replace("-", ""), payload)
    url = headers.get("warc-target-uri", PLACEHOLDER_URL).strip("<>")
    page = {
        "page_id": _parse_int(headers.get("warc-page-id")),
        "url": url,
        "record_type": record_type,
    }
    if record_type == "response":
        return page | {
            "payload_bytes": len(payload),
            "payload_digest": payload_hash.hexdigest(),
            "payload": payload,
        }
    return page | {
        "payload_bytes": _parse_int(http_headers.get("content-length")),
        "payload_digest": _digest_to_hex(declared_digest, payload_hash.digest_size)
        or None,
        "refers_to": _parse_int(headers.get("warc-refers-to-page-id")),
    }


def members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each gzip member, holding only one in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(SCAN_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        content = bytearray()
        length = 0
        while not decompressor.eof:
            if not (chunk := buffer or file.read(SCAN_BYTES)):
                raise ValueError("the last record is cut off")
            content += decompressor.decompress(chunk)
            buffer = decompressor.unused_data
            length += len(chunk) - len(buffer)
            if len(content) > MAX_RECORD_BYTES:
                raise ValueError(f"a gzip member holds over {MAX_RECORD_BYTES} bytes")
        yield offset, length, bytes(content)
        offset += length


def _encode_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and other bytes outside printable ASCII so the URL is safe in a header."""
    return quote(url or PLACEHOLDER_URL, safe=string.punctuation)


def _serialize_record(
    record_type: str, date: str, headers: dict, block: bytes
) -> bytes:
    required_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
    }
    header_bytes = _serialize_headers(
        "WARC/1.1", required_headers | headers | {"Content-Length": len(block)}
    )
    return gzip.compress(header_bytes + block + b"\r\n\r\n", GZIP_LEVEL, mtime=0)


def _serialize_headers(first_line: str, headers: dict) -> bytes:
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return "\r\n".join([first_line, *fields, "", ""]).encode()


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    separator = HEADER_END_PATTERN.search(message)
    fields = (
        line.partition(":")
        for line in message[: separator.start()]
        .decode(errors="replace")
        .split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, message[
        separator.end() :
    ]


def _parse_int(value: str | None) -> int | None:
    return int(value) if re.fullmatch("-?[0-9]+", value or "") else None


def _digest_to_hex(digest: str, n_bytes: int) -> str:
    """Normalize a digest to lowercase hex. Records may encode it as hex or Base32."""
    digest = digest.rstrip("=")
    if len(digest) == 2 * n_bytes:
        return digest.lower()
    return base64.b32decode(digest + "=" * (-len(digest) % 8), casefold=True).hex()
