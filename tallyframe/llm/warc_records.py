"""Encode and decode WARC records of captured pages, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_HEADER_SEPARATOR = b"\r\n\r\n"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_SHA1_DIGEST = re.compile("sha1:([A-Z2-7]{32})")
_CAPTURE_TYPES = ("response", "resource", "revisit")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7F]")
_GZIP_WBITS = zlib.MAX_WBITS + 16
_READ_BYTES = 2**14


class Capture(NamedTuple):
    """Identifies the page capture stored in a record."""

    page_id: int | None
    captured_at: datetime
    url: str

    @property
    def date(self) -> str:
        return f"{self.captured_at.isoformat()}Z"

    @property
    def uri(self) -> str:
        return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), self.url)

    def record_id(self, digest: str) -> str:
        """Return a deterministic record id, so a revisit can reference another task's record."""
        name = f"{self.page_id} {self.date} {digest} {self.url}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of ``payload`` in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode(capture: Capture, payload: bytes, original: Capture | None) -> bytes:
    """Encode a gzipped response record, or a revisit without the payload if ``original`` is given."""
    digest = payload_digest(payload)
    block = (
        _HTTP_HEADER % len(payload) + _HEADER_SEPARATOR + (b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.uri,
            "WARC-Refers-To-Date": original.date,
            "Refers-To-Page-ID": original.page_id,
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + _HEADER_SEPARATOR + block + _HEADER_SEPARATOR, wbits=_GZIP_WBITS
    )


def _split_header(data: bytes) -> tuple[dict[str, str], bytes]:
    """Split WARC or HTTP data into its header fields, keyed by lowercase name, and its body."""
    header, *body = _HEADER_END.split(data, maxsplit=1)
    pairs = (
        line.decode(errors="replace").partition(":") for line in header.splitlines()[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, b"".join(
        body
    )


def decode(record: bytes) -> dict | None:
    """Parse an uncompressed WARC 1.0 or 1.1 record, or return None if it isn't a capture.

    Raises ValueError if ``record`` isn't exactly one record, or its payload digest doesn't match.
    """
    fields, body = _split_header(record)
    block_size = int(fields.get("content-length", -1))
    if (
        not record.startswith(b"WARC/")
        or not 0 <= block_size <= len(body)
        or body[block_size:].strip()
    ):
        raise ValueError("each gzip member must hold exactly one whole WARC record")
    if fields["warc-type"] not in _CAPTURE_TYPES:
        return None
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_header(body[:block_size]) if is_http else ({}, body[:block_size])
    )
    digest_match = _SHA1_DIGEST.fullmatch(fields.get("warc-payload-digest", ""))
    if fields["warc-type"] == "revisit":
        payload = None
        digest = digest_match and digest_match[1]
        content_length = http_headers.get("content-length", "")
        length = int(content_length) if content_length.isdecimal() else None
    else:
        digest = payload_digest(payload)
        length = len(payload)
        # Crawlers differ on whether the digest is computed before or after transfer decoding.
        if (
            digest_match
            and digest_match[1] != digest
            and "transfer-encoding" not in http_headers
        ):
            raise ValueError(
                f"the payload of record {fields['warc-record-id']} is damaged"
            )
    page_id, refers_to = (fields.get(name) for name in ("page-id", "refers-to-page-id"))
    uri = fields["warc-target-uri"]
    return {
        "page_id": page_id and int(page_id),
        "url": uri.strip("<>") if record.startswith(b"WARC/1.0") else uri,
        "captured_at": datetime.fromisoformat(fields["warc-date"].removesuffix("Z")),
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload,
    }


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed contents of each gzip member.

    Raises EOFError if a member is truncated.
    """
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            data = buffer or stream.read(_READ_BYTES)
            if not data:
                raise EOFError(f"the archive ends inside the record at offset {offset}")
            chunks.append(decompressor.decompress(data))
            buffer = decompressor.unused_data
            length += len(data) - len(buffer)
        yield offset, length, b"".join(chunks)
        offset += length
