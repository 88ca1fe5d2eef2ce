"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import string
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
# WARC profile for a revisit record whose payload is identical to that of the record it refers to.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_PAGE_ID = re.compile(r"<urn:barloom:[^:]+:page:(-?\d+)>")


class Capture(NamedTuple):
    """A response or revisit record. A revisit stores no ``payload``; ``refers_to`` is the response that holds it."""

    page_id: int
    url: str
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload: bytes | None


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_target_uri(url: str | None) -> str:
    """Percent-encode ``url`` for use in a header. A null or empty URL becomes ``about:blank``."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _build_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress(
        _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]),
        compresslevel=5,
        mtime=0,
    )


def build_warcinfo_record(crawl_id: str, date: str, file_name: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:barloom:{crawl_id}:file:{file_name}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: barloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    crawl_id: str, date: str, page: Capture, original_url: str | None
) -> bytes:
    """Serialize ``page``. A revisit keeps only the HTTP headers and references the response at ``original_url``."""
    headers = {
        "WARC-Type": page.record_type,
        "WARC-Record-ID": f"<urn:barloom:{crawl_id}:page:{page.page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": page.url,
        "WARC-Payload-Digest": f"sha1:{page.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page.payload)}"
    if page.record_type == RESPONSE:
        return _build_record(
            headers, http_headers.encode() + _BLANK_LINE + page.payload
        )
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": f"<urn:barloom:{crawl_id}:page:{page.refers_to}>",
        "WARC-Refers-To-Target-URI": encode_target_uri(original_url),
        "WARC-Refers-To-Date": date,
    }
    return _build_record(headers | revisit_headers, http_headers.encode() + _BLANK_LINE)


def parse_page_record(member: bytes) -> Capture:
    """Parse a record written by ``build_page_record``. Raises ``ValueError`` on a length or digest mismatch."""
    raw_headers, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    length = int(headers["Content-Length"])
    if body[length:] != _BLANK_LINE:
        raise ValueError("the record does not have its stated length")
    record_type = headers["WARC-Type"]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        body[:length].partition(_BLANK_LINE)[2] if record_type == RESPONSE else None
    )
    if payload is not None and compute_digest(payload) != digest:
        raise ValueError("the payload does not have its stated digest")
    refers_to = (
        int(_PAGE_ID.fullmatch(headers["WARC-Refers-To"])[1])
        if record_type == REVISIT
        else None
    )
    page_id = int(_PAGE_ID.fullmatch(headers["WARC-Record-ID"])[1])
    return Capture(
        page_id, headers["WARC-Target-URI"], record_type, refers_to, digest, payload
    )
