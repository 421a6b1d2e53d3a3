"""Serialize and parse WARC 1.1 records (ISO 28500). Headers derive from the input, so output is deterministic."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from hashlib import sha256
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC requires a target URI, so pages without a URL use this reserved placeholder.
PLACEHOLDER_URL = "about:invalid"

_WARC_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the gzipped warcinfo record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, name),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: axlecast\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a page's gzipped record: a revisit if it has an ``original``, otherwise a response with its payload."""
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(
            date, page["page_id"], page["url"], page["digest"], page["repeat"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    if not original:
        return _build_gzip_member(headers, http_header.encode() + page["payload"])
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            date, original["page_id"], original["url"], page["digest"], 0
        ),
        "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_gzip_member(headers | revisit_headers, http_header.encode())


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of a decompressed file. Raise ``ValueError`` on a digest mismatch."""
    while version := stream.readline():
        if version.rstrip() != _WARC_VERSION.encode():
            raise ValueError(f"Expected a record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or _compute_digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(
                f"The block of record {headers['WARC-Record-ID']} is damaged"
            )
        if headers["WARC-Type"] in ("response", "revisit"):
            yield _parse_page_record(headers, block)


def _parse_page_record(headers: Mapping[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["WARC-Type"] == "response"
    if is_response and _compute_digest(payload) != headers["WARC-Payload-Digest"]:
        raise ValueError(
            f"The payload of record {headers['WARC-Record-ID']} is damaged"
        )
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if headers["WARC-Target-URI"] == PLACEHOLDER_URL
            else headers["WARC-Target-URI"]
        ),
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(http_header.rpartition(b"Content-Length: ")[2])
        ),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if is_response else None,
    }


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            _WARC_VERSION,
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        wbits=_GZIP_WBITS,
    )


def _compute_digest(content: bytes) -> str:
    return f"sha256:{sha256(content).hexdigest()}"


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, ascii(key_parts)).urn}>"


def _format_target_uri(url: str | None) -> str:
    return (
        _UNSAFE_HEADER_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)
        if url
        else PLACEHOLDER_URL
    )
