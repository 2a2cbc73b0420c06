"""WARC 1.1 records (ISO 28500) for web pages, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Standard profile URI for a revisit record whose payload is identical to the original's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 4

_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """The fields that identify a page's record. ``copy`` is the index among duplicate rows."""

    page_id: int | None
    content_key: int
    url: bytes
    copy: int = 0

    @property
    def record_id(self) -> str:
        return _record_id(f"{self.page_id}/{self.content_key}/{self.copy}")

    @property
    def uri(self) -> str:
        return quote(self.url, safe=string.punctuation) or "about:blank"


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{file_name}/{date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: tilegrid\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Build a response record, or a revisit with only the HTTP headers if ``original`` is given."""
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _build_gzip_member(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(headers | revisit_headers, http_headers)


def read_pages(compressed: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of a gzipped WARC file.

    Raises:
        ValueError: If a record is malformed or does not match its digests.
    """
    with gzip.GzipFile(fileobj=compressed, mode="rb") as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"expected a WARC record, found {version[:40]!r}")
            headers = _parse_headers(
                iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
            )
            block = stream.read(int(headers["Content-Length"]))
            if (
                stream.read(4) != _BLANK_LINE
                or _digest(block) != headers["WARC-Block-Digest"]
            ):
                raise ValueError(f"the block of {headers['WARC-Record-ID']} is damaged")
            if headers["WARC-Type"] in ("response", "revisit"):
                yield _parse_page(headers, block)


def _parse_page(headers: Mapping[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["WARC-Type"] == "response"
    if is_response and _digest(payload) != headers["WARC-Payload-Digest"]:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        headers.get(f"WARC-{name}") for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_bytes": int(
            _parse_headers(iter(http_headers.split(b"\r\n")[1:]))["Content-Length"]
        ),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def _digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
