"""Encode, parse and verify individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_PAGE_ID_HEADER = "WARC-Page-ID"


class Page(NamedTuple):
    """A page to archive, with the original page's id and URL if its payload is a duplicate."""

    page_id: int
    url: str | None
    payload: bytes
    original_id: int | None
    original_url: str | None


class Record(NamedTuple):
    """A parsed record. Revisits have an empty payload and the original's id in ``refers_to``."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    refers_to: str | None
    payload_digest: str | None
    payload: bytes


def digest(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_warcinfo_record(file_name: str, date: str, level: int) -> bytes:
    """Return the compressed warcinfo record that starts a file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_gzip_member(
        headers, b"software: watchlake\r\nformat: WARC File Format 1.1\r\n", level
    )


def encode_page_record(page: Page, date: str, level: int) -> bytes:
    """Encode a page as a compressed response record, or a headers-only revisit for a duplicate."""
    payload_digest = digest(page.payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(page.payload)
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page.page_id, payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _make_target_uri(page.url, page.page_id),
        _PAGE_ID_HEADER: page.page_id,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page.original_id is None:
        return _encode_gzip_member(headers, http_headers + page.payload, level)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(page.original_id, payload_digest, date),
        "WARC-Refers-To-Target-URI": _make_target_uri(
            page.original_url, page.original_id
        ),
        "WARC-Refers-To-Date": date,
    }
    return _encode_gzip_member(headers | revisit_headers, http_headers, level)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the response and revisit records from an uncompressed stream.

    Raises ``ValueError`` if a record is corrupt or truncated.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/1."):
            raise ValueError(f"Not the start of a WARC record: {version[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"Record {headers.get('warc-record-id')} is cut off.")
        _verify_digest(headers, "warc-block-digest", block)
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_record(headers, block.partition(_BLANK_LINE)[2])


def _parse_record(headers: dict[str, str], payload: bytes) -> Record:
    if headers["warc-type"] == "response":
        _verify_digest(headers, "warc-payload-digest", payload)
    page_id = headers.get(_PAGE_ID_HEADER.lower())
    return Record(
        headers["warc-record-id"],
        headers["warc-type"],
        None if page_id is None else int(page_id),
        headers.get("warc-target-uri"),
        headers.get("warc-refers-to"),
        headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        payload,
    )


def _verify_digest(headers: dict[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").partition(":")
    if algorithm == "sha1" and expected != digest(data):
        raise ValueError(
            f"Record {headers['warc-record-id']} does not match its {name}."
        )


def _encode_gzip_member(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a separate gzip member, so readers can seek to any record."""
    block_headers = {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in (headers | block_headers).items()
    )
    record = b"".join([_VERSION, lines.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, level, _GZIP_WBITS)


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"


def _make_target_uri(url: str | None, page_id: int) -> str:
    """Percent-encode the URL to keep line breaks out of the header, or fall back to a page URN."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"
