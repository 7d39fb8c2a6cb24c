"""Serialize and parse individual WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

from mastline.errors import InputError

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_HEADER = "WARC-Page-ID"
# Some servers terminate HTTP header lines with a bare LF instead of CRLF.
_END_OF_HEAD = re.compile(rb"\n\r?\n|\Z")
_GZIP_LEVEL, _GZIP_FORMAT = 4, 31


def build_warcinfo_record(date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: mastline\r\nformat: WARC File Format 1.1\r\n", level=0
    )


def page_record(page: Mapping[str, Any]) -> bytes:
    """Build a response record with the page's ``payload``, or a revisit record if the page has an ``original``."""
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, page["sha1"]),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": _format_digest(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
        _PAGE_ID_HEADER: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, page["sha1"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    http_head = page["http_head"] or _HTTP_HEAD % len(page["payload"])
    return _serialize_record(
        fields, http_head if original else http_head + page["payload"]
    )


def parse_records(stream: BinaryIO, source: str) -> Iterator[dict[str, Any]]:
    """Yield the response and revisit records of an uncompressed stream. Response digests are recomputed."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise InputError(f"{source} has no WARC record where one should begin")
        fields = _read_fields(stream)
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise InputError(f"{source} has a record that is cut short")
        if (record_type := fields.get("warc-type")) not in ("response", "revisit"):
            continue
        http_head = (
            block[: _END_OF_HEAD.search(block).end()]
            if block.startswith(b"HTTP/")
            else b""
        )
        payload = None
        digest = fields.get("warc-payload-digest")
        if record_type == "response":
            payload = block[len(http_head) :]
            digest = _format_digest(hashlib.sha1(payload).digest())
        yield {
            "page_id": (
                int(page_id)
                if (page_id := fields.get(_PAGE_ID_HEADER.lower()))
                else None
            ),
            "url": (url := fields.get("warc-target-uri"))
            and url.removeprefix("<").removesuffix(">"),
            "date": fields.get("warc-date"),
            "record_type": record_type,
            "record_id": fields.get("warc-record-id"),
            "refers_to_record": fields.get("warc-refers-to"),
            "payload_digest": digest and _normalize_digest(digest),
            "payload_bytes": None if payload is None else len(payload),
            "http_head": http_head,
            "payload": payload,
        }


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read a record's header fields, keyed by lowercase name. An indented line continues the previous field."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _serialize_record(
    fields: Mapping[str, Any], block: bytes, level: int = _GZIP_LEVEL
) -> bytes:
    """Serialize a record as its own gzip member, so that readers can seek to any record."""
    fields = {
        **fields,
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block), level, _GZIP_FORMAT
    )


def _make_record_id(capture: Mapping[str, Any], sha1: bytes) -> str:
    """Build a deterministic record id, so that the task writing a revisit can derive the original's id."""
    name = f"{capture['url']} {capture['page_id']} {capture['date']} {sha1.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"


def _normalize_digest(digest: str) -> str:
    """Normalize a SHA-1 digest to uppercase base32, as some writers use lowercase or hex. Others are unchanged."""
    algorithm, _, value = digest.upper().partition(":")
    if algorithm not in ("SHA1", "SHA-1"):
        return digest
    return (
        base64.b32encode(bytes.fromhex(value)).decode()
        if re.fullmatch("[0-9A-F]{40}", value)
        else value
    )


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
