"""Serialise and parse WARC 1.1 records (ISO 28500). Each record is a separate gzip member to allow random access."""

import gzip
import hashlib
import string
import uuid
from collections.abc import Mapping
from urllib.parse import quote

# Standard profile URI for a revisit record whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so the URL is safe in a header line."""
    return quote(url, string.punctuation) if url else "about:blank"


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "\r\n".join(
        [
            _VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, compresslevel=1, mtime=0
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of a WARC file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
    }
    fields |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _build_gzip_member(
        fields, b"software: tillmark\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record with the payload, or a header-only revisit record referencing the original response."""
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page["payload"])
    )
    if page["record_type"] == "response":
        return _build_gzip_member(fields, http_header + _BLANK_LINE + page["payload"])
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(
            page["refers_to"], page["refers_to_url"], page["digest"]
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(page["refers_to_url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": page["refers_to"],
    }
    return _build_gzip_member(fields, http_header + _BLANK_LINE)


def parse_page_record(gzip_member: bytes) -> dict:
    """Parse a record from `build_page_record`. Raise if it is corrupt or its payload does not match its digest."""
    header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    if version != _VERSION or body[size:] != _BLANK_LINE:
        raise ValueError("not one whole WARC record")
    payload = body[:size].partition(_BLANK_LINE)[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "digest": digest,
        "payload": payload if is_response else None,
    }
