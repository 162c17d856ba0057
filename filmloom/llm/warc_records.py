"""WARC 1.1 records for captured HTML pages."""

import base64
import hashlib
import uuid
from urllib.parse import quote

# Constants defined by the WARC 1.1 standard.
WARC_VERSION = "WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
BLANK_LINE = b"\r\n\r\n"
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

PAGE_ID_FIELD = "Page-ID"
UNKNOWN_TARGET_URI = "about:blank"


def record_id(name: bytes) -> str:
    """Derive a deterministic record ID from a unique name."""
    return f"<{uuid.UUID(bytes=hashlib.sha1(name).digest()[:16], version=5).urn}>"


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _fields(headers: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:])


def _build_record(
    record_type: str, record_id: str, date: str, fields: dict, block: bytes
) -> bytes:
    required = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
    }
    return (
        _serialize_headers(
            WARC_VERSION, required | fields | {"Content-Length": len(block)}
        )
        + block
        + BLANK_LINE
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a WARC file."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: filmloom\r\nformat: WARC File Format 1.1\r\n"
    return _build_record("warcinfo", record_id(file_name.encode()), date, fields, block)


def build_page_record(
    record_id: str, date: str, page: dict, refers_to: str | None
) -> bytes:
    """Build a response record with the page's payload or, if ``refers_to`` is set, a revisit with only HTTP headers."""
    fields = {
        "WARC-Target-URI": quote(page["url"] or UNKNOWN_TARGET_URI, URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{encode_base32(page['sha1'])}",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if refers_to else None,
        "WARC-Refers-To": refers_to,
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
    }
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["size"]},
    )
    if refers_to:
        return _build_record("revisit", record_id, date, fields, http_headers)
    return _build_record(
        "response", record_id, date, fields, http_headers + page["payload"]
    )


def parse_page_record(record: bytes) -> dict:
    """Parse a record built by ``build_page_record``. Raises ``ValueError`` on a length or digest mismatch."""
    warc_headers, _, body = record.partition(BLANK_LINE)
    if not warc_headers.startswith(WARC_VERSION.encode()):
        raise ValueError("no WARC record starts here")
    fields = _fields(warc_headers)
    http_headers, _, payload = body[: -len(BLANK_LINE)].partition(BLANK_LINE)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(_fields(http_headers)["Content-Length"])
    is_response = fields["WARC-Type"] == "response"
    is_complete = len(body) == int(fields["Content-Length"]) + len(BLANK_LINE)
    if not is_complete or (
        is_response
        and (len(payload), encode_base32(hashlib.sha1(payload).digest()))
        != (size, digest)
    ):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields[PAGE_ID_FIELD]) if PAGE_ID_FIELD in fields else None,
        "url": fields["WARC-Target-URI"],
        "captured_at": fields["WARC-Date"],
        "payload_digest": digest,
        "payload_bytes": size,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload if is_response else None,
    }
