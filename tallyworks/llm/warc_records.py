"""Build and parse WARC 1.1 records. Each record is a separate gzip member, which allows random access by offset."""

import base64
import gzip
import hashlib
import re
import string
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_WEB_URL = re.compile(
    r"(https?)://(?:[^/?#@]*@)?([^/?#:]+)(?::([0-9]*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


class Capture(NamedTuple):
    """Identifies a single fetch of a page. `date` is a UTC timestamp such as 2020-08-18T12:00:00Z."""

    page_id: int | None
    date: str
    url: str | None

    def target(self) -> str:
        """Return the URL percent-encoded as printable ASCII, so it cannot break a header line."""
        return quote(self.url or NO_URL, safe=string.punctuation)

    def record_id(self, digest: str) -> str:
        """Derive a deterministic ID from the capture and digest, so revisits can refer to records written elsewhere."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.target()} {self.date} {self.page_id} {digest}').urn}>"


def url_key(url: str) -> str:
    """The key under which spellings of one address meet, and a site's pages sort together: `org,example)/a?b=1`.

    Case, scheme, user, `www.`, default port, trailing slash, order of parameters and fragment do not count.
    Anything but a web address is only put in lower case.
    """
    match = _WEB_URL.fullmatch(url.lower())
    if not match:
        return url.lower()
    scheme, host, port, path, query = match.groups("")
    reversed_host = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    port = "" if port in ("", _DEFAULT_PORTS[scheme]) else f":{port}"
    return f"{reversed_host}{port}){path.rstrip('/') or '/'}{query and '?'}{'&'.join(sorted(query.split('&')))}"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: tallyworks\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, original: Capture | None = None
) -> bytes:
    """Build a response record, or a revisit record that omits the payload if its `original` capture is given."""
    digest = payload_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(digest),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.target(),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": original.date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return _build_gzip_member(
        headers, http_headers if original else http_headers + payload
    )


def parse_page_record(gzip_member: bytes) -> dict:
    """Parse a record from `build_page_record` into its fields and payload.

    Raises ValueError if the length or digest does not match the headers.
    """
    headers, body = _parse_headers(gzip.decompress(gzip_member))
    if body[int(headers["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError(
            f"record {headers['WARC-Record-ID']} does not have its declared length"
        )
    http_headers, payload = _parse_headers(body.removesuffix(_BLANK_LINE))
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == "response"
    if is_response and payload_digest(payload) != digest:
        raise ValueError(
            f"record {headers['WARC-Record-ID']} does not have its declared digest"
        )
    return {
        "page_id": _parse_optional_int(headers.get("Page-ID")),
        "url": headers["WARC-Target-URI"],
        "date": headers["WARC-Date"],
        "record_type": headers["WARC-Type"],
        "refers_to": _parse_optional_int(headers.get("Refers-To-Page-ID")),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _build_gzip_member(headers: Mapping, body: bytes) -> bytes:
    record = (
        _format_headers("WARC/1.1", {**headers, "Content-Length": len(body)})
        + body
        + _BLANK_LINE
    )
    return gzip.compress(record, compresslevel=4, mtime=0)


def _format_headers(start_line: str, headers: Mapping) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)
