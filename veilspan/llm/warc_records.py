"""Parse and serialize WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import zlib
from typing import NamedTuple
from urllib.parse import quote

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 31


class Record(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, member: bytes) -> Record:
        """Parse a record from a gzip member, validating its checksum and ``Content-Length``."""
        header, _, body = gunzip(member).partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields.pop("Content-Length", -1))
        if version != _VERSION or body[length:] != _BLANK_LINE:
            raise ValueError("not a whole WARC record")
        return cls(fields, body[:length])

    def serialize(self) -> bytes:
        """Serialize the record as a gzip member, omitting fields whose value is ``None``."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = (
            f"{name}: {value}" for name, value in fields.items() if value is not None
        )
        header = "\r\n".join([_VERSION, *lines]).encode()
        return gzip(b"".join([header, _BLANK_LINE, self.block, _BLANK_LINE]))

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header."""
        return self.block.partition(_BLANK_LINE)[2]


def http_header(content_length: int) -> bytes:
    """Build an HTTP 200 response header for an HTML page of ``content_length`` bytes."""
    prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return f"{prefix}{content_length}".encode() + _BLANK_LINE


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest conventionally used in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII so the URL is safe in a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def gzip(data: bytes) -> bytes:
    """Compress data into one gzip member. Concatenated members can still be read independently."""
    return zlib.compress(data, 4, _GZIP_FORMAT)


def gunzip(member: bytes) -> bytes:
    """Decompress one gzip member."""
    return zlib.decompress(member, _GZIP_FORMAT)
