"""Serialize and parse individual WARC 1.1 records and the HTTP responses they contain."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked[ \t\r]*$")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class WarcFormatError(ValueError):
    """Raised when WARC data or an embedded HTTP message is malformed."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join((header.encode(), CRLF, CRLF, block, CRLF, CRLF))


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise WarcFormatError("no record begins here")
            fields = _parse_fields(stream)
            length = number(fields.get("content-length"))
            if (
                length is None
                or length >= 1 << 31
                or len(block := stream.read(length)) < length
            ):
                raise WarcFormatError("a record is not as long as it says")
            yield fields, block
    except (EOFError, OSError, zlib.error) as error:
        raise WarcFormatError("the compression is broken") from error


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


def number(value: str | None) -> int | None:
    """Parse a header value as a non-negative integer, returning None if it is missing or invalid."""
    return int(value) if value and len(value) < 19 and value.isdecimal() else None


def http_head(content_type: str) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nTransfer-Encoding: chunked\r\n\r\n".encode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, stripping chunked framing, chunk extensions and trailers."""
    separator = _BLANK_LINE.search(message)
    if not separator:
        raise WarcFormatError("the HTTP header has no end")
    if not _IS_CHUNKED.search(message, 0, separator.start()):
        return message[separator.end() :]
    chunks, offset = [], separator.end()
    while size_match := _CHUNK_SIZE.match(message, offset):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        end = size_match.end() + size
        if message[end : end + 2] != CRLF:
            break
        chunks.append(message[size_match.end() : end])
        offset = end + 2
    raise WarcFormatError("the chunked framing is broken")
