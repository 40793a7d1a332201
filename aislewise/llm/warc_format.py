"""Serialization and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CHUNK_BYTES = 4_096
_RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\b")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is ``None``."""
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` per record, with lowercase header names. Raise ``ValueError`` on corrupt input."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        headers = {}
        while header := stream.readline().rstrip(b"\r\n"):
            name, _, value = header.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip(" \t")
        length = parse_header_int(headers.get("content-length", ""), 32)
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError("a record is cut short")
        yield headers, block


def parse_header_int(value: str, bits: int) -> int:
    """Parse a header value as a signed integer of width ``bits``. Raise ``ValueError`` if invalid or out of range."""
    number = int(value)
    if number >> (bits - 1) not in (0, -1):
        raise ValueError(f"{value} does not fit {bits} bits")
    return number


def build_chunked_response(payload: bytes) -> bytes:
    """Wrap the payload in an HTTP response with chunked transfer encoding."""
    chunks = (
        payload[start : start + _CHUNK_BYTES]
        for start in range(0, len(payload), _CHUNK_BYTES)
    )
    return b"".join(
        [
            _RESPONSE_HEAD,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_response_payload(response: bytes) -> bytes | None:
    """Return the HTTP response body with any chunked transfer encoding removed, or ``None`` if malformed.

    Chunk extensions and trailers are skipped. Content encoding is part of the payload and is not decoded.
    """
    headers_end = _HEAD_END.search(response)
    if not headers_end:
        return None
    offset = headers_end.end()
    if not _IS_CHUNKED.search(response, 0, offset):
        return response[offset:]
    chunks = []
    while chunk_header := _CHUNK_SIZE.match(response, offset):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        offset = chunk_header.end() + size + 2
        if response[offset - 2 : offset] != b"\r\n":
            break
        chunks.append(response[chunk_header.end() : offset - 2])
    return None
