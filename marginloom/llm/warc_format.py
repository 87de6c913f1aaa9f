"""Serialization and parsing of WARC 1.1 records (ISO 28500) and their embedded HTTP messages (RFC 9112)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_MAX_LINE_BYTES = 1 << 26
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_START = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class FormatError(ValueError):
    """Raised when WARC or HTTP data is malformed."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    unfolded = re.sub(rb"\r?\n[ \t]+", b" ", b"".join(lines)).decode(errors="replace")
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in parts
        if colon
    }


def _format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def format_records(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one serialized record, or a first segment and continuations if the block exceeds ``segment_bytes``."""
    if len(block) <= segment_bytes:
        yield _format_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield _format_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}:{segment_number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield _format_record(continuation, block[start : start + segment_bytes])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (keyed by lowercase name) and content block of each record in an uncompressed stream."""
    while version := stream.readline(_MAX_LINE_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise FormatError("a record does not start with WARC/")
        lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)).strip(b"\r\n"):
            lines.append(line)
        fields = _parse_header_fields(lines)
        if not re.fullmatch(r"[0-9]{1,10}", length := fields.get("content-length", "")):
            raise FormatError("a record has no length")
        if len(block := stream.read(int(length))) < int(length):
            raise FormatError("a record is cut short")
        yield fields, block


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply HTTP chunked transfer encoding to a payload."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_START.match(body, offset):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        if size > len(body) or not (
            terminator := _LINE_END.match(body, chunk_header.end() + size)
        ):
            break
        chunks.append(body[chunk_header.end() : terminator.start()])
        offset = terminator.end()
    raise FormatError("broken chunk framing")


def split_http_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into its headers (keyed by lowercase name) and raw body."""
    if not (separator := _BLANK_LINE.search(block)):
        raise FormatError("unfinished HTTP headers")
    return (
        _parse_header_fields(block[: separator.start()].splitlines(keepends=True)[1:]),
        block[separator.end() :],
    )
