"""Serialize and parse WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from patronlens.llm.errors import CorruptFileError

RECORD_END = b"\r\n\r\n"
READ_BYTES = 1 << 20
# Headers are buffered in memory. Exceeding this limit means the stream is corrupt or not a WARC archive.
MAX_HEADER_BYTES = 64 << 20


def compose_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header ``fields`` whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + block + RECORD_END


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or None at EOF."""
    line = stream.readline(READ_BYTES)
    while line.isspace():
        line = stream.readline(READ_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptFileError(f"a record starts with {line[:20]!r}")
    lines = [line]
    fields = {}
    name = ""
    remaining_bytes = MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) not in (b"\r\n", b"\n"):
        if not line:
            raise CorruptFileError(
                "a record's header is cut off"
                if remaining_bytes
                else "a record's header does not end"
            )
        lines.append(line)
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if text[0] in " \t":
            value = fields.get(name, "") + " " + text.lstrip(" \t")
        else:
            name, _, value = text.partition(":")
            name = name.lower()
        fields[name] = value.strip(" \t\r\n")
    if not fields.get("content-length", "").isdecimal():
        raise CorruptFileError("a record has no Content-Length")
    return b"".join([*lines, line]), fields


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block after a header in bounded chunks. Only Content-Length delimits the block."""
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, READ_BYTES))):
        remaining_bytes -= len(chunk)
        yield chunk
    if remaining_bytes or stream.read(len(RECORD_END)) != RECORD_END:
        raise CorruptFileError("a record does not end where its Content-Length says")


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the HTTP body, or the whole block if it is not an HTTP message."""
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if is_http else block


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
