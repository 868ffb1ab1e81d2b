"""Serialize and parse individual WARC 1.1 records (ISO 28500), uncompressed or as one gzip member per record."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 31
_RECORD_TERMINATOR = b"\r\n\r\n"
_FIELD = re.compile(rb"([!-9;-~]+):(.*)\r\n")


class Record(NamedTuple):
    """A record's header fields, keyed by lower-case name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed. Transfer encodings are not decoded."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_RECORD_TERMINATOR)[2] if is_http else self.block


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record to bytes. Fields set to None are omitted, and values must not contain line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + _RECORD_TERMINATOR
        + block
        + _RECORD_TERMINATOR
    )
    return zlib.compress(record, 1, _GZIP_WBITS) if compress else record


def read_record(
    stream: BinaryIO, file_size: int, compressed: bool, skip_block: bool = False
) -> Record | None:
    """Read the record at the current position and advance to the next. Return None if no valid record starts there."""
    if compressed:
        member = _inflate_member(stream)
        stream = io.BytesIO(member)
        file_size = len(member)
    if (
        stream.read(10) not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
        or (fields := _read_fields(stream)) is None
    ):
        return None
    length = fields.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", length)
        or (end := stream.tell() + int(length)) + len(_RECORD_TERMINATOR) > file_size
    ):
        return None
    block = b"" if skip_block else stream.read(int(length))
    stream.seek(end)
    if (
        stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR
        or compressed
        and stream.tell() < file_size
    ):
        return None
    return Record(fields, block)


def _read_fields(stream: BinaryIO) -> dict[str, str] | None:
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        elif match := _FIELD.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        else:
            return None
    return fields


def _inflate_member(stream: BinaryIO) -> bytes:
    """Decompress the gzip member at the current position. Return empty bytes if it is corrupt or truncated."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    try:
        while not decompressor.eof and (data := stream.read(4096)):
            chunks.append(decompressor.decompress(data))
    except zlib.error:
        return b""
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(chunks) if decompressor.eof else b""
