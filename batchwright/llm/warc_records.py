"""Encode and parse individual WARC 1.1 records, each stored as one gzip member."""

import gzip
import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa

# The two gzip magic bytes, followed by the only defined compression method (deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = 10
_REQUIRED_HEADERS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class Record:
    """A parsed WARC record and its byte range in the file. Header names are lowercase."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize the header section of a WARC record or HTTP message."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}, body


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    record = (
        format_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, compresslevel=6, mtime=0)


def read_record_at(file: pa.NativeFile, start: int) -> Record | None:
    """Read the record at offset ``start``. Return None if its checksum or headers are invalid."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    content = bytearray()
    end = start
    while not decompressor.eof:
        compressed = file.read_at(_READ_BYTES, end)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        is_non_warc = len(content) >= _VERSION_BYTES and not _VERSION_LINE.match(
            content
        )
        if is_non_warc or not compressed:
            return None
        end += len(compressed) - len(decompressor.unused_data)

    headers, body = parse_headers(bytes(content))
    block = body.removesuffix(_BLANK_LINE)
    if _REQUIRED_HEADERS <= headers.keys() and re.fullmatch(
        r"[0-9]{1,19}", headers["content-length"]
    ):
        if int(headers["content-length"]) == len(block):
            return Record(start, end, headers, block)
    return None
