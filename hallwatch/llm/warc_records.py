"""Serialisation of WARC 1.1 records and `.warc.zst` files (a dictionary frame followed by one frame per record)."""

import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO

import zstandard

# Zstandard reserves 16 magic numbers for skippable frames; the WARC convention uses one of them for the dictionary.
_SKIPPABLE_MAGIC_NUMBERS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER_FORMAT = "<II"
_SKIPPABLE_HEADER_BYTES = struct.calcsize(_SKIPPABLE_HEADER_FORMAT)
_HEADER_END = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 15


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _head(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_END


def format_record(
    warc_headers: Mapping[str, object], payload: bytes, payload_bytes: int
) -> bytes:
    """Format an HTTP response as a WARC record. Revisits keep the HTTP headers and full length but have no payload."""
    http_head = _head(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_bytes},
    )
    content_headers = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_head) + len(payload),
    }
    return b"".join(
        [
            _head("WARC/1.1", {**warc_headers, **content_headers}),
            http_head,
            payload,
            _HEADER_END,
        ]
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_HEADER_END)
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Parse a record into its WARC headers, HTTP headers and payload. Header names are lowercased."""
    warc_headers, body = _split_headers(record)
    content_length = int(warc_headers.get("content-length", 0))
    if not record.startswith(b"WARC/") or body[content_length:] != _HEADER_END:
        raise ValueError("a frame does not hold exactly one WARC record")
    if warc_headers.get("content-type", "").startswith("application/http"):
        return warc_headers, *_split_headers(body[:content_length])
    return warc_headers, {}, body[:content_length]


def build_dictionary_frame(dictionary: bytes) -> bytes:
    return (
        struct.pack(_SKIPPABLE_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(dictionary))
        + dictionary
    )


def load_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Return a decompressor for the file's records, using the dictionary in its first frame if present."""
    file.seek(0)
    magic, frame_size = struct.unpack(
        _SKIPPABLE_HEADER_FORMAT,
        file.read(_SKIPPABLE_HEADER_BYTES).ljust(_SKIPPABLE_HEADER_BYTES),
    )
    if magic != _DICTIONARY_FRAME_MAGIC:
        return zstandard.ZstdDecompressor()
    dictionary = file.read(frame_size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(file: BinaryIO, offset: int = 0) -> Iterator[tuple[int, bytes]]:
    """Yield `(frame offset, record)` pairs starting at `offset`. Raises if the file is corrupt or truncated."""
    decompressor = load_decompressor(file)
    file_size = file.seek(0, 2)
    file.seek(offset)
    buffer = b""
    while offset < file_size:
        if len(buffer) < _SKIPPABLE_HEADER_BYTES:
            buffer += file.read(_READ_CHUNK_BYTES)
        magic, skip_bytes = struct.unpack_from(
            _SKIPPABLE_HEADER_FORMAT, buffer.ljust(_SKIPPABLE_HEADER_BYTES)
        )
        if magic in _SKIPPABLE_MAGIC_NUMBERS:
            offset = file.seek(offset + _SKIPPABLE_HEADER_BYTES + skip_bytes)
            buffer = b""
            continue
        frame_decoder = decompressor.decompressobj()
        chunks = [frame_decoder.decompress(buffer)]
        input_bytes = len(buffer)
        while not frame_decoder.eof:
            if not (buffer := file.read(_READ_CHUNK_BYTES)):
                raise ValueError("the archive ends within a record")
            chunks.append(frame_decoder.decompress(buffer))
            input_bytes += len(buffer)
        yield offset, b"".join(chunks)
        buffer = frame_decoder.unused_data
        offset += input_bytes - len(buffer)
    if offset > file_size:
        raise ValueError("the archive ends within a skippable frame")
