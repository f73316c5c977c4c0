"""Serialization and parsing of WARC 1.1 records and the Zstandard frames that contain them."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping

import zstandard

# Magic numbers: the dictionary frame defined by the IIPC's "Zstandard Compression for WARC Files",
# and the first of the sixteen values that mark a skippable frame.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50

_HEADER_TERMINATOR = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1
_CHECKSUM_BYTES = 4


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields and body."""
    raw_header, _, body = message.partition(_HEADER_TERMINATOR)
    field_parts = (
        line.partition(":") for line in raw_header.decode().split("\r\n")[1:]
    )
    return {name: value.strip() for name, _, value in field_parts}, body


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _HEADER_TERMINATOR
    )


def split_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record into its header fields and content block."""
    fields, body = split_header(content)
    length = int(fields["Content-Length"])
    if not content.startswith(b"WARC/") or body[length:] != _HEADER_TERMINATOR:
        raise ValueError("a frame does not hold exactly one WARC record")
    return fields, body[:length]


def skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def iter_records(archive: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the frame offset, frame length and decompressed content of each record."""
    view, offset = memoryview(archive), 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(view):
        magic, size = struct.unpack_from("<II", view, offset)
        is_skippable = magic & ~0xF == SKIPPABLE_MAGIC
        length = 8 + size if is_skippable else _frame_length(view[offset:])
        frame = view[offset : offset + length]
        if len(frame) < length:
            raise ValueError("the archive is cut off")
        if magic == DICTIONARY_MAGIC:
            decompressor = zstandard.ZstdDecompressor(
                _load_dictionary(bytes(frame[8:]))
            )
        elif not is_skippable:
            yield offset, length, decompressor.decompress(frame)
        offset += length


def _load_dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    is_compressed = data.startswith(zstandard.FRAME_HEADER)
    return zstandard.ZstdCompressionDict(
        zstandard.decompress(data) if is_compressed else data
    )


def _frame_length(frames: memoryview) -> int:
    """Compute the first frame's length by scanning its blocks, as the header does not store it."""
    offset = zstandard.frame_header_size(frames)
    is_last = False
    while not is_last and offset <= len(frames):
        block_header = int.from_bytes(frames[offset : offset + 3], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        offset += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else block_size)
    return (
        offset + _CHECKSUM_BYTES * zstandard.get_frame_parameters(frames).has_checksum
    )
