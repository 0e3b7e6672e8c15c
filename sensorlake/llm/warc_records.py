"""The bytes of WARC records (ISO 28500), as tasks write and read them."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping

HeaderFields = dict[str, list[str]]
Chunk = bytes | memoryview

BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BYTES = 8192


def payload_digest(payload: bytes) -> str:
    """The SHA-1 digest as WARC headers spell it."""
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def gzip_member(content: bytes, level: int) -> bytes:
    """A gzip member without a time stamp. Readers can start at any member of an archive."""
    return zlib.compress(content, level, _GZIP_WINDOW)


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """A record with these header fields, whose values must have no line breaks."""
    lines = "".join([f"{name}: {value}\r\n" for name, value in fields.items()])
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode(),
            BLANK_LINE,
            block,
            BLANK_LINE,
        ]
    )


def parse_header_fields(lines: bytes) -> HeaderFields:
    """The values of "Name: value" lines by their lower-case name. Folded lines are joined."""
    fields: HeaderFields = {}
    for line in (
        lines.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    ):
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.lower(), []).append(value.strip())
    return fields


def parse_records(content: Iterable[Chunk]) -> Iterator[tuple[HeaderFields, bytes]]:
    """The header fields and block of each record of an archive's inflated content, which may be cut anywhere.

    Raises `ValueError` where the archive is damaged or cut short.
    """
    unread, fields, length = bytearray(), None, 0
    for chunk in content:
        unread += chunk
        while True:
            if fields is None and (end := unread.find(BLANK_LINE)) >= 0:
                fields = parse_header_fields(unread[:end])
                length = int(fields.get("content-length", [-1])[0])
                if length < 0 or not unread.startswith(b"WARC/"):
                    raise ValueError("not the header of a record")
                del unread[: end + len(BLANK_LINE)]
            if fields is None or len(unread) < length + len(BLANK_LINE):
                break
            if not unread.startswith(BLANK_LINE, length):
                raise ValueError("a record doesn't end where its length says")
            yield fields, bytes(unread[:length])
            del unread[: length + len(BLANK_LINE)]
            fields = None
    if fields is not None or unread.strip():
        raise ValueError("the archive ends inside a record")


def decompress_archive(archive: memoryview) -> Iterator[Chunk]:
    """The content of a plain or gzipped archive, a little at a time. Raises `ValueError` where it is damaged."""
    if bytes(archive[:2]) != _GZIP_MAGIC:
        yield from (
            archive[start : start + _READ_BYTES]
            for start in range(0, len(archive), _READ_BYTES)
        )
        return
    start = 0
    while start < len(archive):
        member = zlib.decompressobj(_GZIP_WINDOW)
        while not member.eof:
            if not (chunk := archive[start : start + _READ_BYTES]):
                raise ValueError("the archive ends inside a gzip member")
            try:
                yield member.decompress(chunk)
            except zlib.error as error:
                raise ValueError(str(error)) from error
            start += len(chunk) - len(member.unused_data)
