"""Read individual WARC records by offset from an uncompressed or per-record gzipped archive."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

from pyarrow.fs import FileSystem

RECORD_END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_FIELD_LINE = re.compile(rb"([\w-]+):(.*)\r\n")


class WarcRecord(NamedTuple):
    """Header fields keyed by lowercase name, the content block, and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int

    def payload(self) -> bytes:
        """Return the content block with its HTTP header, if any, removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(b"\r\n\r\n")[2] if is_http else self.block


class WarcArchive:
    """Random-access reader for an open WARC file of ``size`` bytes."""

    def __init__(self, stream: BinaryIO, size: int) -> None:
        self.size = size
        self._stream = stream
        self._is_gzipped = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC

    def magic_offsets(self, start: int, end: int) -> list[int]:
        """Return candidate record offsets in a range, including false positives inside payloads."""
        self._stream.seek(start)
        data = self._stream.read(min(end + _VERSION_BYTES, self.size) - start)
        magic = re.escape(GZIP_MAGIC) if self._is_gzipped else _VERSION_LINE
        offsets = (start + match.start() for match in re.finditer(magic, data))
        return [offset for offset in offsets if offset < end]

    def record_at(self, offset: int, with_block: bool = True) -> WarcRecord | None:
        """Return the record at ``offset``, or None if no complete, valid record starts there."""
        self._stream.seek(offset)
        if not self._is_gzipped:
            return _parse_record(self._stream, self.size, with_block)
        decompressor = zlib.decompressobj(wbits=31)
        member = bytearray()
        try:
            while not decompressor.eof and (chunk := self._stream.read(2**13)):
                member += decompressor.decompress(chunk)
        except zlib.error:
            return None
        record = (
            _parse_record(io.BytesIO(member), len(member), with_block)
            if decompressor.eof
            else None
        )
        if record is None or record.successor != len(member):
            return None
        return record._replace(
            successor=self._stream.tell() - len(decompressor.unused_data)
        )


@contextmanager
def open_archive(uri: str) -> Iterator[WarcArchive]:
    """Open an archive using the URI from Spark's file listing."""
    filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    with filesystem.open_input_file(path) as raw:
        yield WarcArchive(io.BufferedReader(raw, 2**20), raw.size())


def _parse_record(stream: BinaryIO, size: int, with_block: bool) -> WarcRecord | None:
    if not _VERSION_LINE.fullmatch(stream.read(_VERSION_BYTES)):
        return None
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if match := _FIELD_LINE.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return None
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    length = int(fields["content-length"])
    block_end = stream.tell() + length
    if block_end + len(RECORD_END) > size:
        return None
    block = stream.read(length) if with_block else b""
    stream.seek(block_end)
    has_terminator = stream.read(len(RECORD_END)) == RECORD_END
    return (
        WarcRecord(fields, block, block_end + len(RECORD_END))
        if has_terminator
        else None
    )
