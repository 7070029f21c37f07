"""Locate and read ZIP members using range reads, following the PKWARE APPNOTE specification."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = 16 + zlib.MAX_WBITS

_ZIP64_FIELD, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 1 << 0, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when archive data does not conform to the expected format."""


@dataclass(frozen=True)
class ZipMember:
    """An archive member whose data starts at ``offset`` and is compressed with ``method``."""

    name: str
    method: int
    offset: int
    length: int


@dataclass(frozen=True)
class _RecordLayout:
    """The signature and struct format of a ZIP record type; unused fields are skipped."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise CorruptArchiveError(
                f"no ZIP record {self.signature!r} where one is announced"
            )
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.parse(file.read_at(self.size, min(offset, file.size())))


_END_OF_CENTRAL_DIRECTORY = _RecordLayout(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END_OF_CENTRAL_DIRECTORY = _RecordLayout(b"PK\x06\x06", "<16xI12xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")


def _read_central_directory(file: pa.NativeFile) -> tuple[int, bytes]:
    """Return the member count and the raw bytes of the central directory."""
    n_bytes = min(
        file.size(),
        _ZIP64_LOCATOR.size + _END_OF_CENTRAL_DIRECTORY.size + _MAX_COMMENT_BYTES,
    )
    tail = file.read_at(n_bytes, file.size() - n_bytes)
    # The archive comment may also contain the signature; the real record ends exactly at EOF.
    pos = tail.rfind(
        _END_OF_CENTRAL_DIRECTORY.signature,
        0,
        max(
            n_bytes
            - _END_OF_CENTRAL_DIRECTORY.size
            + len(_END_OF_CENTRAL_DIRECTORY.signature),
            0,
        ),
    )
    while (
        pos >= 0
        and pos
        + _END_OF_CENTRAL_DIRECTORY.size
        + _END_OF_CENTRAL_DIRECTORY.parse(tail, pos)[-1]
        != n_bytes
    ):
        pos = tail.rfind(_END_OF_CENTRAL_DIRECTORY.signature, 0, pos)
    if pos < 0:
        raise CorruptArchiveError("no end of a ZIP directory")
    disk, n_members, size, offset, _ = _END_OF_CENTRAL_DIRECTORY.parse(tail, pos)
    pos -= _ZIP64_LOCATOR.size
    if pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, pos):
        disk, n_members, size, offset = _ZIP64_END_OF_CENTRAL_DIRECTORY.read(
            file, *_ZIP64_LOCATOR.parse(tail, pos)
        )
    if disk or offset + size > file.size():
        raise CorruptArchiveError("the ZIP directory lies outside this file")
    return n_members, file.read_at(size, offset)


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace overflowed 32-bit values with their 64-bit values from the ZIP64 extra field."""
    n_overflowed = values.count(_SEE_ZIP64)
    while n_overflowed and len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_FIELD and len(extra) - 4 >= size >= 8 * n_overflowed:
            zip64_values = iter(struct.unpack_from(f"<{n_overflowed}Q", extra, 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    if n_overflowed:
        raise CorruptArchiveError("a member lacks its ZIP64 sizes")
    return list(values)


def members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members of an archive, reading only the central directory and local headers."""
    n_members, directory = _read_central_directory(file)
    pos = 0
    for _ in range(n_members):
        fields = _CENTRAL_HEADER.parse(directory, pos)
        (
            flags,
            method,
            length,
            file_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = fields
        pos += _CENTRAL_HEADER.size
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        extra = directory[pos + name_len : pos + name_len + extra_len]
        pos += name_len + extra_len + comment_len
        if flags & _ENCRYPTED_FLAG:
            raise CorruptArchiveError(f"{name} is encrypted")
        _, length, header_offset = _apply_zip64_extra(
            (file_size, length, header_offset), extra
        )
        offset = (
            header_offset
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(file, header_offset))
        )
        yield ZipMember(name, method, offset, length)


def read_byte_range(file: pa.NativeFile, offset: int, length: int) -> Iterator[bytes]:
    """Yield a byte range of the file in chunks of bounded size."""
    for start in range(0, length, _CHUNK_BYTES):
        yield file.read_at(min(_CHUNK_BYTES, length - start), offset + start)


def decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams into chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        output = b""
        while chunk or (decompressor and output):
            decompressor = decompressor or zlib.decompressobj(wbits)
            try:
                output = decompressor.decompress(chunk, _CHUNK_BYTES)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            yield output
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = None
    if decompressor:
        raise CorruptArchiveError("compressed data ends early")


def content(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a member's contents in chunks, undoing any ZIP compression."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} uses compression method {member.method}"
        )
    chunks = read_byte_range(file, member.offset, member.length)
    return (
        decompress_chunks(chunks, RAW_DEFLATE) if member.method == DEFLATED else chunks
    )
