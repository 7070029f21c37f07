"""Encoding and decoding of individual WARC records (ISO 28500)."""

import io
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

from foldcensus.llm.zip_directory import CorruptArchiveError

PAGE_ID_FIELD = "Page-ID"

_END_OF_LINE = re.compile(rb"\r?\n")
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_HEADER = re.compile(
    rb"\ntransfer-encoding:[^\n]*\bchunked[ \t]*\r?\n", re.IGNORECASE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._pieces, b""))
        n_bytes = min(len(buffer), len(self._rest))
        buffer[:n_bytes], self._rest = self._rest[:n_bytes], self._rest[n_bytes:]
        return n_bytes


def as_stream(chunks: Iterable[bytes]) -> BinaryIO:
    """Wrap an iterable of byte chunks in a readable binary stream."""
    return io.BufferedReader(_ChunkReader(chunks))


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + b"\r\n\r\n"


def decode_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise CorruptArchiveError("a record does not begin with its WARC version")
        fields, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) != int(
            length
        ):
            raise CorruptArchiveError("a record does not have its stated length")
        yield fields, block


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body unchanged if it is not chunked.

    Some crawlers de-chunk the body but keep the Transfer-Encoding header.
    """
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE.match(body, pos):
        start = size_match.end()
        end = size_match.end() + int(size_match[1], 16)
        if start == end:
            return b"".join(chunks)
        if not (line_end := _END_OF_LINE.match(body, end)):
            break
        chunks.append(body[start:end])
        pos = line_end.end()
    return body


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Strip the HTTP headers and chunk framing from a block. Content encodings are not decoded."""
    if not fields.get("content-type", "").startswith("application/http"):
        return block
    if not (separator := _END_OF_HEADERS.search(block)):
        return b""
    body = block[separator.end() :]
    return (
        _decode_chunked_body(body)
        if _CHUNKED_ENCODING_HEADER.search(block, 0, separator.end())
        else body
    )
