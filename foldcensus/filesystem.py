"""File-level I/O by exact path, which Spark's readers and writers do not support.

A location is a URI (``s3a://``, ``hdfs://``, ``gs://``, ``file:``) or a path on the session's
default file system. Locations are literal: no percent-decoding or glob expansion is applied.
"""

import getpass
import math
import os
import posixpath
import re
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem

from foldcensus.keys import path_to_key, fallback_segment_path, encode_segment
from foldcensus.stores import DEFAULT_STORE_SETTING, StorageResolver

DATASET_PLACEHOLDER = "{organism}"

_URI = re.compile(r"([a-zA-Z][a-zA-Z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_OBJECT_STORES = ("s3:", "s3a:", "gs:", "abfs:", "abfss:")

_LOCAL = LocalFileSystem()
_STORES = StorageResolver()


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts and delay between retries for a storage operation."""

    attempts: int = 3
    pause_seconds: float = 5.0
    errors: tuple[type[Exception], ...] = (OSError,)

    def call(self, action: Callable[..., Any], *args: Any) -> Any:
        """Call ``action`` with retries, raising the last error if every attempt fails."""
        for _ in range(self.attempts - 1):
            try:
                return action(*args)
            except self.errors:
                time.sleep(self.pause_seconds)
        return action(*args)


class DirectoryEntry(NamedTuple):
    """A direct child of a folder. Size and modification time are None if not yet fetched."""

    name: str
    is_folder: bool
    size_bytes: int | None = None
    modified_micros: int | None = None


def qualify_uri(location: str | os.PathLike) -> str:
    """Return a fully qualified URI that resolves identically in Spark and in every task."""
    raw_path = os.fspath(location)
    if _URI.fullmatch(raw_path):
        return raw_path.rstrip("/")
    default_fs = _STORES.settings().get(DEFAULT_STORE_SETTING, "file:")
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(raw_path)}"
    scheme, authority, _ = _URI.fullmatch(default_fs).groups("")
    path = (
        raw_path
        if raw_path.startswith("/")
        else f"/user/{getpass.getuser()}/{raw_path}"
    )
    return f"{scheme}://{authority}{posixpath.normpath(path)}"


def join_location(folder: str, key: str) -> str:
    """Return the encoded location of ``key`` under ``folder``; see :mod:`foldcensus.keys`."""
    is_object_store = folder.startswith(_OBJECT_STORES)
    return "/".join(
        [
            folder,
            *(encode_segment(segment, is_object_store) for segment in key.split("/")),
        ]
    )


def format_dataset_folder(template: str, organism: str) -> str:
    """Replace ``{organism}`` with the dataset name, encoded as a single key segment."""
    segment = encode_segment(organism.replace("%", "%25").replace("/", "%2F"))
    return template.replace(DATASET_PLACEHOLDER, segment)


def dataset_of(path: str) -> str:
    """Decode the dataset name from a relative path produced by :func:`format_dataset_folder`."""
    return unquote(path_to_key(path))


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    uri_match = _URI.fullmatch(location) or _URI.fullmatch(qualify_uri(location))
    scheme, authority, path = uri_match.groups("")
    if scheme == "file":
        return _LOCAL, path
    fs, root = _STORES.connect(scheme, authority)
    return fs, root.rstrip("/") + path


def exists(location: str) -> bool:
    """Return whether ``location`` exists. Errors other than not-found are propagated."""
    fs, path = _resolve_filesystem(location)
    return fs.get_file_info(path).type != FileType.NotFound


def _to_directory_entry(info: FileInfo) -> DirectoryEntry:
    is_folder = info.type == FileType.Directory
    return DirectoryEntry(
        info.base_name, is_folder, info.size or 0, (info.mtime_ns or 0) // 1000
    )


def get_entry(location: str) -> DirectoryEntry | None:
    """Return the metadata for ``location``, or None if it does not exist."""
    fs, path = _resolve_filesystem(location)
    info = fs.get_file_info(path)
    return None if info.type == FileType.NotFound else _to_directory_entry(info)


def list_entries(
    folder: str, max_lookups: float = math.inf
) -> Iterator[DirectoryEntry]:
    """Yield the direct children of ``folder``, or nothing if it does not exist.

    On a mounted file system, size and modification time require one stat call per entry. Entries
    after the first ``max_lookups`` omit them; fetch them separately with :func:`get_entry`.
    """
    fs, path = _resolve_filesystem(folder)
    if fs.type_name != "local":
        yield from map(
            _to_directory_entry,
            fs.get_file_info(FileSelector(path, allow_not_found=True)),
        )
    elif exists(folder):
        with os.scandir(path) as entries:
            for index, entry in enumerate(entries):
                if index >= max_lookups:
                    yield DirectoryEntry(entry.name, entry.is_dir())
                    continue
                # A concurrent writer may rename its temporary file between scandir() and stat().
                with suppress(FileNotFoundError):
                    stat_result = entry.stat()
                    modified_micros = stat_result.st_mtime_ns // 1000
                    yield DirectoryEntry(
                        entry.name, entry.is_dir(), stat_result.st_size, modified_micros
                    )


def remove_folder(location: str) -> None:
    """Recursively delete a folder. Use only for folders created by this process."""
    fs, path = _resolve_filesystem(location)
    fs.delete_dir(path)


def open_stream(location: str, buffer_bytes: int | None = None) -> pa.NativeFile:
    """Open a file for sequential reads, without decompression."""
    fs, path = _resolve_filesystem(location)
    return fs.open_input_stream(path, compression=None, buffer_size=buffer_bytes)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(location)
    return fs.open_input_file(path)


def read_bytes(location: str) -> bytes:
    """Read the entire contents of a file."""
    with open_file(location) as file:
        return file.read()


@contextmanager
def replacing(location: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that replaces ``location`` once the write succeeds."""
    fs, path = _resolve_filesystem(location)
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.{os.urandom(12).hex()}.draft"
    try:
        stream = fs.open_output_stream(temp_path, compression=None)
    except FileNotFoundError:
        fs.create_dir(parent)
        stream = fs.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
        fs.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise


def _write_chunks(location: str, chunks: Iterable[bytes]) -> None:
    if location.startswith(_OBJECT_STORES):
        fs, path = _resolve_filesystem(location)
        writer = fs.open_output_stream(path, compression=None)
    else:
        writer = replacing(location)
    with writer as stream:
        stream.writelines(chunks)


def write_bytes(location: str, data: bytes) -> None:
    """Write a file atomically, so readers see either the old or the new content."""
    _write_chunks(location, [data])


def _resolve_path_conflicts(folder: str, key: str) -> str:
    """Return the location of ``key``, with fallback paths for file/directory name collisions."""
    location, segments = folder, key.split("/")
    for depth, segment in enumerate(segments, 1):
        fs, path = _resolve_filesystem(join_location(location, segment))
        conflicting_type = (
            FileType.Directory if depth == len(segments) else FileType.File
        )
        has_conflict = fs.get_file_info(path).type == conflicting_type
        location = (
            f"{location}/{fallback_segment_path(segment)}"
            if has_conflict
            else join_location(location, segment)
        )
    return location


def write_key(folder: str, key: str, content: Callable[[], Iterable[bytes]]) -> None:
    """Write the chunks from ``content()`` so that listing ``folder`` returns ``key`` unchanged."""
    try:
        _write_chunks(join_location(folder, key), content())
    except OSError:
        if folder.startswith(_OBJECT_STORES):
            raise
        _write_chunks(_resolve_path_conflicts(folder, key), content())
