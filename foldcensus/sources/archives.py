"""Extract gzipped structure files from tar archives."""

import gzip
import hashlib
import io
import tarfile
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, unix_micros, when

from foldcensus.conventions import INPUT_SUFFIX
from foldcensus.filesystem import open_stream
from foldcensus.functions.numbers import sum_or_zero
from foldcensus.runtime import map_rows, compute_task_count
from foldcensus.sources.files import list_files

ARCHIVE_KEY = ("organism", "archive_id", "archive_name")
MEMBER_KEY = (*ARCHIVE_KEY, "member_no")
BYTES_PER_TASK = 256 << 20

_MEMBER_SUFFIX = f"{INPUT_SUFFIX}.gz"
_READ_AHEAD_BYTES = 8 << 20
_CHUNK_BYTES = 256 << 10
_MEMBER_SCHEMA = (
    "organism string, archive_id bigint, archive_name string, member_no bigint, "
    "member_name string, object_key string, n_bytes bigint, content_md5 string, "
    "reject_reason string, gzipped binary"
)


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a corrupt header, which ``tarfile`` would treat as the end of the archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError:
            raise
        except (tarfile.HeaderError, ValueError) as error:
            raise tarfile.ReadError(str(error)) from error


def list_archives(datasets: DataFrame, folder: str) -> DataFrame:
    """List the ``.tar`` files in each dataset's folder, with modification time as ``archive_id``."""
    tar_files = list_files(datasets, folder).filter(col("key").endswith(".tar"))
    return tar_files.select(
        "organism",
        unix_micros("modified_at").alias("archive_id"),
        col("key").alias("archive_name"),
        "path",
        "size_bytes",
    )


def _read_member(archive: tarfile.TarFile, header: tarfile.TarInfo) -> dict:
    name = header.name.encode(errors="replace").decode()
    if name != header.name:
        return {"member_name": name, "reject_reason": "undecodable_name"}
    if name.startswith("/") or ".." in name.split("/"):
        return {"member_name": name, "reject_reason": "unsafe_name"}
    return {
        "member_name": name,
        "object_key": name.removeprefix("./").removesuffix(".gz"),
        "gzipped": archive.extractfile(header).read(),
    }


def _iter_members(stream: BinaryIO) -> Iterator[dict]:
    """Yield one row per ``.pdb.gz`` member, followed by a status row for the archive."""
    reject_reason = "not_a_tar"
    try:
        with tarfile.open(
            None, "r|", stream, tarinfo=_StrictTarInfo, encoding="utf-8"
        ) as archive:
            reject_reason = "cut_off"
            for member_no, header in enumerate(iter(archive.next, None)):
                # tarfile would otherwise keep every header it has read in memory.
                archive.members.clear()
                if header.isreg() and header.name.endswith(_MEMBER_SUFFIX):
                    yield {"member_no": member_no, **_read_member(archive, header)}
    except tarfile.TarError:
        yield {"reject_reason": reject_reason}
    else:
        yield {}


def _unpack_archives(archives: Iterator[dict]) -> Iterator[dict]:
    for row in archives:
        archive_key = {name: row[name] for name in ARCHIVE_KEY}
        if "path" in row:
            stream = open_stream(row["path"], _READ_AHEAD_BYTES)
        elif row["content"] is not None:
            stream = io.BytesIO(row["content"])
        else:
            yield {**archive_key, "reject_reason": "no_content"}
            continue
        with stream:
            yield from (archive_key | member for member in _iter_members(stream))


def gunzipped(gzipped: bytes) -> Iterator[bytes]:
    """Decompress a member in chunks, so its uncompressed content never has to fit in memory."""
    with gzip.open(io.BytesIO(gzipped)) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk


def _inspect_gzip(gzipped: bytes) -> dict:
    checksum, n_bytes = hashlib.md5(), 0
    with suppress(gzip.BadGzipFile, EOFError, zlib.error):
        for chunk in gunzipped(gzipped):
            checksum.update(chunk)
            n_bytes += len(chunk)
        if gzipped:
            return {"n_bytes": n_bytes, "content_md5": checksum.hexdigest()}
    return {"reject_reason": "bad_gzip", "gzipped": None}


def _verify_members(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        yield row if row.get("gzipped") is None else row | _inspect_gzip(row["gzipped"])


def _read_members_from_paths(archives: DataFrame) -> DataFrame:
    return map_rows(
        archives, lambda rows: _verify_members(_unpack_archives(rows)), _MEMBER_SCHEMA
    )


def read_members(
    archives: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Extract and validate the members of archives given by ``content`` or ``path, size_bytes``.

    Returns one row per ``.pdb.gz`` member, still compressed, and one status row per archive with a
    null ``member_no``. Either may have a ``reject_reason``; corrupt data does not fail the job.

    A tar file must be read sequentially, so one task streams each archive and validates its
    members. Only members of archives larger than ``bytes_per_task`` are shuffled, to parallelize
    decompression.
    """
    if "path" not in archives.columns:
        return _read_members_from_paths(archives)
    size = col("size_bytes")
    spark = archives.sparkSession
    is_large = size > bytes_per_task
    small_bytes, large_bytes, n_large = archives.agg(
        sum_or_zero(when(~is_large, size)),
        F.sum(when(is_large, size)),
        count_if(is_large),
    ).first()
    small_archives = archives.filter(~is_large).repartition(
        compute_task_count(spark, small_bytes, bytes_per_task)
    )
    if not n_large:
        return _read_members_from_paths(small_archives)
    members = map_rows(
        archives.filter(is_large).repartition(n_large), _unpack_archives, _MEMBER_SCHEMA
    )
    shuffled_members = members.repartition(
        compute_task_count(spark, large_bytes, bytes_per_task), *MEMBER_KEY
    )
    return _read_members_from_paths(small_archives).union(
        map_rows(shuffled_members, _verify_members, _MEMBER_SCHEMA)
    )


def get_latest_members(members: DataFrame) -> DataFrame:
    """Return the latest valid member per dataset and object key.

    The newest archive takes precedence, then the last occurrence within that archive.
    """
    candidate = struct(
        "archive_id", "archive_name", "member_no", "n_bytes", "content_md5"
    )
    return (
        members.filter(col("content_md5").isNotNull())
        .groupBy("organism", "object_key")
        .agg(F.max(candidate).alias("winner"))
        .select("organism", "object_key", "winner.*")
    )
