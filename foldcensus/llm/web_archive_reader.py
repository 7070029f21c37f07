"""Read ZIP-packaged web archives (WACZ) in place, without extracting them.

A package stores its WARC files without ZIP compression, alongside a CDXJ index of their records.
Together, the ZIP central directory and the index give each record's byte range in the package. The
index is loaded as a DataFrame that can be filtered, and any number of tasks can then read the
selected ranges of a single package in parallel.
"""

import json
from collections.abc import Iterator
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, col, collect_set, floor, sort_array, struct

from foldcensus.filesystem import open_file
from foldcensus.llm import zip_directory
from foldcensus.llm.steps import stored
from foldcensus.llm.warc_records import (
    PAGE_ID_FIELD,
    as_stream,
    decode_records,
    extract_payload,
)
from foldcensus.llm.zip_directory import (
    GZIP,
    STORED,
    CorruptArchiveError,
    ZipMember,
    read_byte_range,
    decompress_chunks,
)
from foldcensus.operators.joins import skew_join
from foldcensus.runtime import map_rows, compute_task_count

STRIPE_BYTES = 2 << 20

_STRIPES_PER_TASK = 64
_PACKAGES_PER_TASK = 16
_INDEX_SCHEMA = "location string, member string, offset long, length long, url string, damage string"
_RECORDS_SCHEMA = (
    "location string, record_id string, record_type string, url string, captured_at string, "
    "page_id long, refers_to_record string, payload binary, damage string"
)


def _capture_corruption(
    location: str, rows: Iterator[dict], strict: bool
) -> Iterator[dict]:
    """Add ``location`` to each row. On corruption, raise if ``strict`` or end with an error row."""
    try:
        for row in rows:
            yield row | {"location": location}
    except (ValueError, KeyError) as error:
        if strict:
            raise CorruptArchiveError(f"{location}: {error}") from error
        yield {"location": location, "damage": str(error)}


def _parse_index_lines(file: pa.NativeFile, index: ZipMember) -> Iterator[dict]:
    chunks = zip_directory.content(file, index)
    for line in as_stream(
        decompress_chunks(chunks, GZIP) if index.name.endswith(".gz") else chunks
    ):
        parts = line.split(b" ", 2)
        if len(parts) == 3 and parts[2].startswith(b"{") and not line.startswith(b"!"):
            yield json.loads(parts[2])


def _list_record_ranges(file: pa.NativeFile) -> Iterator[dict]:
    members = list(zip_directory.members(file))
    warcs = [
        member for member in members if member.name.endswith((".warc", ".warc.gz"))
    ]
    if any(member.method != STORED for member in warcs):
        raise CorruptArchiveError("WARC members must be stored, not compressed by ZIP")
    by_name = {
        name: member
        for member in warcs
        for name in (basename(member.name), member.name)
    }
    unindexed = dict.fromkeys(warcs)
    for index in (
        m for m in members if m.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ):
        for entry in _parse_index_lines(file, index):
            member = by_name[entry["filename"]]
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not 0 <= offset <= offset + length <= member.length:
                raise CorruptArchiveError(f"the index points outside {member.name}")
            unindexed.pop(member, None)
            byte_range = {"offset": member.offset + offset, "length": length}
            yield byte_range | {"member": member.name, "url": entry.get("url")}
    for member in unindexed:
        yield {"member": member.name, "offset": member.offset, "length": member.length}


def read_index(packages: DataFrame, strict: bool = True) -> DataFrame:
    """Return ``member, offset, length, url`` for the indexed records at each package ``location``.

    An unindexed WARC member is returned as a single range with a null ``url``. Null locations are
    skipped and duplicates are read once. A corrupt package fails the job with an error naming it;
    if ``strict`` is false, it yields the ranges found so far plus one row with the error in
    ``damage``. A file that cannot be opened always fails the task, because the storage error may
    be transient and a retry may succeed.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with open_file(row["location"]) as file:
                yield from _capture_corruption(
                    row["location"], _list_record_ranges(file), strict
                )

    locations = stored(packages.select("location").dropna().distinct())
    n_tasks = compute_task_count(
        packages.sparkSession, locations.count(), _PACKAGES_PER_TASK
    )
    return map_rows(
        locations.repartition(n_tasks), read_partition, _INDEX_SCHEMA, rows_at_once=4096
    )


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    page_id = fields.get(PAGE_ID_FIELD.lower())
    url = fields.get("warc-target-uri")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": url and url.strip("<>"),
        "captured_at": fields.get("warc-date"),
        "page_id": int(page_id) if page_id else None,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": extract_payload(fields, block),
    }


def _read_record_ranges(
    file: pa.NativeFile, ranges: list[dict], stripe_bytes: int
) -> Iterator[Iterator[dict]]:
    """Fetch a stripe in a single read, streaming only ranges that extend far beyond it."""
    base = ranges[0]["offset"]
    end = max(entry["offset"] + entry["length"] for entry in ranges)
    buffer = file.read_at(min(end - base, 2 * stripe_bytes), base)
    for entry in ranges:
        start = entry["offset"] - base
        length = entry["length"]
        if start + length <= len(buffer):
            chunks = [buffer[start : start + length]]
        else:
            chunks = read_byte_range(file, entry["offset"], length)
        stream = as_stream(
            decompress_chunks(chunks, GZIP) if entry["gzipped"] else chunks
        )
        yield (_parse_record(*record) for record in decode_records(stream))


def read_records(
    index: DataFrame, stripe_bytes: int = STRIPE_BYTES, strict: bool = True
) -> DataFrame:
    """Read the records, including ``payload``, for the given rows of :func:`read_index`.

    Ranges that start in the same ``stripe_bytes`` stripe of a package are fetched together, and
    duplicate ranges are read once. A corrupt record fails the job; if ``strict`` is false, only the
    rest of its range is skipped and a row with the error in ``damage`` is emitted. Error rows from
    the index are passed through.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            if row["damage"] is not None:
                yield row
                continue
            with open_file(row["location"]) as file:
                for records in _read_record_ranges(file, row["ranges"], stripe_bytes):
                    yield from _capture_corruption(row["location"], records, strict)

    entry = struct("offset", "length", col("member").endswith(".gz").alias("gzipped"))
    stripe = floor(col("offset") / stripe_bytes).alias("stripe")
    ranges = sort_array(collect_set(entry)).alias("ranges")
    stripes = stored(index.groupBy("location", "damage", stripe).agg(ranges))
    n_tasks = compute_task_count(index.sparkSession, stripes.count(), _STRIPES_PER_TASK)
    return map_rows(stripes.repartition(n_tasks), read_partition, _RECORDS_SCHEMA)


def resolve_revisits(
    records: DataFrame, inherited: tuple[str, ...] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``inherited`` columns from the response it references.

    ``refers_to`` is set to that response's ``page_id``. All these columns are null if the response
    is missing from ``records``. Other record types get a null ``refers_to``.
    """
    original = any_value(struct("page_id", *inherited))
    originals = (
        records.filter(col("record_type") == "response")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(original.alias("original"))
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    inherited_cols = {name: col("original")[name] for name in inherited}
    revisits = (
        skew_join(records.filter(is_revisit), originals, ["refers_to_record"], "left")
        .withColumns(inherited_cols | {"refers_to": col("original.page_id")})
        .drop("original")
    )
    return records.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)
