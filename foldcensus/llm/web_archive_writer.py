"""Write pages as ZIP-packaged web archives (WACZ), deduplicating large payloads."""

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha1, struct, unhex, when

from foldcensus.filesystem import qualify_uri, replacing
from foldcensus.llm.columns import digest
from foldcensus.llm.steps import stored
from foldcensus.llm.warc_records import PAGE_ID_FIELD, encode_record
from foldcensus.operators.joins import skew_join
from foldcensus.runtime import map_rows

MIN_REVISIT_BYTES = 1000
PACKAGE_BYTES = 1 << 30
PACKAGE_RECORDS = 200_000

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_HOST_AND_PATH_PATTERN = re.compile(r"\w+://(?:www\.)?([^/?#]*)/?([^#]*)")


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per page. Revisits reference an ``original`` and have a null ``payload``."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    records = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        F.length(payload).alias("n_bytes"),
        unhex(sha1(payload)).alias("sha1"),
    ).withColumn("record", digest("page_id", "url", "sha1"))
    originals = (
        records.filter(col("n_bytes") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(struct("page_id", "record", "url")).alias("original"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
        .drop("n")
    )
    original_id = col("original.page_id")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    return skew_join(records, originals, ["sha1"], "left").withColumns(
        {
            "payload": when(~is_revisit, col("payload")),
            "original": when(is_revisit, col("original")),
        }
    )


def _target_uri(page: dict) -> str:
    return _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _record_id(page: dict) -> str:
    return f"<{uuid.UUID(bytes=page['record'], version=4).urn}>"


def _payload_digest(page: dict) -> str:
    return f"sha1:{base64.b32encode(page['sha1']).decode()}"


def _serialize_record(page: dict, warc_date: str) -> bytes:
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": _payload_digest(page),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
        }
    block = _HTTP_HEADER_TEMPLATE.format(page["n_bytes"]).encode() + (
        page["payload"] or b""
    )
    return gzip.compress(encode_record(fields, block), compresslevel=4, mtime=0)


def _format_index_line(page: dict, warc_date: str, offset: int, length: int) -> str:
    """Format a CDXJ line, keyed by the SURT-style URL (host labels reversed)."""
    url = _target_uri(page)
    parts = _HOST_AND_PATH_PATTERN.match(url.lower())
    key = (
        f"{','.join(reversed(parts[1].split('.')))})/{parts[2]}"
        if parts
        else url.lower()
    )
    entry = {
        "url": url,
        "mime": "warc/revisit" if page["original"] else "text/html",
        "status": 200,
        "digest": _payload_digest(page),
        "offset": offset,
        "length": length,
        "filename": _WARC_NAME,
    }
    # Escape "!", since a line that starts with it would be parsed as a comment.
    return f"{key.replace('!', '%21')} {re.sub('[^0-9]', '', warc_date)} {json.dumps(entry)}\n"


def _resource_descriptor(path: str, sha256: str, n_bytes: int) -> dict:
    name = path.rpartition("/")[2]
    return {"name": name, "path": path, "hash": f"sha256:{sha256}", "bytes": n_bytes}


def _fill_package(
    package: zipfile.ZipFile,
    pages: Iterator[dict],
    warc_date: str,
    max_bytes: int,
    max_records: int,
) -> int:
    """Write pages until the byte or record limit is reached, and return the number written."""
    index = []
    page_lines = [json.dumps({"format": "json-pages-1.0", "id": "pages"})]
    warc_path = f"archive/{_WARC_NAME}"
    checksum = hashlib.sha256()
    n_bytes = 0
    with package.open(zipfile.ZipInfo(warc_path), "w", force_zip64=True) as warc:
        for page in pages:
            record = _serialize_record(page, warc_date)
            index.append(_format_index_line(page, warc_date, n_bytes, len(record)))
            page_lines.append(json.dumps({"url": _target_uri(page), "ts": warc_date}))
            checksum.update(record)
            n_bytes += warc.write(record)
            if n_bytes >= max_bytes or len(index) >= max_records:
                break
    resources = [_resource_descriptor(warc_path, checksum.hexdigest(), n_bytes)]
    text_files = {
        "indexes/index.cdx": "".join(sorted(index)),
        "pages/pages.jsonl": "\n".join(page_lines),
    }
    for path, text in text_files.items():
        content = text.encode()
        package.writestr(zipfile.ZipInfo(path), content, zipfile.ZIP_DEFLATED)
        resources.append(
            _resource_descriptor(
                path, hashlib.sha256(content).hexdigest(), len(content)
            )
        )
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(manifest))
    return len(index)


def write_packages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = PACKAGE_BYTES,
    package_records: int = PACKAGE_RECORDS,
) -> DataFrame:
    """Write a record per row of ``page_id, url, html``; return ``location, n_records`` per package.

    Among identical payloads of at least ``min_revisit_bytes``, rows with the largest ``page_id``
    are written as responses and the rest as revisits. Null ids sort lowest. Null html becomes an
    empty payload, a missing URL becomes ``about:blank``, and control characters and spaces in URLs
    are percent-encoded. Duplicate rows produce duplicate records. Other columns are ignored.

    Packages are written atomically, and retries are idempotent: a rerun task writes the same bytes
    to the same path. Use the returned DataFrame, not a directory listing, to identify the packages
    from this run.
    """
    output_dir = qualify_uri(output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for seq, first_row in enumerate(rows):
            location = (
                f"{output_dir}/pages-{TaskContext.get().partitionId():06}-{seq:04}.wacz"
            )
            with replacing(location) as file, zipfile.ZipFile(file, "w") as package:
                remaining = chain([first_row], rows)
                n_records = _fill_package(
                    package, remaining, warc_date, package_bytes, package_records
                )
            yield {"location": location, "n_records": n_records}

    records = _plan_records(pages, min_revisit_bytes).sortWithinPartitions("record")
    return stored(map_rows(records, write_partition, "location string, n_records long"))
