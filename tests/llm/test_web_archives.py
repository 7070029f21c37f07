"""The pages and the damaged archives here are made up for the tests."""

import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from foldcensus.llm import zip_directory
from foldcensus.llm.warc_records import encode_record, extract_payload
from foldcensus.llm.web_archive_reader import read_index, read_records, resolve_revisits
from foldcensus.llm.web_archive_writer import write_packages
from foldcensus.llm.zip_directory import GZIP, CorruptArchiveError, decompress_chunks
from tests.llm.corpus import sort_rows, generate_text, with_conflicting_columns

ADVERSARIAL_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06" * 40
PAGES = [
    *(
        (i, f"https://www.example.com/{i}", f"<p>{generate_text(i % 10, 200)}</p>")
        for i in range(40)
    ),
    *((i, "http://example.org/small", "x" * 999) for i in (50, 51)),
    *((i, "http://example.org/wide", "é" * 500) for i in (52, 53)),
    (60, "http://example.org/a b\r\nWARC-Type: evil", ADVERSARIAL_PAYLOAD),
    (None, None, ADVERSARIAL_PAYLOAD),
    (61, "", None),
    (62, "!odd", ""),
    *[(63, "http://example.org/long", generate_text(63, 300_000))] * 2,
]


def pages(spark, rows=PAGES):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def build_zip(files: dict[str, bytes], comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, content in files.items():
            compression = (
                zipfile.ZIP_STORED if ".warc" in name else zipfile.ZIP_DEFLATED
            )
            archive.writestr(name, content, compression)
    return buffer.getvalue()


def extract_zip(archive: bytes) -> dict[str, bytes]:
    file = pa.BufferReader(archive)
    return {
        m.name: b"".join(zip_directory.content(file, m))
        for m in zip_directory.members(file)
    }


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 10])
def test_reads_members_from_standard_and_zip64_directories(monkeypatch, zip64_from):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    files = {
        "a.warc": b"stored" * 9,
        "empty": b"",
        "größe/b": bytes(3_000_000),
        "c.warc": b"x",
    }
    archive = build_zip(files, comment=b"PK\x05\x06" + bytes(30))
    assert (b"PK\x06\x06" in archive) == (zip64_from == 10)
    assert extract_zip(archive) == files


def test_reads_zip64_member_count_and_empty_archive():
    assert (
        len(extract_zip(build_zip({f"{i}.warc": b"" for i in range(66_000)}))) == 66_000
    )
    assert extract_zip(build_zip({})) == {}


def test_reads_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.wacz", "wb") as sparse_file:
        sparse_file.seek(2**32)
        with zipfile.ZipFile(sparse_file, "w") as archive:
            archive.writestr("far.warc", b"far away")
    with pa.OSFile(sparse_file.name) as file:
        (member,) = zip_directory.members(file)
        assert member.offset > 2**32
        assert b"".join(zip_directory.content(file, member)) == b"far away"


@pytest.mark.parametrize(
    "header, body, payload",
    [
        (
            b"Transfer-Encoding: chunked",
            b"3;x=y\r\na\r\n\r\n1\r\nb\r\n0\r\n\r\n",
            b"a\r\nb",
        ),
        (
            b"transfer-encoding:CHUNKED",
            b"A\n0123456789\n0\nTrailer: x\n\n",
            b"0123456789",
        ),
        (
            b"Transfer-Encoding: chunked",
            b"face\r\njoined before",
            b"face\r\njoined before",
        ),
        (b"X-Transfer-Encoding: chunked", b"0\r\n\r\n", b"0\r\n\r\n"),
    ],
)
def test_extract_payload_decodes_chunked_transfer_encoding(header, body, payload):
    block = b"HTTP/1.1 200 OK\r\n" + header + b"\r\n\r\n" + body
    assert extract_payload({"content-type": "application/http"}, block) == payload


def test_non_strict_mode_isolates_corrupt_records_and_packages(spark, tmp_path):
    valid_record = gzip.compress(encode_record({"WARC-Type": "resource"}, b"whole"))
    entries = (
        {"offset": i * len(valid_record), "length": len(valid_record)} for i in range(3)
    )
    index = "\n".join(
        f"key 2024 {json.dumps(e | {'filename': 'a.warc.gz'})}" for e in entries
    )
    package = build_zip(
        {
            "index.cdx": index.encode(),
            "a.warc.gz": valid_record + bytes(len(valid_record)) + valid_record,
        }
    )
    contents = {
        tmp_path / "scratched.wacz": package,
        tmp_path / "cut.wacz": package[:-9],
    }
    for path, content in contents.items():
        path.write_bytes(content)
    packages_df = spark.createDataFrame(
        [(str(path),) for path in contents], "location string"
    )
    rows = read_records(read_index(packages_df, strict=False), strict=False).collect()
    assert [row.payload for row in rows if not row.damage] == [b"whole"] * 2
    assert sorted(row.location for row in rows if row.damage) == sorted(
        map(str, contents)
    )


@pytest.mark.parametrize("damage", [lambda a: b"", lambda a: a[:-5], lambda a: a[40:]])
def test_raises_on_corrupt_zip(damage):
    with pytest.raises(CorruptArchiveError):
        extract_zip(damage(build_zip({"a.warc": bytes(100)})))


def test_raises_on_truncated_record():
    with pytest.raises(CorruptArchiveError):
        list(decompress_chunks([gzip.compress(bytes(1000))[:-3]], GZIP))


def test_round_trip_preserves_pages(spark, tmp_path):
    packages_df = write_packages(pages(spark), str(tmp_path), package_records=7)
    records_df = read_records(read_index(packages_df), stripe_bytes=2000)
    assert records_df.filter(
        "record_type = 'revisit' AND length(payload) > 0"
    ).isEmpty()
    revisit_targets = {i: 30 + i % 10 for i in range(30)} | {52: 53, None: 60}
    expected = [
        (
            i,
            (html or "").encode(),
            "revisit" if i in revisit_targets else "response",
            revisit_targets.get(i),
        )
        for i, _, html in PAGES
    ]
    result_df = resolve_revisits(records_df).select(
        "page_id", "payload", "record_type", "refers_to"
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_packages_are_valid_zip_files_and_writes_are_idempotent(spark, tmp_path):
    def write_and_read_packages() -> dict:
        write_packages(pages(spark), str(tmp_path), datetime(2024, 1, 1, tzinfo=UTC))
        return {path: path.read_bytes() for path in tmp_path.iterdir()}

    packages = write_and_read_packages()
    assert write_and_read_packages() == packages
    for path in packages:
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                checksum = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{checksum}"


def test_reads_only_requested_ranges_from_third_party_package(
    spark, tmp_path, monkeypatch
):
    def build_record(body: bytes) -> bytes:
        header = f"WARC/1.0\r\nwarc-type: resource\r\nX: a\r\n b\r\nCONTENT-LENGTH: {len(body)}"
        return header.encode() + b"\r\n\r\n" + body + b"\r\n\r\n"

    requested_record = gzip.compress(build_record(b"wanted"))
    entries = [("broken", 0, 50), ("wanted", 50, len(requested_record))]
    index = '!meta 0 {"format": "cdxj"}\n' + "".join(
        f'key 2024 {{"url": "{url}", "offset": "{offset}", "length": "{length}", "filename": "a.warc.gz"}}\n'
        for url, offset, length in entries
    )
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    files = {
        "indexes/index.cdx.gz": gzip.compress(index.encode()),
        "archive/a.warc.gz": bytes(50) + requested_record,
        "archive/unindexed.warc": build_record(b"one") + build_record(b"two"),
    }
    (tmp_path / "other.wacz").write_bytes(build_zip(files))
    locations = [(str(tmp_path / "other.wacz"),)] * 2 + [(None,)]
    ranges_df = read_index(spark.createDataFrame(locations, "location string"))
    records = read_records(ranges_df.filter("url IS DISTINCT FROM 'broken'")).collect()
    assert sorted(row.payload for row in records) == [b"one", b"two", b"wanted"]
    with pytest.raises(Exception, match="other.wacz"):
        read_records(ranges_df).collect()
