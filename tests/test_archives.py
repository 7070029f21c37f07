"""Tests for archive ingestion, using synthetic archives, several of them deliberately corrupt."""

import gzip
import hashlib
import io
import tarfile
import zlib
from contextlib import suppress
from statistics import fmean, pstdev

import pyarrow.parquet as pq
import pytest

from foldcensus.plans import load
from foldcensus.queries.annotation import (
    archive_rejects,
    load_annotate_validate,
    load_dataset_archives,
)
from foldcensus.sources.archives import gunzipped, list_archives, read_members
from foldcensus.sources.files import create_datasets_df
from foldcensus.sources.tables import SCHEMAS
from tests.builders import START_TIME, gz, read_tree, collect_sorted_rows, tar


def archives(spark, contents: dict[int, bytes | None]):
    rows = [
        (archive_id, "a", f"{archive_id}.tar", START_TIME, data)
        for archive_id, data in contents.items()
    ]
    return spark.createDataFrame(rows, SCHEMAS["source_archives"])


def extract_archives_sequentially(
    data_dir: str,
) -> dict[tuple[str, str], tuple[int, bytes]]:
    objects = {}
    table = pq.read_table(f"{data_dir}/source_archives.parquet").sort_by("archive_id")
    for row in table.to_pylist():
        content = io.BytesIO(row["content"] or b"")
        with suppress(tarfile.TarError), tarfile.open(
            fileobj=content, mode="r:"
        ) as archive:
            for member in archive:
                if member.isfile() and member.name.endswith(".pdb.gz"):
                    key = row["organism"], member.name.removeprefix("./")[:-3]
                    with suppress(OSError, EOFError, zlib.error):
                        data = gzip.decompress(archive.extractfile(member).read())
                        objects[key] = row["archive_id"], data
    return objects


def test_corrupt_members_are_rejected_and_valid_members_are_loaded(
    spark, folders, tmp_path
):
    members = [
        ("./kept.pdb.gz", gz("first")),
        ("kept.pdb.gz", gz("later")),
        ("sub/é empty.pdb.gz", gz("")),
        *((name, gz("no")) for name in ("x.cif.gz", "X.PDB.GZ", "x.pdb")),
        ("link.pdb.gz", None),
        *(
            (name, gz("no"))
            for name in ("/abs.pdb.gz", "a/../up.pdb.gz", "\udcff.pdb.gz")
        ),
        ("nothing.pdb.gz", b""),
    ]
    two_member_tar = tar([("whole.pdb.gz", gz("whole")), ("cut.pdb.gz", gz("cut"))])
    contents = {
        1: tar(members),
        2: tar([("kept.pdb.gz", gz("newer but broken")[:-4])]),
        3: two_member_tar[: 3 * 512 + 5],
        4: two_member_tar[: 512 + len(gz("whole"))],
        5: two_member_tar[: 2 * 512 + 100],
        6: None,
        7: b"<html>not found</html>" * 99,
        8: tar([]),
    }
    loaded_df = load.load_archives(archives(spark, contents), folders)
    assert read_tree(tmp_path / "inputs") == {
        "a/kept.pdb": "later",
        "a/sub/é empty.pdb": "",
        "a/whole.pdb": "whole",
    }
    assert collect_sorted_rows(loaded_df, "archive_id", "n_bytes") == [
        (1, 0),
        (1, 5),
        (5, 5),
    ]
    ledger_df = folders.table(spark, load.LEDGER).read()
    assert ledger_df.filter("object_key = 'whole.pdb' AND n_bytes = 5").count() == 3
    assert collect_sorted_rows(
        ledger_df.dropna(subset="reject_reason"), "archive_id", "reject_reason"
    ) == [
        *[
            (1, "bad_gzip"),
            (1, "undecodable_name"),
            (1, "unsafe_name"),
            (1, "unsafe_name"),
        ],
        *[(2, "bad_gzip"), (3, "cut_off"), (4, "cut_off"), (5, "cut_off")],
        *[(6, "no_content"), (7, "not_a_tar")],
    ]


def test_restart_skips_loaded_archives_and_keeps_newer_files(spark, folders, tmp_path):
    load.load_archives(archives(spark, {2: tar([("p.pdb.gz", gz("new"))])}), folders)
    restart_contents = {
        1: tar([("p.pdb.gz", gz("old")), ("q.pdb.gz", gz("only"))]),
        2: tar([("p.pdb.gz", gz("would show that the archive was read again"))]),
    }
    for _ in range(2):
        loaded_df = load.load_archives(archives(spark, restart_contents), folders)
        assert collect_sorted_rows(loaded_df, "object_key", "archive_id") == [
            ("p.pdb", 2),
            ("q.pdb", 1),
        ]
        assert read_tree(tmp_path / "inputs/a") == {"p.pdb": "new", "q.pdb": "only"}
    assert folders.table(spark, load.LEDGER).version == 2


def test_restart_reloads_archive_after_failed_write(
    spark, folders, tmp_path, monkeypatch
):
    archives_df = archives(spark, {1: tar([("p.pdb.gz", gz("text"))])})
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(load, "write_objects", None)
        load.load_archives(archives_df, folders)
    load.load_archives(archives_df, folders)
    assert read_tree(tmp_path / "inputs") == {"a/p.pdb": "text"}


def test_load_matches_sequential_extraction(spark, sample_tables, tmp_path):
    expected = extract_archives_sequentially(sample_tables)
    assert set(
        collect_sorted_rows(load_dataset_archives(spark, sample_tables, str(tmp_path)))
    ) == {
        (*key, archive_id, len(data), hashlib.md5(data).hexdigest())
        for key, (archive_id, data) in expected.items()
    }
    expected_files = {
        "/".join(key): data.decode() for key, (_, data) in expected.items()
    }
    assert read_tree(tmp_path / "inputs") == expected_files


def test_only_members_of_large_archives_are_shuffled(spark, tmp_path, capsys):
    contents = {
        n: tar((f"{n}-{i}.pdb.gz", gz(str(i))) for i in range(n)) for n in (1, 40)
    }
    unshuffled_df = read_members(archives(spark, contents))
    unshuffled_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    for archive_id, content in contents.items():
        (tmp_path / f"{archive_id}.tar").write_bytes(content)
    shuffled_df = read_members(
        list_archives(create_datasets_df(spark, ["a"]), str(tmp_path)), 20_000
    )
    assert collect_sorted_rows(shuffled_df.drop("archive_id")) == collect_sorted_rows(
        unshuffled_df.drop("archive_id")
    )


def test_member_is_decompressed_in_chunks():
    chunk_sizes = [len(chunk) for chunk in gunzipped(gz(bytes(20 << 20)))]
    assert sum(chunk_sizes) == 20 << 20
    assert max(chunk_sizes) <= 1 << 20


def test_rejects_can_be_listed_before_loading(spark, awkward_tables):
    assert collect_sorted_rows(archive_rejects(spark, awkward_tables)) == [
        ("", 2, "b.tar", None, None, "no_content"),
        ("alpha", 3, "c.tar", 0, "p1.pdb.gz", "bad_gzip"),
    ]


def compute_expected_totals(texts: list[str]) -> tuple:
    complete_texts = [text for text in texts if "\nEND" in "\n" + text]
    hits = [
        [line for line in text.split("\n") if line[:4] == "ATOM"][49::50]
        for text in complete_texts
    ]
    scores = [
        [float(hit[60:66]) for hit in file_hits if hit[60:66].strip(" *")]
        for file_hits in hits
    ]
    means = [fmean(file_scores) for file_scores in scores if file_scores]
    verdict = "complete" if all(hits) else "needs_recheck"
    return (
        len(texts),
        len(texts) - len(complete_texts),
        sum(map(bool, hits)),
        fmean(means) if means else None,
        pstdev(means) if means else None,
        verdict if complete_texts == texts else "missing_segments",
    )


def test_end_to_end_totals_match_python_reference(spark, data_dir):
    organisms = pq.read_table(f"{data_dir}/source_archives.parquet")[
        "organism"
    ].to_pylist()
    texts = {organism: [] for organism in organisms}
    for (organism, _), (_, data) in extract_archives_sequentially(data_dir).items():
        texts[organism].append(data.decode())
    result = {
        row[0]: row[1:] for row in load_annotate_validate(spark, data_dir).collect()
    }
    assert result == {
        name: pytest.approx(compute_expected_totals(texts[name])) for name in texts
    }
