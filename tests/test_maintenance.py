"""Tests for jobs that derive files from stored results. All test data is synthetic."""

import json

from foldcensus.queries.families import apply_library_update
from foldcensus.queries.structures import extract_domain_structures
from foldcensus.queries.validation import repair_published_outputs
from tests.builders import (
    at,
    make_atom_line,
    make_hit,
    read_tree,
    collect_sorted_rows,
    write_tables,
)

SEARCH_HEADER = (
    "query\tchopping\tdom_plddt\temb_rank\ttarget_id\temb_score\tmax_tm\tmetadata\n"
)


def segment(segment_id: int, filename: str, **overrides) -> dict:
    required_fields = {"segment_id": segment_id, "organism": "a", "written_at": at(0)}
    return {**required_fields, "filename": filename, **overrides}


def test_repair_rebuilds_only_missing_outputs_with_up_to_date_sources(
    spark, folders, tmp_path
):
    sizes = {
        "in/p.pdb": 9,
        "out/p.parsed": 0,
        "in/whole.pdb": 9,
        "out/whole_segment.tsv": 9,
    }
    objects = [
        {"path": f"s3a://{key}", "size_bytes": size, "modified_at": at(0)}
        for key, size in sizes.items()
    ]
    objects.append(
        {"path": "s3a://in/changed.pdb", "size_bytes": 9, "modified_at": at(1)}
    )
    data_dir = write_tables(
        tmp_path / "data",
        dataset_configs=[
            {"organism": "a", "input_bucket": "in", "output_bucket": "out"}
        ],
        bucket_objects=objects,
        search_hits=[
            make_hit(2, "p_merizo_1", dom_plddt=80.0),
            make_hit(1, "p_merizo_2", metadata="cut\n"),
        ],
        segment_rows=[
            segment(1, "p", nres=1),
            segment(2, "p", nres=70),
            segment(3, "changed"),
        ],
    )
    for _ in range(2):
        repair_published_outputs(spark, data_dir, str(tmp_path))
        assert read_tree(tmp_path / "outputs/a") == {
            "p_segment.tsv": "filename\tnres\tnres_dom\tndom\tchopping\truntime_s\np\t70\t\t\t\t\n",
            "p_search.tsv": f"{SEARCH_HEADER}p_merizo_2\t\t\t\t\t\t\tcut \n"
            'p_merizo_1\t\t80.0\t\t\t\t\t"{""cath"": ""X""}"\n',
            "p.parsed": "#p Results. mean plddt: 80.0\ncath_id,count\nX,1",
        }
    assert collect_sorted_rows(folders.table(spark, "inputs_to_rerun").read()) == [
        ("a", "changed")
    ]


def test_library_update_is_incremental_and_idempotent(spark, folders, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        prior_stats=[],
        domain_library=[
            {"target_id": "same", "cath": "X"},
            {"target_id": "moved", "cath": 'N"ew'},
        ],
        search_hits=[
            make_hit(0, "p", target_id="moved", metadata='{"cath": "X", "res": "2.0"}'),
            make_hit(
                1, "p", target_id="moved", metadata='{"n": {"cath": 1}, "cath": null} '
            ),
            make_hit(2, "p", target_id="gone", metadata="[]"),
            make_hit(3, "untouched", target_id="same"),
            make_hit(4, "emptied", target_id="gone"),
        ],
    )
    for n_affected in (2, 0):
        assert (
            apply_library_update(spark, data_dir, str(tmp_path)).count() == n_affected
        )
        stored_hits = folders.table(spark, "hits").read().orderBy("hit_id").collect()
        assert [json.loads(row.metadata) for row in stored_hits] == [
            {"cath": 'N"ew', "res": "2.0"},
            {"n": {"cath": 1}, "cath": 'N"ew'},
            [],
            {"cath": "X"},
        ]
        assert set(read_tree(tmp_path / "outputs/a")) == {"p.parsed", "p_search.tsv"}
        summary = read_tree(tmp_path / "summaries")["a_cath_summary.csv"]
        assert summary == 'cath_code,count\n"N""ew",2\nX,1'
        outdated_keys = collect_sorted_rows(
            folders.table(spark, "outdated_outputs").read(), "object_key"
        )
        assert outdated_keys == [("emptied.parsed",), ("emptied_search.tsv",)]


def test_writes_one_file_per_domain_when_basenames_collide(spark, folders, tmp_path):
    lines = [make_atom_line(residue_no, 50) for residue_no in (1, 2, 3)]
    files = [
        {
            "path": f"s3a://in/{folder}/p.pdb",
            "organism": "a",
            "content": "\n".join(lines),
        }
        for folder in "xy"
    ]
    segments = [segment(1, "p", chopping="3-3_1-1,9-5,7-8")]
    data_dir = write_tables(
        tmp_path / "data", structure_files=files, segment_rows=segments
    )
    extract_domain_structures(spark, data_dir, str(tmp_path))
    domain_contents = list(read_tree(tmp_path / "domains/a").values())
    assert domain_contents == [f"{lines[0]}\n{lines[2]}\nEND\n"] * 2
    rejects = collect_sorted_rows(
        folders.table(spark, "rejected_pieces").read(), "domain_no", "reject_reason"
    )
    assert set(rejects) == {(2, "bad_ranges"), (3, "no_atoms")}
