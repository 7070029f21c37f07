"""Generators for a complete set of small input tables that cover many edge cases.

All data is synthetic, including the deliberately corrupted JSON, TSV, structure text, archives
and metric scrapes.
"""

import math
from datetime import timedelta
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from foldcensus import conventions
from foldcensus.sources.tables import SCHEMAS
from tests.builders import at, make_atom_line, gz, make_structure, tar

CONFIGS = [
    ("alpha", "alpha-in", "alpha-out", 4),
    ("alpha.k2", "alpha.k2-in", "alpha.k2-out", None),
    ("é/%2F", "shared/in", "shared/out", 0),
    ("007", "both", "both", 2),
    ("", "blank-in", "blank-out", 2),
    ("idle", "idle-in", "idle-out", 2),
    ("trial", "alpha-in", "trial-out", 2),
]
ORGANISMS = ["alpha", "alpha", "alpha", "alpha.k2", "é/%2F", "007", "", "unconfigured"]
PROTEINS = [
    *(
        "NA",
        "007",
        "12e3",
        "a b",
        "x+y%20z",
        "β,1",
        'q"uote',
        "7_search",
        "old.pdb.1",
        "😀",
        "ｚ",
    ),
    *("sub/dir", "_hidden", ".dot", "../up", "", "p1", "P1", "p2", "p3"),
]
FAMILIES = [
    "1.10.8.10",
    "1.1.8.10",
    "1.10.8",
    "1.10.8.10 ",
    "3.40.50.300",
    "2..1.",
    "1.2.3.4.5",
]
METADATA = [
    *(f'{{"cath": "{family}", "res": "1.5"}}' for family in FAMILIES * 5),
    *(None, "", " ", "{}", "null", "12", '"cath"', '["1.10"]', '[{"cath": "1.10"}]'),
    *(
        '{"cath": null}',
        '{"cath": "None"}',
        '{"cath": ""}',
        '{"cath": 1.10}',
        '{"cath": ["1"]}',
    ),
    *(
        '{"CATH": "1.10"}',
        '{"was": {"cath": "9"}}',
        '{"was": {"cath": "9"}, "cath": "1.10.8"}',
    ),
    *(
        '{"cath": "9", "cath": "1.10.8"}',
        '{"cath": "9", "cath": null}',
        '{"cath": "9", "cath": 1}',
    ),
    *(
        '{"c\\u0061th": "\\u03b2"}',
        '{"cath": "a,\\"b\\""}',
        '{"cath": "x\\ny"}',
        ' {"cath":"4"} ',
    ),
    *("{'cath': '1.10'}", '{"cath": "1.1', '{"cath": "1.10"} x', '{"cath": "1.10"}]'),
    *('{"cath": "1"},{"cath": "2"}', '{"cath": "1.10",}', '{"cath": "1.10", "x": NaN}'),
]
CHOPPINGS = [
    *(
        "1-20",
        "5-30_40-60",
        "10-15",
        "0-3",
        "25-25",
        "50-70_1-4",
        "1-10_5-12",
        "007-999999999",
    ),
    *(None, "", "9-3", "5-", "1-2_", "1-2_9-3", "1-1234567890", "1-2\n", "1-2,3-4"),
]
SCORES = [None, math.nan, math.inf, 0.0, 0.5, 0.7, 0.9]
PLDDTS = [
    None,
    math.nan,
    -math.inf,
    0.0,
    -3.0,
    100.0,
    140.0,
    70.0,
    69.9,
    70.1,
    33.33,
    88.8,
]
NUMERIC_CELLS = [
    *("12", "-1.5e1", ".5", "7.", '"80.5"'),
    *("", "nan", "inf", "1e999", " 7", "1d", "0x1p3"),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _shuffle_with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_query_name(rng: Random, protein: str) -> str:
    suffixes = ["", "_merizo_1_merizo_2", "_merizo_1", "_merizo_2", "_merizo_10"]
    return protein + rng.choice(suffixes)


def _generate_hits(rng: Random) -> list[tuple]:
    rows = [
        (
            hit_id,
            rng.choice(ORGANISMS),
            _generate_query_name(rng, rng.choice(PROTEINS)),
            rng.choice(CHOPPINGS),
            rng.choice(PLDDTS),
            0,
            rng.choice([None, *(f"t{n}" for n in range(70))]),
            rng.choice(SCORES),
            rng.choice(SCORES),
            rng.choice(METADATA),
            at(rng.randrange(400_000)),
        )
        for hit_id in range(900)
    ]
    unscored = (
        -1,
        "unscored",
        "p1",
        "1-2",
        None,
        0,
        "t1",
        1.0,
        1.0,
        METADATA[0],
        at(0),
    )
    invalid = (-2, "invalid", "p1", "1-2", 50.0, 0, "t1", 1.0, 1.0, "{", at(0))
    return _shuffle_with_duplicates(rng, [*rows, unscored, invalid])


def _generate_segments(rng: Random) -> list[tuple]:
    rows = [
        (
            segment_id,
            rng.choice([*ORGANISMS, "segments only"]),
            rng.choice([*PROTEINS[3:], "lonely", "alone", "apart"]),
            rng.choice([None, -1, 0, 1, 18, 65, 300]),
            None,
            rng.choice([None, -1, 0, 1, 3]),
            CHOPPINGS[segment_id % len(CHOPPINGS)],
            rng.choice([None, math.nan, -1.0, 0.0, 0.5, 2.0, 900.0]),
            at(rng.randrange(3)),
        )
        for segment_id in range(-20, 200)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _generate_structure_text(rng: Random) -> str:
    plddt_values = [
        "",
        "******",
        "nan",
        "1e999",
        "1e1",
        "+7.",
        "1d",
        "70",
        "69.99",
        "91.25",
        "-2.5",
    ]
    atom_lines = [
        make_atom_line(
            rng.choice([number, number, number, "", "x", -1]),
            rng.choice(plddt_values),
            rng.choice(["ALA", "GLY", " DA", 'é"\\', "A\tB"]),
            rng.choice([" CA ", " CA ", "CA  ", "  CA", " N  ", "CAé "]),
        )[: rng.choice([78] * 8 + [66, 65, 19])]
        for number in range(rng.choice([0, 30, 50, 170, 260]))
    ]
    footer = rng.choice([["END", ""]] * 5 + [["ENDMDL"], [" END"], []])
    return rng.choice(["\n", "\n", "\r\n"]).join([*atom_lines, *footer])


def _generate_structure_files(rng: Random) -> list[tuple]:
    names = [f"{name}.pdb" for name in (*PROTEINS, "other/p1", "x_merizo_1")] + [
        "p1.PDB",
        "p1.cif",
    ]
    files = [
        (f"s3a://{config[1]}/{name}", config[0])
        for config in CONFIGS[:5]
        for name in names
    ]
    files += [("s3a://stray/p1.pdb", "alpha"), ("local/p2.pdb", "unconfigured")]
    return [
        (*file, at(rng.randrange(3)), _generate_structure_text(rng)) for file in files
    ]


def _generate_bucket_objects(rng: Random) -> list[tuple]:
    buckets = sorted({bucket for config in CONFIGS[:5] for bucket in config[1:3]})
    suffixes = [
        ".pdb",
        "_segment.tsv",
        "_search.tsv",
        ".parsed",
        ".PARSED",
        "_search_tsv",
    ]
    rows = [
        (
            f"s3a://{bucket}/{protein}{suffix}",
            rng.choice([0, 5, 9]),
            at(rng.randrange(3)),
        )
        for bucket in [*buckets, "trial-out", "alphaXk2-out", "alpha-out-old"]
        for protein in PROTEINS
        for suffix in suffixes
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    return _shuffle_with_duplicates(rng, rows)


def _tsv(rng: Random, values_by_column: dict[str, list[str]]) -> str | None:
    header = rng.sample(
        list(values_by_column), len(values_by_column) - rng.choice([0, 0, 0, 1])
    )
    header += rng.choice([[], [], [header[0]]])

    def maybe_quote(cell: str) -> str:
        return rng.choice([cell, cell, '"' + cell.replace('"', '""') + '"'])

    lines = ["\t".join(map(maybe_quote, header))]
    for _ in range(rng.randrange(12)):
        row = "\t".join(
            maybe_quote(rng.choice(values_by_column[name])) for name in header
        )
        lines.append(rng.choice([row] * 8 + [row + "\t", "ragged", "", row + "\r"]))
    text = rng.choice(["", "\n"]) + "\n".join(lines) + rng.choice(["", "\n"])
    return rng.choice([text] * 12 + [None, "", "\n"])


def _generate_tool_calls(rng: Random) -> list[tuple]:
    rows = []
    for call_id in rng.sample(range(500), 110):
        proteins = rng.choices(PROTEINS, k=3)
        files, output_proteins = [f"{name}.pdb" for name in proteins], [
            *proteins,
            "uninvited",
        ]
        search_values = {
            "query": [
                _generate_query_name(rng, protein) for protein in output_proteins * 2
            ],
            "target_id": ["t1", "", "NA", '"'],
            "metadata": [text for text in METADATA if text is not None],
            "dom_plddt": NUMERIC_CELLS,
            'ex"tra': ["x", ""],
        }
        counts = ["", "0", "007", "-1", "1.0", "999999999", "1234567890"]
        segment_values = {
            "filename": output_proteins,
            "nres": counts,
            "ndom": counts,
            "runtime_s": NUMERIC_CELLS,
        }
        start = rng.choice([rng.uniform(-100, 9000), 15.0 * rng.randrange(600)])
        duration = rng.choice([None, -5, 0, 0.25, 15, 45, 200, 6000, 1e6, 4e7])
        rows.append(
            (
                call_id,
                call_id // 4,
                rng.choice(ORGANISMS[:-2] + ["new"]),
                rng.choice([0, 0, 1, 3, 4]),
                rng.choice(["node1:9100", "node2:9100", "unmonitored"]),
                at(start),
                None if duration is None else at(start + duration),
                rng.choice([files] * 6 + [[], [None, proteins[0]]]),
                rng.choice([0, 0, 0, 0, 1, 137, None]),
                _tsv(rng, search_values),
                _tsv(rng, segment_values),
            )
        )
    return rows


def _generate_embedding(rng: Random, centroids: np.ndarray) -> list | None:
    centroid = rng.choice(centroids)
    noise = rng.choice([0.0, 0.2, 0.2, 0.5, 0.9])
    vector = [rng.gauss(value, noise) for value in centroid]
    valid = [[scale * value for value in vector] for scale in (0.5, 1, 4)]
    invalid = [
        [bad_value, *vector[1:]] for bad_value in (None, math.nan, math.inf, -math.inf)
    ]
    return rng.choice(
        valid * 12 + invalid + [None, [], [0.0] * 64, vector[1:], [*vector, 1.0]]
    )


def _generate_metric_samples(rng: Random) -> list[tuple]:
    labels_by_metric = {
        conventions.FAILURE_METRIC: [""],
        "other_gauge": [""],
        conventions.CPU_METRIC: [
            *('cpu="0",mode="idle"', 'mode="idle"', 'mode="idler"', 'submode="idle"'),
            'a="x,mode=\\"idle\\"",mode="user"',
        ],
        **dict.fromkeys(conventions.NETWORK_METRICS, ['device="lo"', 'device="eth0"']),
        **dict.fromkeys(conventions.MEMORY_GAUGES, ["", 'zone="b"']),
        **dict.fromkeys(
            conventions.DISK_GAUGES,
            [
                *(
                    'fstype="tmpfs"',
                    'fstype="devtmpfs",mountpoint=""',
                    'mountpoint="/boot"',
                    "",
                ),
                *('mountpoint="/boot/efi"', 'mountpoint="/a, \\"b\\" {c}"'),
            ],
        ),
    }
    values_by_metric = {
        conventions.MEMORY_GAUGES[0]: [5.0, 10.0, 15.0] * 12 + [20.0, 60.0],
        conventions.MEMORY_GAUGES[1]: [100.0] * 40 + [0.0],
    }
    rows = []
    for instance, clock_skew in (
        ("node1:9100", 0),
        ("node2:9100", 0),
        ("fast:9100", 3000),
    ):
        seconds = 0.0
        while seconds < 5400:
            seconds += rng.choice(
                [15] * 9 + [0.000001, 7.5, 60, 60, 60.000001, 150, 400]
            )
            delay = (
                rng.choice([0.1] * 6 + [200, 590, 600, 600.000001, 1000]) - clock_skew
            )
            received_at = at(seconds) + timedelta(seconds=delay)
            for metric, label_sets in labels_by_metric.items():
                finite_values = values_by_metric.get(
                    metric, [seconds, seconds, seconds / 2, 0.0, -1.0] * 4
                )
                rows += [
                    (
                        at(seconds),
                        metric,
                        instance,
                        labels,
                        value,
                        received_at + timedelta(0, extra_delay),
                    )
                    for labels in label_sets
                    for value in rng.sample(
                        [*finite_values, None, math.nan, math.inf], 1
                    )
                    for extra_delay in rng.sample([0] * 9 + [300], 1)
                ]
    return _shuffle_with_duplicates(rng, rows)


def _generate_metric_scrapes(rng: Random) -> list[tuple]:
    lines = [
        *(
            "up 1",
            "up 2",
            "up{} 3",
            'a:b{x="1 } {",y="\\""} -1.5e3',
            "n NaN",
            "i +Inf",
            "j -Inf",
        ),
        *(
            "big 1e999",
            "dot .5",
            "# comment",
            "",
            " ",
            "9lives 1",
            "up  1",
            "up 1 ",
            "up 1\r",
        ),
        *(
            "up 1 1700000000",
            "up{ 1",
            "up nan",
            "up Inf",
            "é 1",
            "<html>",
            "up{a} {b} 4",
        ),
    ]
    bodies = [None, "", *("\n".join(rng.choices(lines, k=14)) for _ in range(25))]
    return _shuffle_with_duplicates(
        rng, [(n, f"s{n % 3}", at(n), body) for n, body in enumerate(bodies)]
    )


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = Random(seed)
    centroids = np.random.default_rng(seed).normal(size=(9, 64))
    tables = {
        "dataset_configs": CONFIGS,
        "prior_stats": [
            *[
                ("alpha", 1.0, 2.0, 'two, "rows"'),
                ("alpha", None, None, ""),
                (None,) * 4,
            ],
            *[("alpha ", 3.5, math.nan, " a\nb "), ("NA", 1e-7, math.inf, "#")],
            ("", 1.0, 1.0, "\\"),
            ("unscored", 50.0, 5.0, "to be emptied"),
        ],
        "search_hits": _generate_hits(rng),
        "segment_rows": _generate_segments(rng),
        "structure_files": _generate_structure_files(rng),
        "bucket_objects": _generate_bucket_objects(rng),
        "tool_calls": _generate_tool_calls(rng),
        "domain_library": [
            (
                f"t{n}",
                rng.choice([None, *FAMILIES]),
                _generate_embedding(rng, centroids[:6]),
            )
            for n in range(60)
        ],
        "domain_vectors": [
            (n, rng.choice(ORGANISMS), _generate_query_name(rng, rng.choice(PROTEINS)))
            + (rng.choice(PLDDTS), _generate_embedding(rng, centroids))
            for n in range(-10, 300)
        ]
        + [(999, "nothing usable", "p1", 50.0, None)],
        "metric_samples": _generate_metric_samples(rng),
        "metric_scrapes": _generate_metric_scrapes(rng),
        "source_archives": [
            (
                1,
                "alpha",
                "a.tar",
                at(0),
                tar([("p1.pdb.gz", gz(make_structure(("ALA", 80))))]),
            ),
            (2, "", "b.tar", at(0), None),
            (3, "alpha", "c.tar", at(0), tar([("p1.pdb.gz", b"not gzip")])),
        ],
    }
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")
