"""Test queries on small synthetic inputs against hand-computed results."""

import math

from pyspark.sql.functions import unix_seconds

from foldcensus.queries import families, monitoring, proteins
from tests.builders import at, make_hit, collect_sorted_rows, write_tables


def make_memory_samples(
    used_pct_by_second: dict[int, float], instance: str = "w1"
) -> list[dict]:
    return [
        {
            "ts": at(second),
            "metric": metric,
            "instance": instance,
            "label_text": "",
            "value": value,
        }
        for second, used_pct in used_pct_by_second.items()
        for metric, value in (
            ("node_memory_MemAvailable_bytes", 800.0 - 8 * used_pct),
            ("node_memory_MemTotal_bytes", 800.0),
        )
    ]


def test_memory_pressure_episode_ends_at_low_reading_or_long_gap(spark, tmp_path):
    samples = make_memory_samples(
        {0: 87.5, 60: 100, 121: 87.5, 135: 75, 150: 93.75, 165: 87.5}
    )
    episodes = monitoring.memory_pressure_episodes(
        spark, write_tables(tmp_path, metric_samples=samples * 2)
    )
    offset_cols = (
        unix_seconds(name) - int(at(0).timestamp())
        for name in ("started_at", "ended_at")
    )
    assert sorted(
        episodes.select(*offset_cols, "n_readings", "peak_pct").collect()
    ) == [
        (0, 60, 2, 100.0),
        (121, 121, 1, 87.5),
        (150, 165, 2, 93.75),
    ]


def test_call_memory_peaks_join_on_instance_and_inclusive_time_range(spark, tmp_path):
    intervals = [
        ("w1", 15, at(45)),
        ("w1", 45, at(60)),
        ("w1", 0, None),
        ("w2", 31, at(99)),
    ]
    calls = [
        {
            "call_id": call_id,
            "instance": instance,
            "started_at": at(start),
            "ended_at": end,
        }
        for call_id, (instance, start, end) in enumerate(intervals)
    ]
    samples = make_memory_samples({0: 100, 15: 75, 30: 25, 45: 50, 60: 25})
    samples += make_memory_samples({30: 100}, "w2")
    tables_dir = write_tables(tmp_path, tool_calls=calls, metric_samples=samples)
    peaks = monitoring.call_memory_peaks(spark, tables_dir).drop(
        "instance", "exit_code"
    )
    assert collect_sorted_rows(peaks) == [
        (0, 3, 75.0),
        (1, 2, 50.0),
        (2, 0, None),
        (3, 0, None),
    ]


def test_residue_coverage_does_not_double_count_overlapping_ranges(spark, tmp_path):
    segments = [
        {
            "segment_id": n,
            "organism": "a",
            "filename": name,
            "nres": nres,
            "written_at": at(n),
        }
        for n, (name, nres) in enumerate(
            [("p", 999), ("p", 100), ("bare", 10), ("empty", 0)]
        )
    ]
    choppings = ["1-10_21-30", "5-25", "91-200", "60-50"]
    hits = [
        make_hit(n, f"p_merizo_{n}", chopping=chopping)
        for n, chopping in enumerate(choppings)
    ]
    tables_dir = write_tables(tmp_path, segment_rows=segments, search_hits=hits)
    assert collect_sorted_rows(proteins.residue_coverage(spark, tables_dir)) == [
        ("a", "bare", 10, 0, 0.0),
        ("a", "p", 100, 30 + 10, 0.4),
    ]


def test_family_enrichment_compares_proportions_of_distinct_proteins(spark, tmp_path):
    hit_specs = ["a p X", "a p X", "a q Y", "b r X", "b s Z", "b t Z", "b u Z"]
    hits = [
        make_hit(n, protein, family, organism=organism)
        for n, (organism, protein, family) in enumerate(map(str.split, hit_specs))
    ]
    assert collect_sorted_rows(
        families.family_enrichment(spark, write_tables(tmp_path, search_hits=hits))
    ) == [
        ("a", "X", 1, 0.5, 0.25, 2.0),
        ("a", "Y", 1, 0.5, 0.0, None),
        ("a", "Z", 0, 0.0, 0.75, 0.0),
        ("b", "X", 1, 0.25, 0.5, 0.5),
        ("b", "Y", 0, 0.0, 0.5, 0.0),
        ("b", "Z", 3, 0.75, 0.0, None),
    ]


def test_ambiguous_domain_converges_to_family_with_unambiguous_hit(spark, tmp_path):
    hits = [
        make_hit(0, "sure", "X"),
        make_hit(1, "shared", "X"),
        make_hit(2, "shared", "Y"),
    ]
    resolved = families.resolve_ambiguous_families(
        spark, write_tables(tmp_path, search_hits=hits)
    )
    # Y's weight for the ambiguous domain halves in each of the ten iterations.
    assert collect_sorted_rows(resolved) == [
        ("a", "X", 2, 1, 2 - 2**-10),
        ("a", "Y", 1, 0, 2**-10),
    ]


def test_plddt_stats_are_exact_and_order_independent(spark, tmp_path):
    def compute_stats(name: str, scores: list[float]) -> tuple:
        hits = [
            make_hit(n, f"{name}{n}", dom_plddt=score) for n, score in enumerate(scores)
        ]
        tables_dir = write_tables(tmp_path / name, search_hits=hits)
        return proteins.dataset_plddt_stats(spark, tables_dir).first()[-2:]

    assert compute_stats("three", [90.0, 60.0, 75.0]) == (75.0, math.sqrt(150))
    assert compute_stats("equal", [0.1 + 83.2] * 7) == (0.1 + 83.2, 0.0)
    assert compute_stats("huge", [-3e9, 5e9]) == (1e9, 4e9)
    scores = [100 * math.sin(n) ** 2 for n in range(5000)]
    assert compute_stats("forwards", scores) == compute_stats("backwards", scores[::-1])


def test_sketches_merge_overlapping_batches_without_double_counting(spark, tmp_path):
    hits = [
        make_hit(n, f"p{n % 5}", "XY"[n % 2], written_at=at(3000 * n))
        for n in range(-70, 70)
    ]
    for batch_id, batch in enumerate([hits[::3], hits[::3], hits[:100], hits[90:]]):
        tables_dir = write_tables(tmp_path / str(batch_id), search_hits=batch * 2)
        distinct_counts = families.approx_family_reach(
            spark, tables_dir, str(tmp_path / "out")
        )
    assert collect_sorted_rows(distinct_counts) == [("X", 140, 5), ("Y", 140, 5)]
