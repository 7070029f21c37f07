import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from foldcensus.llm.shingles import xxh64
from foldcensus.llm.simhash import (
    choose_part_count,
    drop_near_duplicates,
    with_fingerprint_components,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    find_connected_groups,
    sort_rows,
    generate_text,
    min_non_null,
    split_words,
)


def compute_expected_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected_groups(fingerprints: list[int], radius: int) -> list[set[int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]
    return find_connected_groups(len(fingerprints), edges)


ROWS = [
    *(
        (i, f"{generate_text(i % 5, 400)} {generate_text(i, i % 7)}", "web")
        for i in range(40)
    ),
    *((100 + n, generate_text(n, n), "web") for n in range(1, 7)),
    (200, generate_text(6, 6).upper().replace(" ", "\t\n"), "web"),
    *EDGE_CASE_ROWS,
]


@given(st.binary(min_size=140, max_size=140), st.integers(0, 2**64 - 1))
def test_xxh64_matches_xxhash_library_across_input_lengths(content, seed):
    lengths = np.arange(130)
    starts = lengths % 7
    expected = [
        xxhash.xxh64_intdigest(content[a : a + n], seed)
        for a, n in zip(starts, lengths)
    ]
    assert xxh64(content, starts, lengths, seed).tolist() == expected


def test_near_duplicate_groups_match_brute_force(spark):
    fingerprints = [compute_expected_fingerprint(row[1]) for row in ROWS]
    groups = compute_expected_groups(fingerprints, 4)
    assert any(len({fingerprints[i] for i in group}) > 1 for group in groups)
    expected = [
        (
            row[0],
            f"{fingerprint:016x}",
            min_non_null(ROWS[i][0] for i in group),
            len(group),
        )
        for row, fingerprint, group in zip(ROWS, fingerprints, groups)
    ]
    result_df = find_near_duplicate_groups(documents(spark, ROWS))
    assert sort_rows(result_df.collect()) == sort_rows(expected)


@pytest.mark.parametrize("n_parts, radius", [(1, 4), (2, 3), (8, 4)])
def test_tile_pruning_preserves_connected_components(spark, n_parts, radius):
    rng = random.Random(n_parts)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(2, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_rows = [
        (i, value - (value >> 63 << 64)) for i, value in enumerate(fingerprints)
    ]
    df = spark.createDataFrame(signed_rows, "i long, fingerprint long")
    components_df = with_fingerprint_components(
        df, radius, tile_size=8, n_parts=n_parts
    )
    component_by_id = dict(components_df.select("i", "component").collect())
    for i, group in enumerate(compute_expected_groups(fingerprints, radius)):
        assert {
            j for j in component_by_id if component_by_id[j] == component_by_id[i]
        } == group


def test_part_count_grows_with_corpus_size():
    assert [choose_part_count(10**power, 4, 16_384) for power in (3, 6, 8, 10)] == [
        1,
        2,
        4,
        8,
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(spark, ROWS)
    groups = compute_expected_groups(
        [compute_expected_fingerprint(row[1]) for row in ROWS], 4
    )
    expected_ids = [
        (min_non_null(ROWS[i][0] for i in group),)
        for group in set(map(frozenset, groups))
    ]
    result_df = drop_near_duplicates(docs)
    assert result_df.dtypes == docs.dtypes
    assert sort_rows(result_df.select("doc_id").collect()) == sort_rows(expected_ids)
