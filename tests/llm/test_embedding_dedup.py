import math

import numpy as np
import pytest

from foldcensus.llm.embedding_dedup import HashFamily, find_near_duplicate_vectors
from tests.llm.corpus import find_connected_groups, sort_rows, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>, label int"


def embeddings(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.mark.parametrize("block_size, tables_per_pass", [(1024, 12), (16, 7)])
def test_clusters_and_duplicates_match_brute_force(spark, block_size, tables_per_pass):
    rng = np.random.default_rng(block_size)
    centroids = rng.standard_normal((80, 32))
    # A third of the rows are near-duplicates of one vector, and a tenth are exact duplicates.
    vectors = centroids[np.where(np.arange(600) % 3, rng.integers(80, size=600), 0)]
    vectors = (vectors + 0.05 * rng.standard_normal(vectors.shape)).astype(np.float32)
    vectors[540:], labels = vectors[:60], np.arange(600) % 2
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    groups = find_connected_groups(600, np.argwhere(adjacency).tolist())
    expected = [
        (i, adjacency[i].sum() - 1, min(g), i == min(g)) for i, g in enumerate(groups)
    ]
    df = embeddings(spark, list(zip(range(600), vectors.tolist(), labels.tolist())))
    result = find_near_duplicate_vectors(
        df, within="label", block_size=block_size, tables_per_pass=tables_per_pass
    )
    assert sorted(result.collect()) == expected


def test_links_pairs_just_above_threshold_and_none_below(spark):
    base, other = l2_normalize(np.random.default_rng(1).standard_normal((2, 1200, 64)))
    orthogonal = l2_normalize(other - base * (base * other).sum(axis=1, keepdims=True))
    cosine = np.where(np.arange(1200) < 800, 0.9301, 0.9299)[:, None]
    vectors = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])
    df = embeddings(
        spark, [(i, vector, None) for i, vector in enumerate(vectors.tolist())]
    )
    n_links = np.array(
        [row.n_links for row in sorted(find_near_duplicate_vectors(df).collect())]
    )
    assert n_links.max() == 1
    assert n_links[:800].mean() >= 0.97
    assert not n_links[800:1200].any()


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None), (3, [1.0, 2.0, 0.0], 1)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(4, [1.0, 2.0], 1)] * 2 + [(None, [1e30, 2e30], 1), (5, [1e-30, 2e-30], 1)]
    expected_cluster = [
        (4, 3, 4, True),
        (4, 3, 4, True),
        (None, 3, 4, False),
        (5, 3, 4, False),
    ]
    result = find_near_duplicate_vectors(embeddings(spark, rows), within="label")
    assert sort_rows(result.collect()) == sort_rows(
        expected_singletons + expected_cluster
    )


def test_larger_corpora_use_more_projections_and_hash_tables():
    small, large = (HashFamily.sized_for(n, 0.93, 0.99) for n in (1000, 10**8))
    assert small.n_projections < large.n_projections
    assert small.n_tables < large.n_tables < 400
