"""Test embedding search, clustering and projection against brute-force results."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from foldcensus.models.projection import Projection
from foldcensus.queries import embeddings, embeddings_sql, learning
from foldcensus.sources.tables import read_table
from foldcensus.vectors.embeddings import filter_valid_embeddings
from foldcensus.vectors.exact import Library
from foldcensus.vectors.index import LibraryIndex
from foldcensus.vectors.kmeans import fit_clusters
from foldcensus.vectors.neighbours import (
    find_closest_counterparts,
    cluster_by_single_linkage,
)
from tests.builders import find_connected_components, collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql


def l2_normalize(vectors):
    vectors = np.asarray(vectors, np.float32).astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def load_valid_embeddings(data_dir, table):
    rows = run_sql(
        data_dir, f"FROM {embeddings_sql.usable_embeddings_sql(table)} ORDER BY 1"
    ).to_pandas()
    return rows, l2_normalize(np.stack(rows.vector))


def collect_sorted_by_domain(df):
    return df.toArrow().sort_by("domain_id").to_pandas()


def create_domains_df(spark, vectors, organisms=None):
    columns = {
        "domain_id": np.arange(len(vectors)),
        "organism": ["a"] * len(vectors) if organisms is None else organisms,
        "embedding": pa.array(list(np.asarray(vectors, np.float32))),
    }
    return spark.createDataFrame(pa.table(columns))


def generate_skewed_vectors():
    """Generate shuffled vectors with a skewed distribution.

    About a third are duplicates of one vector, and another third form two dense clusters
    just close enough to be linked. The rest are noisy pairs and a short chain of neighbours.
    """
    rng = np.random.default_rng(3)
    axes = np.eye(64)
    dense_clusters = np.repeat([axes[1], 0.91 * axes[1] + 0.41 * axes[2]], 250, axis=0)
    angles = np.arange(12) * 0.4
    chain = np.outer(np.cos(angles), axes[3]) + np.outer(np.sin(angles), axes[4])
    pairs = np.repeat(rng.normal(size=(250, 64)), 2, axis=0) + rng.normal(
        0, 0.3, (500, 64)
    )
    parts = [
        np.tile(axes[0], (500, 1)),
        dense_clusters + rng.normal(0, 1e-3, (500, 64)),
        chain,
        pairs,
    ]
    return rng.permutation(np.vstack(parts))


def test_library_matches_are_identical_with_and_without_broadcast(
    spark, awkward_tables
):
    domains = read_table(spark, awkward_tables, "domain_vectors")
    entries = read_table(spark, awkward_tables, "domain_library")
    broadcast_library = Library(entries)
    non_broadcast_library = Library(entries, max_broadcast_entries=16)
    assert_same_rows(
        non_broadcast_library.search(domains, 3, 0.5),
        broadcast_library.search(domains, 3, 0.5),
    )
    assert_same_rows(
        non_broadcast_library.best_matches(domains),
        broadcast_library.best_matches(domains),
    )


def test_search_breaks_cosine_similarity_ties_by_target_id(spark):
    # The query vector is constant on each half, so permuting an entry within each half
    # preserves its score.
    rng = np.random.default_rng(2)
    halves = rng.integers(20, 40, (2, 32)) / 32
    vectors = [rng.permuted(halves, axis=1).ravel() for _ in range(40)]
    entries = create_domains_df(spark, vectors).selectExpr(
        "format_string('t%02d', domain_id) AS target_id",
        "organism AS cath",
        "embedding",
    )
    matches = Library(entries).search(
        create_domains_df(spark, [np.repeat([0.75, 1.25], 32)])
    )
    assert collect_sorted_rows(matches, "rank", "target_id") == [
        (n + 1, f"t{n:02}") for n in range(5)
    ]


def test_empty_library_returns_null_matches(spark, awkward_tables, folders):
    domains = read_table(spark, awkward_tables, "domain_vectors")
    entries = read_table(spark, awkward_tables, "domain_library").limit(0)
    index = LibraryIndex.of(entries, folders.table(spark, "index"))
    for matches in (Library(entries).best_matches(domains), index.search(domains)):
        assert (
            collect_sorted_rows(matches, "target_id", "score")
            == [(None, None)] * filter_valid_embeddings(domains).count()
        )


def check_library_proposals(matches, data_dir):
    domains, query_vectors = load_valid_embeddings(data_dir, "domain_vectors")
    entries, target_vectors = load_valid_embeddings(data_dir, "domain_library")
    actual = collect_sorted_by_domain(matches)
    scores = query_vectors @ target_vectors.T
    assert list(actual.domain_id) == list(domains.domain_id)
    matched = actual.dropna()
    target_indices = np.searchsorted(entries.target_id, matched.target_id)
    np.testing.assert_allclose(
        matched.score, scores[matched.index, target_indices], atol=1e-12
    )
    best_scores = scores.max(axis=1)
    assert np.mean((actual.score >= best_scores - 1e-6)[best_scores >= 0.7]) >= 0.95


def test_index_search_has_high_recall(spark, data_dir, folders, tmp_path):
    matches = embeddings.approx_library_search(spark, data_dir, str(tmp_path))
    check_library_proposals(matches, data_dir)
    search_stats = folders.table(spark, "search_effort").read().first()
    assert 0 < search_stats.share_compared < 6 / search_stats.n_entries**0.5


def test_index_is_reused_until_library_changes(spark, sample_tables, folders):
    domains = read_table(spark, sample_tables, "domain_vectors")
    entries = read_table(spark, sample_tables, "domain_library")
    table = folders.table(spark, "index")
    broadcast_matches = LibraryIndex.of(entries, table).search(domains)
    reused_index = LibraryIndex.of(entries.repartition(3), table)
    assert table.version == 1
    assert_same_rows(
        reused_index.search(domains.repartition(5), max_broadcast_entries=0),
        broadcast_matches,
    )
    assert (
        LibraryIndex.of(entries.where("target_id < 'zm'"), table).n_entries
        < reused_index.n_entries
    )


def check_counterparts(matches, ids, organisms, vectors):
    actual = collect_sorted_by_domain(matches)
    scores = vectors @ vectors.T
    scores[np.equal.outer(organisms, organisms)] = -9
    assert list(actual.domain_id) == list(ids)
    matched = actual.dropna()
    expected_scores = scores[matched.index, np.searchsorted(ids, matched.match_id)]
    np.testing.assert_allclose(matched.score, expected_scores, atol=1e-12)
    best_scores = scores.max(axis=1)
    assert np.mean((actual.score >= best_scores - 0.02)[best_scores >= 0.8]) >= 0.95


def test_cross_dataset_matches_have_high_recall(spark, data_dir):
    rows, vectors = load_valid_embeddings(data_dir, "domain_vectors")
    matches = embeddings.cross_dataset_best_matches(spark, data_dir)
    check_counterparts(matches, rows.domain_id, rows.organism.to_numpy(), vectors)


def test_counterparts_on_skewed_data_are_independent_of_tile_size_and_partitioning(
    spark,
):
    vectors = generate_skewed_vectors()
    organisms = np.random.default_rng(0).choice(list("aaaaaaabc"), len(vectors))
    domains = create_domains_df(spark, vectors, organisms)
    matches = find_closest_counterparts(domains.repartition(3), tile_side=64)
    check_counterparts(
        matches, np.arange(len(vectors)), organisms, l2_normalize(vectors)
    )
    assert_same_rows(matches, find_closest_counterparts(domains))


def test_single_dataset_has_no_counterparts(spark):
    matches = find_closest_counterparts(create_domains_df(spark, np.ones((3, 64))))
    assert collect_sorted_rows(matches, "match_id", "score") == [(None, None)] * 3


def check_linked_clusters(clusters, ids, vectors):
    actual = collect_sorted_by_domain(clusters)
    assert list(actual.domain_id) == list(ids)
    labels = dict(zip(ids, actual.cluster_id))
    edges = ids[np.argwhere(np.triu(vectors @ vectors.T >= 0.9, 1))]
    expected_labels = find_connected_components(ids, edges)
    sizes = Counter(actual.cluster_id)
    assert all(
        expected_labels[domain_id] == expected_labels[labels[domain_id]]
        for domain_id in ids
    )
    assert all(
        labels[cluster_id] == cluster_id <= domain_id
        for domain_id, cluster_id in labels.items()
    )
    assert list(actual.cluster_size) == [
        sizes[cluster_id] for cluster_id in actual.cluster_id
    ]
    assert np.mean([labels[src] == labels[dst] for src, dst in edges]) >= 0.99
    assert (
        np.mean([labels[domain_id] == expected_labels[domain_id] for domain_id in ids])
        >= 0.98
    )


def test_novel_domain_clusters_approximate_connected_components(spark, data_dir):
    rows, vectors = load_valid_embeddings(data_dir, "domain_vectors")
    is_novel = (vectors @ load_valid_embeddings(data_dir, "domain_library")[1].T).max(
        axis=1
    ) < 0.7
    clusters = embeddings.novel_domain_clusters(spark, data_dir)
    check_linked_clusters(
        clusters, rows.domain_id.to_numpy()[is_novel], vectors[is_novel]
    )


def test_single_linkage_connects_duplicates_adjacent_clusters_and_chains(spark):
    vectors = generate_skewed_vectors()
    clusters = cluster_by_single_linkage(
        create_domains_df(spark, vectors), tile_side=128
    )
    check_linked_clusters(clusters, np.arange(len(vectors)), l2_normalize(vectors))


def check_regions(assignments, vectors, n_clusters):
    actual = collect_sorted_by_domain(assignments)
    labels = actual.cluster_no.to_numpy()
    assert sorted(set(labels)) == list(range(n_clusters))
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in range(n_clusters)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[actual.index, labels], atol=1e-12
    )
    assert np.mean(actual.distance <= distances.min(axis=1) + 1e-12) >= 0.97
    assert len(set(zip(map(bytes, vectors), labels))) == len(set(map(bytes, vectors)))
    return centroids


def test_kmeans_converges_and_saves_centroids(spark, data_dir, folders, tmp_path):
    assignments = embeddings.cluster_domain_vectors(spark, data_dir, str(tmp_path))
    centroids = check_regions(
        assignments, load_valid_embeddings(data_dir, "domain_vectors")[1], 32
    )
    saved_rows = (
        folders.table(spark, "cluster_centres").read().orderBy("cluster_no").collect()
    )
    np.testing.assert_allclose(
        [row.centre for row in saved_rows], centroids, atol=1e-12
    )
    repartitioned = filter_valid_embeddings(
        read_table(spark, data_dir, "domain_vectors")
    ).repartition(3)
    assert_same_rows(fit_clusters(repartitioned).assign(repartitioned), assignments)


@pytest.mark.parametrize(("n_rare", "n_clusters"), [(0, 1), (2, 3), (6, 4)])
def test_kmeans_separates_rare_vectors_from_many_duplicates(spark, n_rare, n_clusters):
    rare_vectors = np.random.default_rng(1).normal(size=(n_rare, 64))
    vectors = np.vstack([np.ones((3000, 64)), np.full((3000, 64), 3.0), rare_vectors])
    domains = create_domains_df(spark, vectors)
    check_regions(
        fit_clusters(domains, 4).assign(domains), l2_normalize(vectors), n_clusters
    )


def test_projection_uses_top_two_principal_components(
    spark, data_dir, folders, tmp_path
):
    points = learning.project_domain_vectors(spark, data_dir, str(tmp_path))
    coordinates = collect_sorted_by_domain(points)[["x", "y"]].to_numpy()
    top_eigenvalues = np.linalg.eigvalsh(
        np.cov(load_valid_embeddings(data_dir, "domain_vectors")[1].T)
    )[[-1, -2]]
    np.testing.assert_allclose(coordinates.mean(axis=0), 0, atol=1e-12)
    np.testing.assert_allclose(
        np.cov(coordinates.T), np.diag(top_eigenvalues), atol=1e-12
    )
    saved_projection = Projection.from_rows(folders.table(spark, "projection").read())
    assert_same_rows(
        saved_projection.apply(
            filter_valid_embeddings(read_table(spark, data_dir, "domain_vectors"))
        ),
        points,
    )
