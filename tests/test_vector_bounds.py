"""Vector search and models use bounded memory and have no hard limit on input size."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from foldcensus.models.domain_class import ClassModel
from foldcensus.vectors import cells
from foldcensus.vectors.embeddings import l2_normalize
from foldcensus.vectors.exact import find_top_matches


def domains(spark, vectors: np.ndarray):
    embeddings = pa.array(list(vectors.astype(np.float32)), pa.list_(pa.float32()))
    return spark.createDataFrame(
        pa.table({"domain_id": np.arange(len(vectors)), "embedding": embeddings})
    )


def test_top_matches_use_bounded_memory_on_near_duplicates():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal(64) + 1e-4 * rng.standard_normal((20_000, 64))
    tracemalloc.start()
    rows, columns, _, _ = find_top_matches(vectors, vectors)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert rows.tolist() == columns.tolist() == list(range(20_000))
    assert peak_bytes < 100e6


def test_fits_cell_centroids_across_multiple_regions(spark):
    rng = np.random.default_rng(1)
    true_centroids = l2_normalize(rng.standard_normal((12, 64)))
    vectors = true_centroids[np.arange(6400) % 12] + 0.01 * rng.standard_normal(
        (6400, 64)
    )
    centroids = cells.fit_cell_centroids(
        domains(spark, vectors), 6400, "domain_id", 0, cells_per_region=16
    )
    assert 70 <= len(centroids) <= 95
    assert (true_centroids @ centroids.T).max(axis=1).min() > 0.99


def test_tuning_sample_grows_until_it_has_enough_matches(spark, monkeypatch):
    vectors = np.random.default_rng(2).standard_normal((8000, 64))
    vectors[:150] = vectors[150:300] + 0.3 * vectors[:150]
    domains_df = domains(spark, vectors)
    original_fn = cells._probes_of_matches
    match_counts = []

    def spy_probes_of_matches(*args):
        match_counts.append(len(probes := original_fn(*args)))
        return probes

    monkeypatch.setattr(cells, "_probes_of_matches", spy_probes_of_matches)
    centroids = cells.fit_cell_centroids(domains_df, 8000, "domain_id", 0)
    cells.estimate_n_probes(
        domains_df, domains_df, centroids, 0.8, 0.01, 0.98, seed=1, apart="domain_id"
    )
    assert sum(match_counts[:-1]) < 100 <= sum(match_counts) < 300
    assert len(match_counts) > 1


def test_class_model_supports_high_cardinality_labels(spark):
    domains_df = domains(spark, np.random.default_rng(3).standard_normal((10_050, 64)))
    labels = {"split": lit("train"), "true_class": col("domain_id").cast("string")}
    assert len(ClassModel.fit(domains_df.withColumns(labels)).classes) == 10_050
