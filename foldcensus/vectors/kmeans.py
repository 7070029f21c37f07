"""K-means clustering of L2-normalized embeddings.

Unlike MLlib's KMeans, this implementation produces no empty clusters and is independent of
partitioning. It converges on the fraction of domains that would be reassigned, since cluster
membership is what matters to consumers of the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from foldcensus.vectors.embeddings import (
    DIMENSIONS,
    get_row_slices,
    collect_sample,
    sum_over_batches,
    sum_by_label,
    to_unit_vectors,
)

_SAMPLES_PER_CLUSTER = 128
_SAME_POINT_DISTANCE = 1e-10
_MAX_ITERATIONS = 200


def find_nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid. Identical points get the same index."""
    labels = []
    for row_slice in get_row_slices(len(points), len(centroids)):
        scores = points[row_slice] @ centroids.T - (centroids**2).sum(axis=1) / 2
        nearest = scores.argmax(axis=1)
        is_tied = scores >= scores.max(axis=1, keepdims=True) - 1e-14
        for row in np.flatnonzero(np.count_nonzero(is_tied, axis=1) > 1):
            nearest[row] = (
                ((centroids - points[row_slice][row]) ** 2).sum(axis=1).argmin()
            )
        labels.append(nearest)
    return np.concatenate(labels)


def _compute_centroids(totals: np.ndarray) -> np.ndarray:
    non_empty = totals[totals[:, -1] > 0]
    return non_empty[:, :-1] / non_empty[:, -1:]


def init_centroids(sample: np.ndarray, n_centroids: int, iterations: int) -> np.ndarray:
    """Fit up to ``n_centroids`` centroids with Lloyd's algorithm. ``sample`` must be shuffled."""
    _, unique_idx = np.unique(sample.round(10), axis=0, return_index=True)
    points = sample[np.sort(unique_idx)]
    centroids = points[:n_centroids]
    for _ in range(iterations if len(points) > n_centroids else 0):
        centroids = _compute_centroids(
            sum_by_label(
                points, find_nearest_centroid(points, centroids), len(centroids)
            )
        )
    return centroids


@dataclass(frozen=True)
class Clustering:
    """K-means model. Domains are assigned by nearest ``anchors``; ``centres`` are cluster means."""

    anchors: np.ndarray
    centres: np.ndarray

    def assign(self, domains: DataFrame) -> DataFrame:
        """Return ``domain_id``, ``cluster_no`` and each domain's ``distance`` to its centroid."""
        anchors, centroids = self.anchors, self.centres

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = to_unit_vectors(batch)
                labels = find_nearest_centroid(points, anchors)
                yield pa.record_batch(
                    {
                        "domain_id": batch["domain_id"],
                        "cluster_no": labels.astype(np.int32),
                        "distance": np.linalg.norm(points - centroids[labels], axis=1),
                    }
                )

        return domains.mapInArrow(
            assign_batches, "domain_id bigint, cluster_no int, distance double"
        )


def _run_iteration(
    domains: DataFrame, clustering: Clustering
) -> tuple[np.ndarray, float]:
    """Assign domains to the nearest centroid; return per-cluster totals and the reassigned count."""
    anchors = clustering.anchors
    centroids = clustering.centres

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        points = to_unit_vectors(batch)
        labels = find_nearest_centroid(points, centroids)
        n_reassigned = np.bincount(
            labels, labels != find_nearest_centroid(points, anchors), len(centroids)
        )
        return np.column_stack(
            [sum_by_label(points, labels, len(centroids)), n_reassigned]
        )

    totals = sum_over_batches(
        domains, aggregate_batch, (len(centroids), DIMENSIONS + 2)
    )
    return totals[:, :-1], totals[:, -1].sum()


def _find_outliers(domains: DataFrame, centroids: np.ndarray, n: int) -> np.ndarray:
    """Return the farthest member of up to ``n`` clusters that have more than one distinct point."""
    farthest = (
        Clustering(centroids, centroids)
        .assign(domains)
        .filter(col("distance") > _SAME_POINT_DISTANCE)
        .groupBy("cluster_no")
        .agg(F.max(struct("distance", "domain_id")).alias("member"))
        .orderBy(desc("member"))
        .limit(n)
    )
    ids = [row.member.domain_id for row in farthest.collect()]
    return to_unit_vectors(
        domains.filter(col("domain_id").isin(ids)).toArrow().sort_by("domain_id")
    )


def fit_clusters(
    domains: DataFrame,
    n_clusters: int = 32,
    seed: int = 0,
    max_reassigned_fraction: float = 0.02,
) -> Clustering:
    """Fit ``n_clusters`` clusters, or one per distinct vector if there are fewer.

    ``domains`` must be materialized and have valid embeddings. Centroids are initialized from a
    fixed-size sample. Each iteration then scans all domains and collects only one sum per cluster,
    until at most ``max_reassigned_fraction`` of the domains are closer to another centroid.
    """
    n_domains = domains.count()
    sample = collect_sample(
        domains, n_domains, "domain_id", _SAMPLES_PER_CLUSTER * n_clusters, seed
    )
    initial_centroids = init_centroids(
        to_unit_vectors(sample), n_clusters, iterations=20
    )
    clustering = Clustering(initial_centroids, initial_centroids)
    has_all_clusters = False
    if not n_domains:
        return clustering
    for _ in range(_MAX_ITERATIONS):
        totals, n_reassigned = _run_iteration(domains, clustering)
        if has_all_clusters and n_reassigned <= max_reassigned_fraction * n_domains:
            return clustering
        means = _compute_centroids(totals)
        n_missing = n_clusters - len(means)
        new_centroids = (
            _find_outliers(domains, means, n_missing) if n_missing else means[:0]
        )
        has_all_clusters = len(means) == len(totals) and not len(new_centroids)
        clustering = Clustering(clustering.centres, np.vstack([means, new_centroids]))
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")
