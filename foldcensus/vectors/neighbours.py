"""Similarity self-joins over domains, where both sides grow with the data."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from foldcensus.operators.components import (
    connected_components,
    label_components,
    with_groups,
)
from foldcensus.runtime import checkpoint, checkpoint_if_small
from foldcensus.vectors.cells import (
    TILE_SIDE,
    compare_in_cells,
    fit_cell_centroids,
    estimate_n_probes,
    factorize_jointly,
    with_nearest_cells,
)
from foldcensus.vectors.embeddings import (
    to_raw_vectors,
    get_row_slices,
    to_unit_vectors,
    filter_valid_embeddings,
)
from foldcensus.vectors.exact import Library, find_top_matches

MIN_COUNTERPART_SCORE = 0.8
MIN_LINK_SCORE = 0.9
_SCORE_TOLERANCE = 0.015
_LANDMARK_CELL = -1
_LANDMARKS_PER_CELL = 8


def _assign_probe_cells(
    domains: DataFrame,
    n_domains: int,
    min_score: float,
    group_column: str,
    recall: float,
    seed: int,
) -> DataFrame:
    """Add enough nearest ``cells`` to each domain to reach ``recall``, and checkpoint the result."""
    centroids = fit_cell_centroids(domains, n_domains, "domain_id", seed)
    n_probes = estimate_n_probes(
        domains,
        domains,
        centroids,
        min_score,
        _SCORE_TOLERANCE,
        recall,
        seed + 1,
        group_column,
    )
    return checkpoint(with_nearest_cells(domains, centroids, n_probes))


def _deduplicate_targets(assigned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the smallest ``domain_id`` per key, so duplicates cost linear, not quadratic, work."""
    return checkpoint(
        assigned_df.groupBy(*keys).agg(F.min("domain_id").alias("domain_id"))
    )


def _find_counterparts_in_tile(queries: pa.Table, targets: pa.Table) -> pa.Table:
    targets = targets.sort_by("domain_id")
    groups = factorize_jointly(queries["organism"], targets["organism"])
    vectors = to_raw_vectors(queries), to_raw_vectors(targets)
    query_idx, target_idx, scores, _ = find_top_matches(*vectors, groups=groups)
    return pa.table(
        {
            "domain_id": queries["domain_id"].take(query_idx),
            "match_id": targets["domain_id"].take(target_idx),
            "score": scores,
        }
    )


def find_closest_counterparts(
    domains: DataFrame, recall: float = 0.98, seed: int = 0, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Find each valid domain's approximate nearest neighbour in another dataset.

    The returned ``score`` is exact. ``recall`` is the target fraction of domains with a close
    counterpart that get either that counterpart or one with nearly the same score.
    """
    domains = checkpoint_if_small(
        filter_valid_embeddings(domains).select("domain_id", "organism", "embedding")
    )
    probes_df = _assign_probe_cells(
        domains, domains.count(), MIN_COUNTERPART_SCORE, "organism", recall, seed
    )
    queries = probes_df.withColumn("cell", explode("cells")).drop("cells")
    assigned_df = probes_df.withColumn("cell", col("cells")[0])
    candidates = compare_in_cells(
        queries,
        _deduplicate_targets(assigned_df, ["cell", "organism", "embedding"]),
        ("domain_id", "domain_id"),
        _find_counterparts_in_tile,
        "domain_id bigint, match_id bigint, score double",
        tile_side,
    )
    best_matches = candidates.groupBy("domain_id").agg(
        min_by("match_id", struct(-col("score"), "match_id")).alias("match_id"),
        F.max("score").alias("score"),
    )
    return probes_df.select("domain_id", "organism").join(
        best_matches, "domain_id", "left"
    )


def _find_edges_in_tile(
    min_score: float, queries: pa.Table, targets: pa.Table
) -> pa.Table:
    """Return at most one edge per domain, preserving the tile's connected components."""
    all_ids = np.concatenate(
        [side["domain_id"].to_numpy() for side in (queries, targets)]
    )
    ids, nodes = np.unique(all_ids, return_inverse=True)
    query_nodes, target_nodes = np.split(nodes, [queries.num_rows])
    query_vectors = to_unit_vectors(queries)
    target_vectors = to_unit_vectors(targets)
    root = np.arange(len(ids))
    for row_slice in get_row_slices(queries.num_rows, targets.num_rows):
        query_roots = root[query_nodes[row_slice]]
        target_roots = root[target_nodes]
        is_new_edge = (query_vectors[row_slice] @ target_vectors.T >= min_score) & (
            query_roots[:, None] != target_roots
        )
        rows, columns = np.nonzero(is_new_edge)
        root = label_components(query_roots[rows], target_roots[columns], len(ids))[
            root
        ]
    is_non_root = root != np.arange(len(ids))
    return pa.table({"a": ids[is_non_root], "b": ids[root[is_non_root]]})


def cluster_by_single_linkage(
    domains: DataFrame,
    min_score: float = MIN_LINK_SCORE,
    seed: int = 0,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Cluster domains by single linkage, linking pairs with cosine similarity >= ``min_score``.

    ``domains`` must be materialized and have valid embeddings. The edge search has no false
    positives but may miss a few edges. Adds ``cluster_id`` (the smallest ``domain_id`` in the
    cluster) and ``cluster_size``.
    """
    n_domains = domains.count()
    probes_df = _assign_probe_cells(
        domains, n_domains, min_score, "domain_id", 0.995, seed
    )
    # Two dense clusters may each span more cells than a domain probes. To find edges between them,
    # sample a few landmarks across all cells and also compare those in one extra cell.
    uniform_hash = xxhash64(lit(seed + 2), "domain_id") / 2.0**64 + 0.5
    is_landmark = uniform_hash < _LANDMARKS_PER_CELL / max(n_domains, 1) ** 0.5

    def explode_cells(cells: Column) -> DataFrame:
        cells = when(is_landmark, array_append(cells, _LANDMARK_CELL)).otherwise(cells)
        return probes_df.select("domain_id", "embedding", explode(cells).alias("cell"))

    edges = compare_in_cells(
        explode_cells(col("cells")),
        _deduplicate_targets(
            explode_cells(F.slice("cells", 1, 1)), ["cell", "embedding"]
        ),
        ("domain_id", "domain_id"),
        partial(_find_edges_in_tile, min_score),
        "a bigint, b bigint",
        tile_side,
    )
    nodes = domains.drop("embedding").withColumn("node", col("domain_id"))
    clustered_df = with_groups(nodes, connected_components(edges), "domain_id")
    return clustered_df.withColumnsRenamed(
        {"group_id": "cluster_id", "group_size": "cluster_size"}
    )


def find_novel_clusters(
    domains: DataFrame, library: Library, seed: int = 0
) -> DataFrame:
    """Apply :func:`cluster_by_single_linkage` to the domains that have no library match."""
    embedding = col("embedding")
    candidates = domains.select(
        "domain_id", "organism", embedding, embedding.alias("kept")
    )
    unmatched_df = library.best_matches(candidates).filter(col("score").isNull())
    checkpointed_df = checkpoint(
        unmatched_df.select("domain_id", "organism", col("kept").alias("embedding"))
    )
    return cluster_by_single_linkage(checkpointed_df, seed=seed)
