"""Approximate nearest-neighbour search with an inverted file (IVF) index.

Each target is assigned to the cell of its nearest centroid, and a query is compared only with the
targets in its few nearest cells. The number of cells to probe is estimated from the data.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from foldcensus.operators.joins import (
    broadcast_if_small,
    compare_tiles,
    compute_split_count,
    assign_tiles,
)
from foldcensus.runtime import checkpoint
from foldcensus.vectors.embeddings import (
    to_matrix,
    deterministic_rand,
    get_row_slices,
    collect_sample,
    to_unit_vectors,
)
from foldcensus.vectors.kmeans import init_centroids

TILE_SIDE = 32_768
CELLS_PER_REGION = 512

_SEEDS_PER_CELL = 24
_MIN_PROBES = 3
_FIRST_TUNING_QUERIES = 1000
_TUNING_QUERIES_AT_ONCE = 16_000
_TELLING_MATCHES = 100


def _fit_unit_centroids(sample: pa.Table, n_centres: int) -> np.ndarray:
    centres = init_centroids(to_unit_vectors(sample), n_centres, iterations=8)
    return centres / np.linalg.norm(centres, axis=1, keepdims=True).clip(min=1e-12)


def fit_cell_centroids(
    targets: DataFrame,
    n_targets: int,
    id_column: str,
    seed: int,
    cells_per_region: int = CELLS_PER_REGION,
) -> np.ndarray:
    """Fit about ``sqrt(n_targets)`` unit-length cell centroids, with more in dense regions.

    A few coarse centroids partition a sample into regions, whose cells are then fitted in parallel.
    """
    n_cells = math.isqrt(n_targets) + 1
    sample_size = min(_SEEDS_PER_CELL * n_cells, max(n_targets, 1))
    sample = targets.select(
        deterministic_rand(id_column, seed).alias("lot"), "embedding"
    )
    sample = sample.filter(col("lot") <= sample_size / max(n_targets, 1))
    if (n_regions := math.ceil(n_cells / cells_per_region)) > 1:
        coarse_sample = collect_sample(
            targets, n_targets, id_column, _SEEDS_PER_CELL * n_regions, seed
        )
        sample = with_nearest_cells(
            sample, _fit_unit_centroids(coarse_sample, n_regions), 1
        )
    else:
        sample = sample.withColumn("cells", lit([0]))

    def fit_region(rows: pa.Table) -> pa.Table:
        centres = _fit_unit_centroids(
            rows.sort_by("lot"), math.ceil(rows.num_rows * n_cells / sample_size)
        )
        return pa.table({"centre": pa.array(list(centres), pa.list_(pa.float64()))})

    fitted = (
        sample.groupBy("cells")
        .applyInArrow(fit_region, "centre array<double>")
        .toArrow()
    )
    return np.unique(to_matrix(fitted["centre"]), axis=0)


def find_nearest_cells(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of each vector's ``n`` nearest cells, nearest first."""
    n, results = min(n, len(centres)), []
    for row_slice in get_row_slices(len(vectors), len(centres)):
        distances = -vectors[row_slice] @ centres.T
        cells = np.argpartition(distances, n - 1, axis=1)[:, :n]
        order = np.take_along_axis(distances, cells, axis=1).argsort(axis=1)
        results.append(np.take_along_axis(cells, order, axis=1))
    return np.concatenate(results).astype(np.int32)


def with_nearest_cells(df: DataFrame, centres: np.ndarray, n: int) -> DataFrame:
    """Add a ``cells`` array column with each row's ``n`` nearest cells."""
    broadcast_centres = df.sparkSession.sparkContext.broadcast(centres)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = find_nearest_cells(
                to_unit_vectors(batch), broadcast_centres.value, n
            )
            cell_lists = pa.FixedSizeListArray.from_arrays(
                cells.ravel(), cells.shape[1]
            )
            yield batch.append_column("cells", cell_lists.cast(pa.list_(pa.int32())))

    schema = StructType([*df.schema, StructField("cells", ArrayType(IntegerType()))])
    return df.mapInArrow(assign_cells, schema)


def factorize_jointly(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode both arrays with shared integer codes; values found only in ``right`` become -1."""
    uniques = pc.unique(left)
    return (
        pc.index_in(left, uniques).to_numpy(),
        pc.index_in(right, uniques).fill_null(-1).to_numpy(),
    )


def _find_cells_within_tolerance(
    sample: pa.Table,
    targets: DataFrame,
    centres: np.ndarray,
    min_score: float,
    tolerance: float,
    apart: str | None,
) -> DataFrame:
    """Find cells where a sampled ``query`` may score within ``tolerance`` of its best ``score``."""
    broadcast_inputs = targets.sparkSession.sparkContext.broadcast((sample, centres))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample, centres = broadcast_inputs.value
        queries = to_unit_vectors(sample)
        queries_f32 = queries.astype(np.float32).T
        best_scores = np.full(len(queries), min_score, np.float32)
        for rows in (
            b[row_slice]
            for b in batches
            for row_slice in get_row_slices(len(b), len(queries))
        ):
            vectors = to_unit_vectors(rows)
            scores = vectors.astype(np.float32) @ queries_f32
            if apart:
                query_codes, target_codes = factorize_jointly(
                    sample[apart], rows[apart]
                )
                scores[np.equal.outer(target_codes, query_codes)] = -np.inf
            best_scores = np.maximum(best_scores, scores.max(axis=0))
            row, query = np.divmod(
                np.flatnonzero(scores >= best_scores - tolerance), len(queries)
            )
            cell = find_nearest_cells(vectors, centres, 1)[row, 0]
            pairs = pa.table(
                {"query": query, "cell": cell, "score": scores[row, query]}
            )
            cell_scores = pairs.group_by(["query", "cell"]).aggregate(
                [("score", "max")]
            )
            query, cell, max_score = (
                cell_scores[name].to_numpy() for name in ("query", "cell", "score_max")
            )
            centre_similarity = np.einsum("ij,ij->i", queries[query], centres[cell])
            yield pa.record_batch(
                {"query": query, "nearness": centre_similarity, "score": max_score}
            )

    candidates = targets.mapInArrow(
        score_batches, "query bigint, nearness double, score float"
    )
    return candidates.groupBy("query", "nearness").agg(F.max("score").alias("score"))


def _probes_of_matches(
    sample: pa.Table,
    targets: DataFrame,
    centres: np.ndarray,
    min_score: float,
    tolerance: float,
    apart: str | None,
) -> list[int]:
    """Count the probes each matched query needs to get within ``tolerance`` of its best score."""
    best_score = col("best")
    nearest_cells = (
        _find_cells_within_tolerance(
            sample, targets, centres, min_score, tolerance, apart
        )
        .withColumn("best", F.max("score").over(Window.partitionBy("query")))
        .filter((best_score >= min_score) & (col("score") >= best_score - tolerance))
        .groupBy("query")
        .agg(F.max("nearness").alias("nearness"))
        .toArrow()
    )
    queries = to_unit_vectors(sample)[nearest_cells["query"].to_numpy()]
    thresholds = nearest_cells["nearness"].to_numpy() - 1e-12
    return [
        int((centres @ query >= threshold).sum())
        for query, threshold in zip(queries, thresholds)
    ]


def estimate_n_probes(
    queries: DataFrame,
    targets: DataFrame,
    centres: np.ndarray,
    min_score: float,
    tolerance: float,
    recall: float,
    seed: int,
    apart: str | None = None,
) -> int:
    """Estimate the number of cells to probe from an exact search on a sample of ``queries``.

    Among queries whose best score reaches ``min_score``, the fraction ``recall`` must get within
    ``tolerance`` of that score. Pairs with the same value in the ``apart`` column are excluded. The
    sample grows until it has enough matches for a reliable estimate or includes all queries.
    """
    sample_key = deterministic_rand("domain_id", seed)
    n_queries = queries.count()
    probe_counts = []
    n_sampled = 0
    batch_size = _FIRST_TUNING_QUERIES
    while (
        len(centres) and len(probe_counts) < _TELLING_MATCHES and n_sampled < n_queries
    ):
        in_batch = (sample_key >= n_sampled / n_queries) & (
            sample_key < (n_sampled + batch_size) / n_queries
        )
        if (sample := queries.filter(in_batch).toArrow()).num_rows:
            probe_counts += _probes_of_matches(
                sample, targets, centres, min_score, tolerance, apart
            )
        n_sampled = n_sampled + batch_size
        batch_size = min(4 * batch_size, _TUNING_QUERIES_AT_ONCE)
    return max(
        int(np.quantile(probe_counts or [0], recall, method="higher")), _MIN_PROBES
    )


def compare_in_cells(
    queries: DataFrame,
    targets: DataFrame,
    ids: tuple[str, str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Apply ``compare`` to the queries and targets of each ``cell``; both must be cheap to reread.

    Skewed cells are split into tiles, so a task gets at most about ``tile_side`` rows per side.
    """

    def count_splits(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("cell").agg(
            compute_split_count(count("*"), tile_side).alias(alias)
        )

    split_counts = count_splits(queries, "left_splits").join(
        count_splits(targets, "right_splits"), "cell"
    )
    tile_layout = broadcast_if_small(checkpoint(split_counts))
    tiled_inputs = assign_tiles(
        queries.join(tile_layout, "cell"),
        targets.join(tile_layout, "cell"),
        ids,
        (col("left_splits"), col("right_splits")),
    )
    return compare_tiles(tiled_inputs, compare, schema, within=["cell"])
