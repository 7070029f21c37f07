"""Exact cosine similarity search of domains against the labelled library."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc_nulls_last, lit, row_number, when
from pyspark.sql.types import StructType

from foldcensus.conventions import UNLABELLED_FAMILY
from foldcensus.operators.joins import compare_tiles, compute_split_count, assign_tiles
from foldcensus.vectors.embeddings import (
    DIMENSIONS,
    to_raw_vectors,
    get_row_slices,
    l2_normalize,
    filter_valid_embeddings,
)

MIN_SCORE = 0.7
MAX_BROADCAST_ENTRIES = 200_000

# Upper bounds on the float32 and float64 rounding error in the cosine of two unit vectors.
_SINGLE_MARGIN, _DOUBLE_MARGIN = 2e-5, 1e-13
_MATCH_SCHEMA = "rank int, target_id string, cath string, score double"


def compute_exact_cosines(
    queries: np.ndarray, targets: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of the selected pairs, preserving ties.

    With a matrix product or pre-normalized vectors, rounding error would break ties arbitrarily.
    """
    cosines = []
    for row_slice in get_row_slices(len(rows), 16 * DIMENSIONS):
        a = queries[rows[row_slice]]
        b = targets[columns[row_slice]]
        cosines.append(
            (a * b).sum(axis=1) / np.sqrt((a**2).sum(axis=1) * (b**2).sum(axis=1))
        )
    return np.concatenate(cosines)


def _get_top_k_mask(
    scores: np.ndarray, k: int, min_score: float, margin: float
) -> np.ndarray:
    thresholds = np.full(len(scores), min_score, scores.dtype)
    if k < scores.shape[1]:
        kth_best = (
            scores.max(axis=1) if k == 1 else np.partition(scores, -k, axis=1)[:, -k]
        )
        thresholds = np.maximum(thresholds, kth_best)
    return scores >= (thresholds - margin)[:, None]


def iter_candidate_pairs(
    queries: np.ndarray,
    targets: np.ndarray,
    k: int,
    min_score: float,
    groups: tuple[np.ndarray, np.ndarray] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices of top-``k`` candidate pairs for each slice of queries.

    Candidates are selected in single precision. If ``groups`` is given, pairs whose query and
    target are in the same group are excluded.
    """
    targets_f32 = l2_normalize(targets).astype(np.float32).T
    for row_slice in get_row_slices(len(queries), len(targets)):
        unit_queries = l2_normalize(queries[row_slice])
        scores = unit_queries.astype(np.float32) @ targets_f32
        if groups is not None:
            scores[np.equal.outer(groups[0][row_slice], groups[1])] = -np.inf
        candidate_mask = _get_top_k_mask(scores, k, min_score, _SINGLE_MARGIN)
        # Single precision prunes few pairs among near-duplicates, and a second matrix product in
        # double precision is cheaper than scoring them individually.
        if np.count_nonzero(candidate_mask) > 8 * k * len(scores):
            scores = np.where(
                candidate_mask, unit_queries @ l2_normalize(targets).T, -np.inf
            )
            candidate_mask = _get_top_k_mask(scores, k, min_score, _DOUBLE_MARGIN)
        rows, columns = np.divmod(np.flatnonzero(candidate_mask), max(len(targets), 1))
        yield rows + row_slice.start, columns


def find_top_matches(
    queries: np.ndarray,
    targets: np.ndarray,
    k: int = 1,
    min_score: float = -2.0,
    groups: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, ...]:
    """Return the row, column, score and rank of each query's top ``k`` targets.

    Ties are broken by the lowest target index.
    """
    matches = []
    for rows, columns in iter_candidate_pairs(queries, targets, k, min_score, groups):
        scores = compute_exact_cosines(queries, targets, rows, columns)
        order = np.lexsort((-scores, rows))
        rows = rows[order]
        columns = columns[order]
        scores = scores[order]
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
        is_match = (ranks <= k) & (scores >= min_score)
        matches.append(
            (rows[is_match], columns[is_match], scores[is_match], ranks[is_match])
        )
    return tuple(map(np.concatenate, zip(*matches)))


def _prepare_library(entries: pa.Table) -> tuple[pa.Table, np.ndarray]:
    sorted_entries = entries.sort_by("target_id")
    return sorted_entries.select(["target_id", "cath"]), to_raw_vectors(sorted_entries)


def _match_domains(
    domains: pa.Table,
    passthrough_columns: list[str],
    library: tuple[pa.Table, np.ndarray],
    k: int,
    min_score: float,
) -> pa.Table:
    """Left-join each domain's ``passthrough_columns`` to its top ``k`` library matches."""
    labels, targets = library
    rows, columns, scores, ranks = find_top_matches(
        to_raw_vectors(domains), targets, k, min_score
    )
    unmatched_rows = np.setdiff1d(np.arange(domains.num_rows), rows)
    matched_labels = labels.take(columns).combine_chunks()
    result = domains.select(passthrough_columns).take(
        np.concatenate([rows, unmatched_rows])
    )
    for name, values in (
        ("rank", pa.array(ranks, pa.int32())),
        ("target_id", matched_labels["target_id"].combine_chunks()),
        ("cath", matched_labels["cath"].combine_chunks()),
        ("score", pa.array(scores)),
    ):
        padded = pa.concat_arrays([values, pa.nulls(len(unmatched_rows), values.type)])
        result = result.append_column(name, padded)
    return result


class Library:
    """A searchable library of the valid entries in a ``target_id, cath, embedding`` table.

    A library of up to ``max_broadcast_entries`` is broadcast, so domains are searched without a
    shuffle. A larger one is compared tile by tile, and the top matches of the tiles are merged.
    """

    def __init__(
        self, entries: DataFrame, max_broadcast_entries: int = MAX_BROADCAST_ENTRIES
    ):
        self._entries = filter_valid_embeddings(entries).select(
            "target_id", "cath", "embedding"
        )
        self._size = self._entries.count()
        self._tile_side = max_broadcast_entries
        self._broadcast = None
        if self._size <= max_broadcast_entries:
            sc = entries.sparkSession.sparkContext
            self._broadcast = sc.broadcast(_prepare_library(self._entries.toArrow()))

    def search(
        self, domains: DataFrame, k: int = 5, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return each valid domain's top ``k`` entries with a cosine of at least ``min_score``.

        The ``embedding`` column is replaced by ``rank, target_id, cath, score``. Ties are broken
        by ``target_id``.
        """
        return self._search(domains, k, min_score).filter(col("score").isNotNull())

    def best_matches(
        self, domains: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Return each valid domain with its best ``target_id, cath_id, score``, null if unmatched."""
        family = when(
            col("score").isNotNull(), coalesce("cath", lit(UNLABELLED_FAMILY))
        )
        matches = self._search(domains, 1, min_score).drop("rank")
        return matches.withColumn("cath", family).withColumnRenamed("cath", "cath_id")

    def _search(self, domains: DataFrame, k: int, min_score: float) -> DataFrame:
        if k < 1:
            raise ValueError("k must be at least 1")
        domains = filter_valid_embeddings(domains)
        passthrough_schema = domains.drop("embedding").schema
        passthrough_columns = passthrough_schema.names
        broadcast = self._broadcast
        schema = StructType([*passthrough_schema, *StructType.fromDDL(_MATCH_SCHEMA)])

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = _match_domains(
                    pa.table(batch), passthrough_columns, broadcast.value, k, min_score
                )
                yield from matches.to_batches()

        def search_tile(tile_domains: pa.Table, tile_entries: pa.Table) -> pa.Table:
            return _match_domains(
                tile_domains,
                passthrough_columns,
                _prepare_library(tile_entries),
                k,
                min_score,
            )

        if broadcast is not None:
            return domains.mapInArrow(search_batches, schema)
        split_counts = tuple(
            compute_split_count(n, self._tile_side)
            for n in (domains.count(), self._size)
        )
        tiled_inputs = assign_tiles(
            domains, self._entries, ("domain_id", "target_id"), split_counts
        )
        rank_window = Window.partitionBy("domain_id").orderBy(
            desc_nulls_last("score"), "target_id"
        )
        return (
            compare_tiles(tiled_inputs, search_tile, schema)
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
            .filter(col("score").isNotNull() | (col("rank") == 1))
        )
