"""Embedding validation, and helpers for processing embeddings as NumPy matrices."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    lit,
    when,
    xxhash64,
)

DIMENSIONS = 64

# Maximum number of scores that a task computes at once; small enough to fit in the CPU cache.
_MAX_SCORES_PER_SLICE = 1 << 20


def _get_reject_reason() -> Column:
    max_value = array_max("embedding")
    min_value = array_min("embedding")
    # array_contains returns null, not false, if the value is absent and the array contains a null.
    has_no_nan_or_null = array_contains(
        "embedding", lit(math.nan).cast("float")
    ).eqNullSafe(False)
    return (
        when(col("embedding").isNull(), "no_embedding")
        .when(F.size("embedding") != DIMENSIONS, "wrong_length")
        .when(
            ~has_no_nan_or_null | (max_value == math.inf) | (min_value == -math.inf),
            "not_finite",
        )
        .when((max_value == 0) & (min_value == 0), "all_zero")
    )


def is_valid_embedding() -> Column:
    """Check that ``embedding`` has exactly 64 values, all finite and not all zero."""
    return _get_reject_reason().isNull()


def filter_valid_embeddings(df: DataFrame) -> DataFrame:
    """Return the rows with a valid embedding."""
    return df.filter(is_valid_embedding())


def get_invalid_embeddings(df: DataFrame) -> DataFrame:
    """Return the rows with an invalid embedding, adding a ``reject_reason`` column."""
    return df.filter(~is_valid_embedding()).withColumn(
        "reject_reason", _get_reject_reason()
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of ``DIMENSIONS``-length vectors to a float64 matrix."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(-1, DIMENSIONS)


def to_raw_vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the embeddings of ``rows``, which must be valid, as an unnormalized matrix."""
    return to_matrix(rows["embedding"])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def to_unit_vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the embeddings of ``rows``, which must be valid, as an L2-normalized matrix."""
    return l2_normalize(to_raw_vectors(rows))


def create_vector_df(
    spark: SparkSession, column: str, matrix: np.ndarray, **extra_columns
) -> DataFrame:
    """Create a single-partition DataFrame of ``extra_columns`` and model vectors in ``column``."""
    vectors = pa.array(list(matrix), pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({**extra_columns, column: vectors})).coalesce(
        1
    )


def get_row_slices(n_rows: int, row_width: int) -> list[slice]:
    """Split rows into slices small enough to score against ``row_width`` vectors at once."""
    step = max(_MAX_SCORES_PER_SLICE // max(row_width, 1), 64)
    return [slice(start, start + step) for start in range(0, max(n_rows, 1), step)]


def deterministic_rand(id_column: str, seed: int) -> Column:
    """Hash ``id_column`` and ``seed`` to a reproducible pseudorandom number from 0 to 1."""
    return xxhash64(lit(seed), id_column) / 2.0**64 + 0.5


def collect_sample(
    df: DataFrame, n_rows: int, id_column: str, size: int, seed: int
) -> pa.Table:
    """Collect a reproducible sample of up to ``size`` rows, to seed or tune a distributed step."""
    sample_key = deterministic_rand(id_column, seed)
    oversampled = df.filter(sample_key <= 1.5 * size / max(n_rows, 1))
    return oversampled.orderBy(sample_key, id_column).limit(size).toArrow()


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape results of ``batch_fn`` over all batches, per partition then globally."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        positions = np.flatnonzero(total)
        yield pa.record_batch({"position": positions, "value": total[positions]})

    partial_sums = df.mapInArrow(sum_partition, "position bigint, value double")
    sums = partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.flat[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return result


def sum_by_label(vectors: np.ndarray, labels: np.ndarray, n_labels: int) -> np.ndarray:
    """Return one row per label: the sum of its vectors, followed by their count."""
    column_sums = [
        np.bincount(labels, column, n_labels)
        for column in np.ascontiguousarray(vectors.T)
    ]
    return np.column_stack([*column_sums, np.bincount(labels, minlength=n_labels)])
