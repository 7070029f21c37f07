"""PCA of the normalized embeddings, for visualizing fold space in two dimensions."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldcensus.vectors.embeddings import (
    DIMENSIONS,
    to_matrix,
    sum_over_batches,
    to_unit_vectors,
    create_vector_df,
)


def _compute_moments(batch: pa.RecordBatch) -> np.ndarray:
    augmented = np.column_stack([to_unit_vectors(batch), np.ones(batch.num_rows)])
    return augmented.T @ augmented


@dataclass(frozen=True)
class Projection:
    """PCA model: the normalized embeddings' ``mean`` and top two principal ``directions``."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, domains: DataFrame) -> "Projection":
        """Fit on domains with valid embeddings, computing the covariance matrix in one pass."""
        moments = sum_over_batches(
            domains.select("embedding"),
            _compute_moments,
            (DIMENSIONS + 1, DIMENSIONS + 1),
        )
        moments /= max(moments[-1, -1], 1)
        mean = moments[-1, :-1]
        _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
        directions = eigenvectors.T[[-1, -2]]
        # Make each direction's largest-magnitude entry positive so the axis signs are deterministic.
        signs = np.sign(directions[[0, 1], np.abs(directions).argmax(axis=1)])
        return cls(mean, directions * signs[:, None])

    @classmethod
    def from_rows(cls, model_df: DataFrame) -> "Projection":
        """Load a model serialized by :meth:`to_rows`."""
        matrix = to_matrix(model_df.toArrow().sort_by("name")["vector"])
        return cls(matrix[0], matrix[1:])

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as three ``name, vector`` rows."""
        matrix = np.vstack([self.mean, self.directions])
        return create_vector_df(spark, "vector", matrix, name=["mean", "x", "y"])

    def apply(self, domains: DataFrame) -> DataFrame:
        """Project domains to ``domain_id, organism, x, y`` rows. Embeddings must be valid."""
        mean, directions = self.mean, self.directions

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, y = directions @ (to_unit_vectors(batch) - mean).T
                yield batch.drop_columns("embedding").append_column(
                    "x", x
                ).append_column("y", y)

        schema = "domain_id bigint, organism string, x double, y double"
        return domains.select("domain_id", "organism", "embedding").mapInArrow(
            project, schema
        )
