"""Predict a domain's structural class (the top level of its CATH code) from its embedding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from foldcensus.conventions import DOMAIN_KEY
from foldcensus.models.holdout import assign_split
from foldcensus.operators.hits import get_first_hit_families
from foldcensus.operators.joins import skew_join
from foldcensus.vectors.embeddings import (
    DIMENSIONS,
    to_matrix,
    get_row_slices,
    sum_over_batches,
    sum_by_label,
    to_unit_vectors,
    filter_valid_embeddings,
    create_vector_df,
)

_RIDGE_PENALTY = 1e-3


def build_class_examples(domains: DataFrame, hits: DataFrame) -> DataFrame:
    """Return domains with valid embeddings, adding ``split`` and ``true_class``.

    The label is taken from each domain's first classified hit.
    """
    labelled = skew_join(
        filter_valid_embeddings(domains),
        get_first_hit_families(hits),
        DOMAIN_KEY,
        "left",
    )
    return labelled.withColumn("true_class", substring_index("cath_id", ".", 1)).select(
        "domain_id",
        assign_split("domain_id", "true_class").alias("split"),
        "true_class",
        "embedding",
    )


def accuracy_by_class(predictions: DataFrame) -> DataFrame:
    """Return the test row count and prediction accuracy for each class."""
    is_correct = col("predicted_class").eqNullSafe(col("true_class"))
    return (
        predictions.filter(col("split") == "test")
        .groupBy("true_class")
        .agg(
            count("*").alias("n_test"), avg(is_correct.cast("double")).alias("accuracy")
        )
    )


@dataclass(frozen=True)
class ClassModel:
    """Linear discriminant analysis classifier with one row of ``weights`` and one bias per class.

    Fitting needs only the class means and a pooled covariance matrix, so it takes a single pass
    over the embeddings, whereas logistic regression takes one pass per iteration.
    """

    classes: pa.Array
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> "ClassModel":
        """Fit the model on the ``train`` split of ``examples``."""
        train_df = examples.filter(col("split") == "train").select(
            "true_class", "embedding"
        )
        classes_df = train_df.select("true_class").distinct().sort("true_class")
        classes = classes_df.toArrow()[0].combine_chunks()

        def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
            vectors = to_unit_vectors(batch)
            labels = pc.index_in(batch["true_class"], classes)
            gram_matrix = np.column_stack([vectors.T @ vectors, np.zeros(DIMENSIONS)])
            return np.vstack(
                [gram_matrix, sum_by_label(vectors, labels.to_numpy(), len(classes))]
            )

        totals = sum_over_batches(
            train_df, compute_batch_stats, (DIMENSIONS + len(classes), DIMENSIONS + 1)
        )
        gram_matrix = totals[:DIMENSIONS, :-1]
        class_totals = totals[DIMENSIONS:]
        sums = class_totals[:, :-1]
        counts = class_totals[:, -1]
        means = sums / counts[:, None]
        pooled_cov = (gram_matrix - sums.T @ means) / max(counts.sum(), 1)
        weights = np.linalg.solve(
            pooled_cov + _RIDGE_PENALTY * np.eye(DIMENSIONS), means.T
        ).T
        return cls(classes, weights, np.log(counts) - (weights * means).sum(axis=1) / 2)

    @classmethod
    def from_rows(cls, model_df: DataFrame) -> "ClassModel":
        """Load a model serialized by :meth:`to_rows`."""
        table = model_df.toArrow().sort_by("name")
        classes = table["name"].combine_chunks()
        return cls(classes, to_matrix(table["weights"]), table["bias"].to_numpy())

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one ``name, bias, weights`` row per class."""
        return create_vector_df(
            spark, "weights", self.weights, name=self.classes, bias=self.biases
        )

    def predict(self, domains: DataFrame) -> DataFrame:
        """Replace the ``embedding`` column with ``predicted_class``.

        Embeddings must be valid. Predictions are null if the model had no training data.
        """
        classes = self.classes
        weights = self.weights
        biases = self.biases
        passthrough_df = domains.drop("embedding")
        if not len(classes):
            return passthrough_df.withColumn(
                "predicted_class", lit(None).cast("string")
            )

        def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in get_row_slices(batch.num_rows, len(classes)):
                    chunk = batch[row_slice]
                    predicted = classes.take(
                        (to_unit_vectors(chunk) @ weights.T + biases).argmax(axis=1)
                    )
                    yield chunk.drop_columns("embedding").append_column(
                        "predicted_class", predicted
                    )

        schema = StructType(
            [*passthrough_df.schema, StructField("predicted_class", StringType())]
        )
        return domains.mapInArrow(classify, schema)
