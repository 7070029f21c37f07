"""Queries that train models on the tables and save them for later use."""

from pyspark.sql import DataFrame, SparkSession

from foldcensus.models.domain_class import (
    ClassModel,
    accuracy_by_class,
    build_class_examples,
)
from foldcensus.models.projection import Projection
from foldcensus.models.tool_runtime import (
    RuntimeModel,
    compute_test_errors,
    build_runtime_examples,
)
from foldcensus.operators.hits import filter_classified_hits
from foldcensus.plans.folders import Folders
from foldcensus.runtime import checkpoint, materialize
from foldcensus.sources.tables import read_table
from foldcensus.vectors.embeddings import filter_valid_embeddings


def learn_domain_class(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train a classifier on matched domains to predict the structural class of unmatched ones.

    The model is saved as ``class_model``, and its accuracy on held-out rows as ``class_accuracy``.
    """
    folders = Folders.of_run(spark, out)
    hits = filter_classified_hits(read_table(spark, data_dir, "search_hits"))
    examples = materialize(
        build_class_examples(read_table(spark, data_dir, "domain_vectors"), hits)
    )
    model = ClassModel.fit(examples)
    predictions = checkpoint(model.predict(examples))
    folders.table(spark, "class_model").replace(model.to_rows(spark))
    folders.table(spark, "class_accuracy").replace(accuracy_by_class(predictions))
    return predictions


def learn_tool_runtime(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit a model of tool runtime per protein against chain length, for estimating run cost.

    The model is saved as ``runtime_model``, and its error on held-out rows as ``runtime_errors``.
    """
    folders = Folders.of_run(spark, out)
    examples = checkpoint(
        build_runtime_examples(read_table(spark, data_dir, "segment_rows"))
    )
    model = RuntimeModel.fit(examples)
    predictions = examples.withColumn("predicted_s", model.seconds("nres"))
    folders.table(spark, "runtime_model").replace(model.to_rows(spark))
    folders.table(spark, "runtime_errors").replace(compute_test_errors(predictions))
    return predictions.select("segment_id", "split", "runtime_s", "predicted_s")


def project_domain_vectors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Project each valid domain embedding onto the first two principal components.

    The components are fitted across all datasets, so the datasets can be plotted together. They
    are saved as ``projection``.
    """
    domains = filter_valid_embeddings(read_table(spark, data_dir, "domain_vectors"))
    projection = Projection.fit(domains)
    Folders.of_run(spark, out).table(spark, "projection").replace(
        projection.to_rows(spark)
    )
    return projection.apply(domains)
