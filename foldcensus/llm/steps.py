"""Checkpointing helpers that split a long job into steps that survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldcensus.filesystem import remove_folder
from foldcensus.runtime import copies_in, new_temp_folder, materialize

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROWS_PER_PAGE = "parquet.page.row.count.limit"
_CODEC = "spark.sql.parquet.compression.codec"


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and let Spark clean up the upstream shuffle files.

    A job then only needs enough local disk for its largest step, not for all steps combined.
    """
    with _temporary_conf(rows.sparkSession, _FREE_SHUFFLES, "true"):
        return materialize(rows)


def materialize_sorted(rows: DataFrame, column: str) -> DataFrame:
    """Like :func:`stored`, with small sorted pages so range filters on ``column`` skip data."""
    with _temporary_conf(rows.sparkSession, _ROWS_PER_PAGE, "1000"):
        return stored(rows.sortWithinPartitions(column))


def materialize_compressed(rows: DataFrame) -> DataFrame:
    """Like :func:`stored`, with zstd for large, long-lived data: slower to write, but smaller."""
    with _temporary_conf(rows.sparkSession, _CODEC, "zstd"):
        return stored(rows)


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job``, then delete its intermediate checkpoints."""
    checkpoint_dir = new_temp_folder(spark, "steps")
    try:
        with copies_in(spark, checkpoint_dir):
            result_df = job()
        return stored(result_df)
    finally:
        # The job may have written no checkpoints, or the storage may be accessible only to Spark.
        with suppress(OSError, pa.ArrowException):
            remove_folder(checkpoint_dir)


def collect_as_arrow(rows: DataFrame) -> pa.Table:
    """Collect a bounded result as an Arrow table, leaving no checkpoint or shuffle files."""
    with _temporary_conf(rows.sparkSession, _FREE_SHUFFLES, "true"):
        # A DataFrame captures this setting at creation, so create a new one.
        return rows.select("*").toArrow()
