"""Deterministic sampling. Rows are ordered by a seeded hash, independent of partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, shiftright, xxhash64

from foldcensus.operators.ranking import with_running_total

SPOT_CHECK_LIMIT = 8
TRIAL_FILE_LIMIT = 100
_HASH_BUCKET_BITS = 10


def _lot(identity: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed), "organism", *identity)


def _is_within_fraction(rank_col: str, total_col: str, one_in: int) -> Column:
    """Return whether a 1-based rank is at most ``ceil(total / one_in)``."""
    return (col(rank_col) - 1) * one_in < col(total_col)


def spot_sample(
    rows: DataFrame,
    identity: str,
    seed: int = 0,
    one_in: int = 10,
    limit: int = SPOT_CHECK_LIMIT,
) -> DataFrame:
    """Sample ``1 / one_in`` of each dataset's rows, up to ``limit``. Rows must be distinct.

    Adds ``draw_no`` and the dataset's ``n_candidates``. Spark applies the limit within each
    partition before the shuffle, so a large dataset is never sorted in one task.
    """
    hash_window = Window.partitionBy("organism").orderBy(
        _lot([identity], seed), identity
    )
    candidate_counts = rows.groupBy("organism").agg(count("*").alias("n_candidates"))
    return (
        rows.withColumn("draw_no", row_number().over(hash_window))
        .filter(col("draw_no") <= limit)
        .join(candidate_counts, "organism")
        .filter(_is_within_fraction("draw_no", "n_candidates", one_in))
    )


def exact_share_sample(
    rows: DataFrame, identity: str, seed: int = 0, one_in: int = 10
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each dataset's ``n`` rows and add ``n_candidates``."""
    bucket = shiftright("_lot", 64 - _HASH_BUCKET_BITS)
    hashed = rows.withColumn("_lot", _lot([identity], seed))
    return (
        with_running_total(hashed, ["organism"], ["_lot", identity], bucket, lit(1))
        .filter(_is_within_fraction("running", "total", one_in))
        .withColumnRenamed("total", "n_candidates")
        .drop("_lot", "running")
    )


def take_first_files(files: DataFrame, n: int = TRIAL_FILE_LIMIT) -> DataFrame:
    """Return the files with the first ``n`` paths in sort order, found without reading content."""
    max_path = (
        files.select("path").orderBy("path").limit(n).agg(F.max("path")).first()[0]
    )
    return files.filter(col("path") <= lit(max_path))
