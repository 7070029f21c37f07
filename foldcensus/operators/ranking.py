"""Compute exact order statistics within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when


def latest(df: DataFrame, keys: Sequence[str], newest_by: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``newest_by``."""
    values = struct(*(name for name in df.columns if name not in keys))
    latest_rows = df.groupBy(*keys).agg(max_by(values, newest_by).alias("row"))
    return latest_rows.select(*keys, "row.*").select(*df.columns)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    weight: Column,
) -> DataFrame:
    """Add each group's cumulative ``weight`` by ``order`` as ``running``, and its sum as ``total``.

    ``bucket`` must be a coarse value that is non-decreasing in ``order``. Rows are sorted only
    within their bucket, and the weight of preceding buckets is added from a small aggregate.
    """
    bucket_keys = [*keys, "_bucket"]
    bucketed = df.withColumns({"_bucket": bucket, "_weight": weight})
    offset_window = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("_weight").alias("_size"))
        .select(
            *bucket_keys,
            (F.sum("_size").over(offset_window) - col("_size")).alias("_before"),
            F.sum("_size").over(Window.partitionBy(*keys)).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(offsets, bucket_keys)
        .withColumn("running", col("_before") + F.sum("_weight").over(running_window))
        .drop("_bucket", "_weight", "_before")
    )


def compute_exact_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Compute each group's ``median`` from its distinct values and the ``count`` of each."""
    ranked = with_running_total(counts, keys, [value_col], bucket, col("count"))
    twice_running = 2 * col("running")
    total = col("total")
    lower = F.min(when(twice_running >= total, col(value_col)))
    upper = F.min(when(twice_running > total, col(value_col)))
    return ranked.groupBy(*keys).agg((lower / 2 + upper / 2).alias("median"))
