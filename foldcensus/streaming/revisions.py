"""Changelogs for incrementally aggregating other aggregates, such as a mean of per-protein means.

Spark's update mode emits a key's new state but not its previous one, so a downstream total would
have to be recomputed from all keys. Here each key is also summed over the current batch alone, and
subtracting that sum recovers the previous state. The cost of a batch therefore scales with the
batch size rather than the full history.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, current_timestamp, explode, lit, when

_BATCH_SUMS_TTL = "10 minutes"


def aggregate_running_and_batch_sums(
    stream: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Sum non-null ``measures`` per key, both cumulatively (null ``batch_time``) and per batch."""
    scopes = array(lit(None), current_timestamp())
    sums = [F.sum(value).alias(name) for name, value in measures.items()]
    return (
        stream.withColumn("scopes", scopes)
        .withColumn("batch_time", explode("scopes"))
        .withWatermark("batch_time", _BATCH_SUMS_TTL)
        .groupBy(*keys, "batch_time")
        .agg(*sums)
    )


def to_changelog(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert a batch from :func:`aggregate_running_and_batch_sums` to two rows per changed key.

    The retraction row (``sign`` -1) holds the sums before the batch, all 0 for a new key. The
    insertion row (``sign`` 1) holds the sums after it.
    """
    measure_cols = [name for name in batch.columns if name not in (*keys, "batch_time")]
    is_running_sum = col("batch_time").isNull()
    signs = when(is_running_sum, lit([-1, 1])).otherwise(lit([-1]))
    multiplier = when(is_running_sum, 1).otherwise(-1)
    sums = [F.sum(multiplier * col(name)).alias(name) for name in measure_cols]
    return batch.withColumn("sign", explode(signs)).groupBy(*keys, "sign").agg(*sums)
