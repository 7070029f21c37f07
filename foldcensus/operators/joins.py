"""Join strategies for data with skewed keys."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

TILE_KEY = ("left_tile", "right_tile")
MAX_BROADCAST_KEYS = 500_000
MAX_PUSHDOWN_KEYS = 256


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed partition only if the join has its own shuffle on both sides and no
    later step relies on its partitioning. An aggregation on the same keys, before or after,
    prevents that. Adding a hash of the keys as a join key stops the two from sharing a shuffle.
    """
    key_hash = xxhash64(*keys)
    hashed_facts = facts.withColumn("_route", key_hash)
    return hashed_facts.join(
        lookup.withColumn("_route", key_hash), [*keys, "_route"], how
    ).drop("_route")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    This triggers a count, so ``df`` should be materialized and narrow. Broadcasting avoids
    shuffling a table of file contents; above the limit the join falls back to a shuffle.
    """
    return broadcast(df) if df.count() <= max_rows else df


def semi_join_with_pushdown(
    df: DataFrame, keys_df: DataFrame, pushdown_col: str
) -> DataFrame:
    """Left semi join ``df`` to the materialized ``keys_df`` on all columns of ``keys_df``.

    If there are few keys, their ``pushdown_col`` values are also pushed down as a filter, which
    lets a Parquet scan skip most of the table.
    """
    key_values = (
        keys_df.select(pushdown_col)
        .limit(MAX_PUSHDOWN_KEYS + 1)
        .toArrow()[0]
        .to_pylist()
    )
    if len(key_values) > MAX_PUSHDOWN_KEYS:
        return df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")
    candidates = df.filter(col(pushdown_col).isin(key_values))
    return candidates.join(broadcast(keys_df), keys_df.columns, "left_semi")


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    id_cols: tuple[str, str],
    split_counts: tuple[Column, Column],
) -> tuple[DataFrame, DataFrame]:
    """Partition a pairwise comparison into tiles of bounded size, keyed by ``TILE_KEY``.

    Each side is hash-partitioned by id according to ``split_counts`` and replicated once per split
    of the other side, so each pair of left and right rows occurs in exactly one tile.
    """

    def add_tile_keys(df: DataFrame, side: int, other_side: int) -> DataFrame:
        side_tile = pmod(xxhash64(id_cols[side]), split_counts[side]).cast("int")
        other_tiles = sequence(lit(0), split_counts[other_side].cast("int") - 1)
        return df.withColumn(TILE_KEY[side], side_tile).withColumn(
            TILE_KEY[other_side], explode(other_tiles)
        )

    return add_tile_keys(left, 0, 1), add_tile_keys(right, 1, 0)


def compare_tiles(
    sides: tuple[DataFrame, DataFrame],
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply ``compare_fn`` to the left and right rows of each tile from :func:`assign_tiles`."""
    # toDF gives each side distinct column references even if both come from the same DataFrame.
    left, right = (
        side.toDF(*side.columns).groupBy(*within, *TILE_KEY) for side in sides
    )
    return left.cogroup(right).applyInArrow(compare_fn, schema)


def compute_split_count(n_rows: Column | int, rows_per_tile: int) -> Column:
    """Return the number of splits needed for at most about ``rows_per_tile`` rows per side."""
    return greatest(ceil(lit(n_rows) / rows_per_tile), lit(1))
