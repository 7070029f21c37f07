"""Incrementally update the daily HyperLogLog sketches of each family's distinct proteins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    hll_union_agg,
    lit,
    shiftright,
    zeroifnull,
)

from foldcensus.operators.families import build_daily_reach_sketches
from foldcensus.operators.hits import filter_classified_hits
from foldcensus.operators.joins import skew_join
from foldcensus.plans.folders import Folders


def update_reach_sketches(hits: DataFrame, folders: Folders) -> DataFrame:
    """Merge previously unseen hits into ``daily_family_sketches``, and return that table.

    Loads may repeat or overlap, so hits are deduplicated against ``sketched_hits``, a bitmap of
    processed ``hit_id`` values. The bitmap is written first, and its rows are only considered
    committed once the sketch table reaches their ``version``.
    """
    spark = hits.sparkSession
    sketch_table = folders.table(spark, "daily_family_sketches")
    bitmap_table = folders.table(spark, "sketched_hits")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (col("hit_id") % 64).cast("int")
    )
    hits = hits.withColumn("block", shiftright("hit_id", 6))
    bitmaps = hits.groupBy("block").agg(
        bit_or(bit_mask).alias("bits"), lit(sketch_table.version + 1).alias("version")
    )
    if sketch_table.version:
        committed_bitmaps = (
            bitmap_table.read()
            .filter(col("version") <= sketch_table.version)
            .groupBy("block")
            .agg(bit_or("bits").alias("bits"), F.max("version").alias("version"))
        )
        is_new = zeroifnull("bits").bitwiseAND(bit_mask) == 0
        hits = skew_join(hits, committed_bitmaps, ["block"], "left").filter(is_new)
        bitmaps = bitmaps.union(committed_bitmaps)
    bitmap_table.replace(bitmaps)
    return sketch_table.replace(
        sketch_table.together_with(
            build_daily_reach_sketches(filter_classified_hits(hits))
        )
        .groupBy("cath_code", "day")
        .agg(
            F.sum("n_hits").alias("n_hits"), hll_union_agg("proteins").alias("proteins")
        )
    )
