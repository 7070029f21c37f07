"""Reconcile the tool's segmentation output with its hits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from foldcensus.conventions import PROTEIN_KEY
from foldcensus.functions.names import extract_protein_id
from foldcensus.functions.numbers import sum_or_zero
from foldcensus.operators.hits import parse_chopping_ranges


def get_latest_segments(
    segments: DataFrame, columns: Sequence[str] = ("nres", "ndom")
) -> DataFrame:
    """Return ``columns`` from the latest segmentation record of each protein."""
    latest = F.max(struct("written_at", "segment_id", *columns))
    return (
        segments.groupBy("organism", col("filename").alias("protein_id"))
        .agg(latest.alias("latest"))
        .select(*PROTEIN_KEY, *(f"latest.{name}" for name in columns))
    )


def _with_protein_id(hits: DataFrame) -> DataFrame:
    return hits.withColumn("protein_id", extract_protein_id("query"))


def find_unmatched_proteins(segments: DataFrame, hits: DataFrame) -> DataFrame:
    """Return segmented proteins without hits, with a ``reason``: no domains, no match, unknown."""
    ndom = col("ndom")
    reason = (
        when(ndom == 0, "no_domains").when(ndom > 0, "no_match").otherwise("unknown")
    )
    matched = _with_protein_id(hits).select(*PROTEIN_KEY).distinct()
    unmatched = get_latest_segments(segments).join(
        matched, list(PROTEIN_KEY), "left_anti"
    )
    return unmatched.withColumn("reason", reason)


def reconcile_segments_with_hits(segments: DataFrame, hits: DataFrame) -> DataFrame:
    """Count matched proteins, matched domains and segment/hit discrepancies per dataset."""
    query_counts = (
        _with_protein_id(hits)
        .groupBy(*PROTEIN_KEY)
        .agg(count_distinct("query").alias("n_queries"))
    )
    is_segmented = col("is_segmented")
    n_queries = col("n_queries")
    return (
        get_latest_segments(segments)
        .withColumn("is_segmented", lit(True))
        .join(query_counts, list(PROTEIN_KEY), "full_outer")
        .groupBy("organism")
        .agg(
            count(is_segmented).alias("n_segmented"),
            count_if(is_segmented & n_queries.isNotNull()).alias("n_with_hits"),
            count_if(is_segmented.isNull()).alias("n_hits_only"),
            sum_or_zero("ndom").alias("n_domains"),
            sum_or_zero(when(is_segmented, n_queries)).alias("n_matched_domains"),
            count_if(n_queries > col("ndom")).alias("n_excess"),
        )
    )


def coverage(segments: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute the number and fraction of each segmented protein's residues in matched domains.

    Uses a sweep line over ranges sorted by start instead of exploding them into positions. Only the
    longest range per start is kept, so window partitions stay small for proteins with many hits.
    """
    spans = (
        parse_chopping_ranges(_with_protein_id(hits))
        .select(*PROTEIN_KEY, inline("ranges"))
        .groupBy(*PROTEIN_KEY, "first")
        .agg(F.max("last").alias("last"))
    )
    protein_window = Window.partitionBy(*PROTEIN_KEY).orderBy("first")
    preceding_window = protein_window.rowsBetween(Window.unboundedPreceding, -1)
    exclusive_start = greatest(
        F.max("last").over(preceding_window), col("first") - 1, lit(0)
    )
    clamped_end = least(coalesce("last", lit(0)), "nres")
    return (
        get_latest_segments(segments)
        .filter(col("nres") > 0)
        .join(spans, list(PROTEIN_KEY), "left")
        .withColumn("newly_covered", greatest(clamped_end - exclusive_start, lit(0)))
        .groupBy(*PROTEIN_KEY, "nres")
        .agg(F.sum("newly_covered").alias("n_covered"))
        .withColumn("coverage", col("n_covered") / col("nres"))
    )
