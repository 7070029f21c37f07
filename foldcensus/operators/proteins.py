"""Aggregate hits into per-protein results and per-dataset statistics.

Every hit row counts, so a domain with two hits has double weight within its protein. Proteins are
then weighted equally within their dataset, regardless of hit count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
)

from foldcensus.conventions import PROTEIN_KEY
from foldcensus.functions.moments import moment_terms, with_exact_statistics
from foldcensus.functions.numbers import finite_or_null, split_for_summation

BIN_WIDTH = 10
N_BINS = 10
PERCENTILES = (5, 25, 50, 75, 95)


def _score_sums() -> list[Column]:
    score = finite_or_null("dom_plddt")
    coarse, fine = split_for_summation(score)
    return [
        count(score).alias("n_scored"),
        F.sum(coarse).alias("coarse"),
        F.sum(fine).alias("fine"),
    ]


def compute_protein_means(
    hits: DataFrame, keys: Sequence[str] = PROTEIN_KEY
) -> DataFrame:
    """Compute ``n_hits``, ``n_scored`` and ``mean_plddt`` per protein.

    ``n_scored`` and ``mean_plddt`` include only hits with a finite confidence score.
    """
    mean = try_divide(col("coarse") + col("fine"), "n_scored")
    return (
        hits.groupBy(*keys)
        .agg(count("*").alias("n_hits"), *_score_sums())
        .select(*keys, "n_hits", "n_scored", mean.alias("mean_plddt"))
    )


def count_protein_families(hits: DataFrame) -> DataFrame:
    """Return the ``count`` of hits per protein and ``cath_id``."""
    return hits.groupBy(*PROTEIN_KEY, "cath_id").count()


def protein_results(
    hits: DataFrame, order_col: str, keys: Sequence[str] = PROTEIN_KEY
) -> DataFrame:
    """Compute each protein's report fields: ``n_hits``, ``mean_plddt`` and ``families``.

    ``families`` is an array of ``(cath_id, count)`` in order of first appearance by ``order_col``.
    Hits are aggregated before they are collected, so it has one entry per family, not per hit.
    """
    per_family = hits.groupBy(*keys, "cath_id").agg(
        count("*").alias("count"), F.min(order_col).alias("first_seen"), *_score_sums()
    )
    family_entry = struct("first_seen", struct("cath_id", "count").alias("family"))
    return per_family.groupBy(*keys).agg(
        F.sum("count").alias("n_hits"),
        try_divide(F.sum("coarse") + F.sum("fine"), F.sum("n_scored")).alias(
            "mean_plddt"
        ),
        sort_array(collect_list(family_entry))["family"].alias("families"),
    )


def dataset_stats(proteins: DataFrame) -> DataFrame:
    """Compute ``n_proteins``, ``n_scored``, ``mean_plddt`` and ``plddt_std`` per dataset.

    The last two are the mean and population standard deviation of the protein means. For means in
    the range of confidence scores, the results are exactly reproducible regardless of row order.
    """
    score = col("mean_plddt")
    aggregates = proteins.groupBy("organism").agg(
        count("*").alias("n_proteins"),
        count(score).alias("n_scored"),
        avg(score).alias("rounded_mean"),
        stddev_pop(score).alias("rounded_deviation"),
        *(F.sum(term).alias(name) for name, term in moment_terms(score).items()),
    )
    return with_exact_statistics(aggregates).select(
        "organism",
        "n_proteins",
        "n_scored",
        coalesce("exact_mean", "rounded_mean").alias("mean_plddt"),
        coalesce("exact_deviation", "rounded_deviation").alias("plddt_std"),
    )


def filter_scored_proteins(proteins: DataFrame) -> DataFrame:
    """Return the proteins with a non-null mean confidence."""
    return proteins.filter(col("mean_plddt").isNotNull())


def compute_confidence_histogram(proteins: DataFrame) -> DataFrame:
    """Compute a ten-bin histogram of mean confidence per dataset.

    Empty bins are included, and the first and last bins are open-ended.
    """
    # Round to six decimals so floating-point error (e.g. 69.99999999999999) cannot change the bin.
    unclamped_bin = floor(F.round("mean_plddt", 6) / BIN_WIDTH)
    bin_no = least(greatest(unclamped_bin, lit(0)), lit(N_BINS - 1))
    bin_counts = array(*(count_if(col("bin_no") == i) for i in range(N_BINS)))
    return (
        filter_scored_proteins(proteins)
        .withColumn("bin_no", bin_no)
        .groupBy("organism")
        .agg(bin_counts.alias("counts"), count("*").alias("total"))
        .select("organism", "total", posexplode("counts").alias("bin_no", "n_proteins"))
        .select(
            "organism",
            (col("bin_no") * BIN_WIDTH).alias("bin_low"),
            "n_proteins",
            (col("n_proteins") / col("total")).alias("share"),
        )
    )


def compute_confidence_quantiles(
    proteins: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of mean confidence per dataset, to within ``1 / accuracy`` in rank."""
    estimates = percentile_approx(
        "mean_plddt", [p / 100 for p in percentiles], accuracy
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        filter_scored_proteins(proteins)
        .groupBy("organism")
        .agg(count("*").alias("n_proteins"), estimates.alias("estimates"))
        .select(
            "organism",
            "n_proteins",
            explode(by_percentile).alias("percentile", "plddt"),
        )
        .select("organism", "percentile", "n_proteins", "plddt")
    )
