"""Annotate datasets using only domain embeddings, without the external tool."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, struct, to_json

from foldcensus.conventions import DOMAIN_KEY
from foldcensus.functions.names import extract_protein_id
from foldcensus.operators.hits import get_first_hit_families, filter_valid_hits
from foldcensus.operators.joins import skew_join
from foldcensus.operators.proteins import protein_results
from foldcensus.plans.folders import Folders
from foldcensus.plans.publish import publish_summaries
from foldcensus.runtime import checkpoint, run_concurrently, repartition_if_needed
from foldcensus.vectors.embeddings import is_valid_embedding, get_invalid_embeddings
from foldcensus.vectors.exact import MIN_SCORE, Library


def store_matches(
    domains: DataFrame,
    library: Library,
    folders: Folders,
    k: int = 5,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Write each domain's top ``k`` matches to ``library_hits``, in the tool's hit format."""
    metadata = to_json(struct("cath"), {"ignoreNullFields": "false"})
    hits = library.search(repartition_if_needed(domains), k, min_score).withColumn(
        "metadata", metadata
    )
    return folders.table(domains.sparkSession, "library_hits").replace(hits)


def annotate_embeddings(
    domains: DataFrame, library: Library, folders: Folders
) -> DataFrame:
    """Count each domain's best match as one hit, and publish the summaries and statistics.

    Domains with invalid embeddings are written to the ``unusable_embeddings`` table. Returns each
    dataset's totals, including its count of valid domains.
    """
    spark = domains.sparkSession
    matches = library.best_matches(repartition_if_needed(domains)).filter(
        col("cath_id").isNotNull()
    )
    results = protein_results(
        matches.withColumn("protein_id", extract_protein_id("query")), "domain_id"
    )
    datasets = domains.groupBy("organism").agg(
        count_if(is_valid_embedding()).alias("n_domains")
    )
    totals, _ = run_concurrently(
        spark,
        lambda: publish_summaries(checkpoint(results), datasets, folders),
        lambda: folders.table(spark, "unusable_embeddings").replace(
            get_invalid_embeddings(domains)
        ),
    )
    return totals


def compute_agreement(
    domains: DataFrame, library: Library, hits: DataFrame
) -> DataFrame:
    """Count, per dataset, how often a domain's best match and first tool hit share a family."""
    search_matches = library.best_matches(
        repartition_if_needed(domains.select("domain_id", *DOMAIN_KEY, "embedding"))
    )
    tool_matches = get_first_hit_families(filter_valid_hits(hits)).withColumnRenamed(
        "cath_id", "tool_family"
    )
    search_family = col("cath_id")
    tool_family = col("tool_family")
    return (
        skew_join(search_matches, tool_matches, DOMAIN_KEY, "left")
        .groupBy("organism")
        .agg(
            count_if(search_family == tool_family).alias("n_agree"),
            count_if(search_family != tool_family).alias("n_differ"),
            count_if(search_family.isNotNull() & tool_family.isNull()).alias(
                "n_search_only"
            ),
            count_if(search_family.isNull() & tool_family.isNotNull()).alias(
                "n_tool_only"
            ),
            count_if(search_family.isNull() & tool_family.isNull()).alias("n_neither"),
        )
    )
