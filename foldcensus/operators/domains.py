"""Assign families to domains and analyse domain combinations within proteins.

Hits are never collected into arrays. Arrays hold either distinct families, which are bounded by
the library's labels, or the domains of a single chain, which are the output itself.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    md5,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    unhex,
    when,
)

from foldcensus.conventions import DOMAIN_KEY, PROTEIN_KEY
from foldcensus.functions.names import extract_protein_id
from foldcensus.functions.numbers import finite_or_null
from foldcensus.operators.hits import parse_chopping_ranges
from foldcensus.operators.joins import MAX_BROADCAST_KEYS, skew_join
from foldcensus.runtime import checkpoint, compute_task_count

_MEMBERS_PER_TASK = 2_000_000
_FAMILY_KEY = ("organism", "cath_code")


def _descending_sort_key(score: str) -> Column:
    return coalesce(-finite_or_null(score), lit(math.inf)).alias(score)


def select_best_hits(hits: DataFrame) -> DataFrame:
    """Return each domain's best hit, with its counts of candidate hits and families.

    Hits are ranked by highest ``max_tm``, then highest ``emb_score``, then lowest ``hit_id``.
    """
    sort_cols = ("max_tm", "emb_score", "hit_id", "target_id", "cath_id")
    return (
        hits.select(
            *DOMAIN_KEY, *map(_descending_sort_key, sort_cols[:2]), *sort_cols[2:]
        )
        .distinct()
        .groupBy(*DOMAIN_KEY)
        .agg(
            F.min(struct(*sort_cols)).alias("best"),
            count("*").alias("n_hits"),
            size(collect_set("cath_id")).cast("long").alias("n_families"),
        )
        .select(
            *DOMAIN_KEY,
            "best.hit_id",
            "best.target_id",
            "best.cath_id",
            "n_hits",
            "n_families",
        )
    )


def count_architectures(hits: DataFrame) -> DataFrame:
    """Count each dataset's proteins by their sequence of families along the chain, e.g. ``a>b>a``.

    A domain's family and position come from its earliest hit with a valid chopping.
    """
    domain_struct = struct(col("ranges")[0]["first"].alias("start"), "query", "cath_id")
    return (
        parse_chopping_ranges(hits)
        .groupBy(*DOMAIN_KEY)
        .agg(min_by(domain_struct, "hit_id").alias("domain"))
        .groupBy("organism", extract_protein_id("query"))
        .agg(sort_array(collect_list("domain"))["cath_id"].alias("chain"))
        .groupBy(
            "organism",
            array_join("chain", ">").alias("architecture"),
            size("chain").alias("n_domains"),
        )
        .agg(count("*").alias("n_proteins"))
    )


def _get_protein_family_layouts(hits: DataFrame) -> DataFrame:
    """Collect each protein's distinct families into a sorted ``layout`` array.

    Each element's ``only_domain`` is the family's domain, or null if it occurs on several.
    """
    domain_suffix = substr("query", length("protein_id") + 1)
    only_domain = when(
        F.min(domain_suffix) == F.max(domain_suffix), F.min(domain_suffix)
    )
    return (
        hits.groupBy(*PROTEIN_KEY, "cath_id")
        .agg(only_domain.alias("only_domain"))
        .groupBy(*PROTEIN_KEY)
        .agg(sort_array(collect_list(struct("cath_id", "only_domain"))).alias("layout"))
    )


def count_family_cooccurrences(
    hits: DataFrame, families_per_strip: int = 32
) -> DataFrame:
    """Count the proteins and datasets in which two families occur on different domains.

    To avoid a self-join on hits, each protein is reduced to its distinct families and identical
    layouts are aggregated into one weighted row. Long layouts are split into chunks of
    ``families_per_strip`` families to spread pair generation across tasks.
    """
    layout = col("layout")
    first = col("first")
    second = col("second")
    chunk_starts = sequence(lit(1), size(layout) - 1, lit(families_per_strip))
    chunk_families = F.slice(layout, "strip_start", lit(families_per_strip))
    remaining_families = F.slice(
        layout, col("strip_start") + col("offset") + 1, size(layout)
    )
    is_same_domain = coalesce(first["only_domain"] == second["only_domain"], lit(False))
    return (
        _get_protein_family_layouts(hits)
        .filter(size(layout) > 1)
        .withColumn("strip_start", explode(chunk_starts))
        .groupBy("organism", "layout", "strip_start")
        .count()
        .select("*", posexplode(chunk_families).alias("offset", "first"))
        .withColumn("second", explode(remaining_families))
        .filter(~is_same_domain)
        .groupBy(
            first["cath_id"].alias("family_a"), second["cath_id"].alias("family_b")
        )
        .agg(
            F.sum("count").alias("n_proteins"),
            count_distinct("organism").alias("n_organisms"),
        )
    )


def _build_candidate_sets(hits: DataFrame) -> DataFrame:
    """Return one row per family in each distinct candidate set, with the set's ``n_domains``."""
    return (
        hits.groupBy(*DOMAIN_KEY)
        .agg(sort_array(collect_set("cath_id")).alias("candidates"))
        .groupBy("organism", "candidates")
        .agg(count("*").alias("n_domains"))
        .withColumn("set_id", unhex(md5(to_json(struct("organism", "candidates")))))
        .withColumn("n_sole_domains", expr("if(size(candidates) = 1, n_domains, 0)"))
        .withColumn("cath_code", explode("candidates"))
        .drop("candidates")
    )


def _run_em_iteration(members: DataFrame) -> DataFrame:
    """Run one EM step, allocating each set's domains to its families by current ``abundance``."""
    share = col("abundance") / F.sum("abundance").over(Window.partitionBy("set_id"))
    return checkpoint(
        members.withColumn("share", share)
        .groupBy(*_FAMILY_KEY)
        .agg(
            F.sum("n_domains").alias("n_candidate_domains"),
            F.sum("n_sole_domains").alias("n_sole_domains"),
            F.sum(col("n_domains") * col("share")).alias("abundance"),
        )
    )


def estimate_family_abundance(
    hits: DataFrame,
    iterations: int = 10,
    max_broadcast_families: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Estimate family abundance by expectation-maximisation, counting each domain once.

    Each iteration distributes a domain's weight of 1 across its candidate families in proportion
    to their current abundance. Domains with identical candidates are equivalent, so they are
    pre-aggregated and the iterations never rescan the hits. If there are at most
    ``max_broadcast_families`` estimates, they are broadcast to avoid shuffling the candidate sets.
    """
    candidate_sets = checkpoint(_build_candidate_sets(hits))
    n_partitions = compute_task_count(
        hits.sparkSession, candidate_sets.count(), _MEMBERS_PER_TASK
    )
    members = (
        candidate_sets.repartition(n_partitions, "set_id")
        .sortWithinPartitions("set_id")
        .persist()
    )
    try:
        estimates = _run_em_iteration(members.withColumn("abundance", lit(1.0)))
        should_broadcast = estimates.count() <= max_broadcast_families
        for _ in range(iterations - 1):
            abundances = estimates.select(*_FAMILY_KEY, "abundance")
            abundances = broadcast(abundances) if should_broadcast else abundances
            estimates = _run_em_iteration(skew_join(members, abundances, _FAMILY_KEY))
        return estimates
    finally:
        members.unpersist()
