"""Jobs that analyse the distribution, frequency and co-occurrence of domain families."""

from pyspark.sql import DataFrame, SparkSession

from foldcensus.operators import comparisons, domains, families
from foldcensus.operators.hits import filter_classified_hits, filter_valid_hits
from foldcensus.plans.folders import Folders
from foldcensus.plans.hit_tables import get_or_create_hit_table
from foldcensus.plans.library_update import update_hits
from foldcensus.plans.reach import update_reach_sketches
from foldcensus.runtime import checkpoint
from foldcensus.sinks.reports import write_family_summaries
from foldcensus.sinks.statistics import initialize_statistics
from foldcensus.sources.tables import read_table


def _read_classified_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_classified_hits(read_table(spark, data_dir, "search_hits"))


def family_summary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish ``{organism}_cath_summary.csv`` with the number of valid hits per family.

    A configured dataset with no hits gets a header-only file. Returns the rows written.
    """
    hits = filter_valid_hits(read_table(spark, data_dir, "search_hits"))
    summary = checkpoint(families.summarize_hits(hits))
    datasets = read_table(spark, data_dir, "dataset_configs")
    write_family_summaries(summary, datasets, Folders.of_run(spark, out).summaries)
    return summary


def top_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten families in each dataset by hit count.

    The cumulative share shows how strongly a few folds dominate the dataset.
    """
    return families.get_top_families(
        families.summarize_hits(_read_classified_hits(spark, data_dir))
    )


def family_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hit and protein counts by each prefix of the family code, such as ``3`` and ``3.40``.

    The four levels are class, architecture, topology and superfamily, from coarse to fine.
    """
    return families.rollup_by_hierarchy(_read_classified_hits(spark, data_dir))


def family_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per family with its protein count, dataset count and typical confidence.

    ``is_core`` flags the families present in every dataset.
    """
    return families.compute_family_profiles(_read_classified_hits(spark, data_dir))


def library_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the family labels recorded in hits with the current library.

    Returns the entries that were ``dropped``, ``unlabelled`` or ``relabelled``, with counts of the
    affected hits and proteins. High counts suggest that the search should be rerun.
    """
    library = read_table(spark, data_dir, "domain_library")
    return families.detect_label_drift(_read_classified_hits(spark, data_dir), library)


def apply_library_update(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync stored hits and published files with the current library, without rerunning the search.

    Returns each protein whose hits were relabelled or dropped, with its new mean and family table.
    """
    folders = Folders.of_run(spark, out)
    initialize_statistics(read_table(spark, data_dir, "prior_stats"), folders.summaries)
    table = get_or_create_hit_table(read_table(spark, data_dir, "search_hits"), folders)
    return update_hits(table, read_table(spark, data_dir, "domain_library"), folders)


def approx_family_reach(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate the distinct protein count per family from stored daily sketches.

    Later loads into the same ``out`` are merged incrementally, without rereading old hits.
    Previously loaded hits are skipped.
    """
    hits = read_table(spark, data_dir, "search_hits")
    return families.estimate_reach_from_sketches(
        update_reach_sketches(hits, Folders.of_run(spark, out))
    )


def family_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each family's share of a dataset's proteins with its share in all other datasets.

    A ``fold`` above 1 means that the family is enriched in the dataset, and 0 that it is absent.
    """
    return comparisons.compute_enrichment(_read_classified_hits(spark, data_dir))


def organism_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise similarity between datasets based on their family composition.

    ``jaccard`` uses only family presence, while ``cosine`` also accounts for frequency.
    """
    return comparisons.compute_similarity(
        families.summarize_hits(_read_classified_hits(spark, data_dir))
    )


def best_hit_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-scoring hit for each domain.

    ``n_families`` above 1 indicates that the domain's hits disagree on the family.
    """
    return domains.select_best_hits(_read_classified_hits(spark, data_dir))


def domain_architectures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count proteins by domain architecture, the sequence of their families in chain order.

    This shows which multi-domain arrangements recur within a dataset.
    """
    return domains.count_architectures(_read_classified_hits(spark, data_dir))


def family_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs of families that co-occur in the same protein.

    A pair is counted once per protein, and only across two different domains, because competing
    hits on one domain are alternative assignments rather than co-occurrences.
    """
    return domains.count_family_cooccurrences(_read_classified_hits(spark, data_dir))


def resolve_ambiguous_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count domains, not hits, per family, splitting ambiguous domains across candidate families.

    The split is weighted by each family's abundance in the dataset and refined over ten iterations.
    """
    return domains.estimate_family_abundance(_read_classified_hits(spark, data_dir))
