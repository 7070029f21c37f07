"""Per-protein results and per-dataset confidence statistics computed from the stored hits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, map_from_entries, to_json

from foldcensus.operators import proteins, segments
from foldcensus.operators.artifacts import build_parsed_reports
from foldcensus.operators.components import group_linked_proteins
from foldcensus.operators.hits import filter_valid_hits
from foldcensus.operators.sampling import exact_share_sample
from foldcensus.plans.folders import Folders
from foldcensus.plans.hit_tables import store_labelled_hits
from foldcensus.plans.publish import summarize_reports
from foldcensus.runtime import checkpoint, repartition_if_needed
from foldcensus.sinks.objects import write_objects
from foldcensus.sinks.statistics import initialize_statistics, upsert_statistics
from foldcensus.sources.files import discover_datasets
from foldcensus.sources.tables import read_table


def _read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_hits")


def _read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_rows")


def label_hits(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse each hit's protein ID from its query name and its family from its JSON metadata.

    Returns every row, with ``reject_reason`` set where no family could be parsed. Valid and
    rejected rows are saved separately; with ``strict``, any rejected row raises an error.
    """
    labelled = store_labelled_hits(
        _read_hits(spark, data_dir), Folders.of_run(spark, out), strict
    )
    return labelled.select(
        "hit_id", "organism", "protein_id", "cath_id", "reject_reason"
    )


def protein_mean_plddt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean pLDDT of each protein's valid hits.

    A hit without a finite pLDDT counts in ``n_hits`` but not in ``n_scored`` or the mean.
    """
    return proteins.compute_protein_means(
        filter_valid_hits(_read_hits(spark, data_dir))
    )


def protein_family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid hits per protein and family."""
    return proteins.count_protein_families(
        filter_valid_hits(_read_hits(spark, data_dir))
    )


def protein_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per protein with valid hits, for loading into a catalogue.

    ``cath_counts`` is a JSON object of hit counts by family, in order of first appearance.
    """
    results = proteins.protein_results(
        filter_valid_hits(_read_hits(spark, data_dir)), "hit_id"
    )
    counts_json = to_json(map_from_entries("families"))
    return results.withColumn("cath_counts", counts_json).drop("families")


def dataset_plddt_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of per-protein mean pLDDT for each dataset.

    Averaging per protein first keeps proteins with many domains from dominating.
    """
    return proteins.dataset_stats(protein_mean_plddt(spark, data_dir))


def upsert_organism_stats(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write :func:`dataset_plddt_stats` into ``plDDT_means.csv``, and return the file's rows.

    Datasets without hits here, and notes that people have added, stay as they are.
    """
    summaries_dir = Folders.of_run(spark, out).summaries
    initialize_statistics(read_table(spark, data_dir, "prior_stats"), summaries_dir)
    return upsert_statistics(dataset_plddt_stats(spark, data_dir), summaries_dir)


def _publish_reports(hits: DataFrame, folders: Folders) -> DataFrame:
    results = checkpoint(proteins.protein_results(filter_valid_hits(hits), "hit_id"))
    write_objects(build_parsed_reports(repartition_if_needed(results)), folders.outputs)
    return build_parsed_reports(results)


def write_parsed_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish an ``{id}.parsed`` report for each protein with valid hits.

    Each report has a header line with the mean pLDDT, followed by a CSV of family counts. Returns
    the text of every report.
    """
    return _publish_reports(
        _read_hits(spark, data_dir), Folders.of_run(spark, out)
    ).drop("content")


def summarize_published_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the ``.parsed`` reports, then derive summaries and statistics from the files.

    Reading the files back recovers the totals when the reports come from several partial runs.
    """
    folders = Folders.of_run(spark, out)
    _publish_reports(_read_hits(spark, data_dir), folders)
    totals = summarize_reports(discover_datasets(spark, folders.outputs), folders)
    return totals.withColumnRenamed("n_proteins", "n_reports")


def plddt_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of per-protein mean pLDDT for each dataset.

    This reveals bimodal or long-tailed distributions that the mean and standard deviation hide.
    """
    return proteins.compute_confidence_histogram(protein_mean_plddt(spark, data_dir))


def approx_plddt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles (5th to 95th) of per-protein mean pLDDT for each dataset.

    Uses a fixed-size quantile sketch to avoid sorting each dataset.
    """
    return proteins.compute_confidence_quantiles(protein_mean_plddt(spark, data_dir))


def estimate_stats_from_sample(
    spark: SparkSession, data_dir: str, out: str | None = None, seed: int = 0
) -> DataFrame:
    """Estimate each dataset's mean pLDDT from a random 10% sample of its scored proteins.

    Comparing it with the full mean shows how accurate a cheaper, partial run would be. The sample
    is saved as ``sampled_proteins``.
    """
    protein_means = checkpoint(
        proteins.filter_scored_proteins(protein_mean_plddt(spark, data_dir))
    )
    table = Folders.of_run(spark, out).table(spark, "sampled_proteins")
    sample = table.replace(exact_share_sample(protein_means, "protein_id", seed))
    return sample.groupBy("organism", col("n_candidates").alias("n_proteins")).agg(
        count("*").alias("n_sampled"), avg("mean_plddt").alias("est_mean")
    )


def proteins_without_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proteins that the tool processed without finding a hit, with the reason.

    The reason is ``no_domains``, ``no_match`` (it has domains, but none matched) or ``unknown``.
    """
    return segments.find_unmatched_proteins(
        _read_segments(spark, data_dir), _read_hits(spark, data_dir)
    )


def reconcile_hits_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile segments with hits, returning one row of counts per dataset.

    Reports how many proteins and domains matched. Hits without a segment row, or more matched
    domains than segmented domains, suggest that the outputs come from different runs.
    """
    return segments.reconcile_segments_with_hits(
        _read_segments(spark, data_dir), _read_hits(spark, data_dir)
    )


def residue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each segmented protein's residues covered by at least one hit.

    Low coverage identifies proteins that are poorly represented in the library.
    """
    return segments.coverage(
        _read_segments(spark, data_dir), _read_hits(spark, data_dir)
    )


def protein_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group related proteins within each dataset into connected components.

    Two proteins are linked if both match the same library entry with a TM-score of at least 0.7.
    Each group is identified by its smallest protein ID.
    """
    return group_linked_proteins(_read_hits(spark, data_dir))
