"""Streaming jobs for family counts, dataset statistics, protein results and library matches."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sqrt, try_divide, when

from foldcensus.conventions import PROTEIN_KEY
from foldcensus.functions.moments import moment_terms, with_exact_statistics
from foldcensus.functions.numbers import finite_or_null
from foldcensus.operators.calls import (
    get_latest_output_lines,
    quarantined_lines,
    get_searched_proteins,
)
from foldcensus.operators.hits import rejected_hits, filter_valid_hits
from foldcensus.operators.proteins import compute_protein_means
from foldcensus.plans.folders import Folders
from foldcensus.runtime import run_concurrently, repartition_if_needed
from foldcensus.sinks.statistics import upsert_statistics
from foldcensus.sources.tsv import SEARCH_COLUMNS, parse_typed_rows
from foldcensus.streaming.job import (
    BATCH_NO,
    KeyedTable,
    RunningTotals,
    StreamJob,
    append_batch,
    make_foreach_batch_starter,
)
from foldcensus.streaming.revisions import (
    to_changelog,
    aggregate_running_and_batch_sums,
)
from foldcensus.vectors.embeddings import get_invalid_embeddings
from foldcensus.vectors.exact import Library


def family_summary_job(hits: DataFrame, folders: Folders) -> StreamJob:
    """Build a job that maintains ``family_summary``. Invalid hits go to ``live_rejected_hits``.

    The state is only one count per dataset and family, so no watermark is needed and late hits are
    never dropped.
    """
    spark = hits.sparkSession
    family_key = ("organism", "cath_code")
    summary_table = KeyedTable(folders.table(spark, "family_summary"), family_key)
    rejects_table = folders.table(spark, "live_rejected_hits")
    counts = (
        filter_valid_hits(hits)
        .withColumnRenamed("cath_id", "cath_code")
        .groupBy(*family_key)
        .agg(count("*").alias("count"), F.max("written_at").alias("last_written_at"))
    )
    writers = [
        make_foreach_batch_starter(
            counts, folders, "family_summary", summary_table.upsert
        ),
        make_foreach_batch_starter(
            rejected_hits(hits),
            folders,
            "rejected_hits",
            partial(append_batch, rejects_table),
        ),
    ]
    return StreamJob(writers, summary_table.read)


def _compute_plddt_statistics(moments: DataFrame) -> DataFrame:
    approx_mean = try_divide("sum_of_means", "n_means")
    approx_variance = (
        try_divide("sum_of_squares", "n_means") - approx_mean * approx_mean
    )
    return with_exact_statistics(moments).select(
        "organism",
        "n_proteins",
        coalesce("exact_mean", approx_mean).alias("mean_plddt"),
        coalesce("exact_deviation", sqrt(F.abs(approx_variance))).alias("plddt_std"),
    )


def dataset_stats_job(hits: DataFrame, folders: Folders) -> StreamJob:
    """Build a job that incrementally updates the statistics file.

    A protein's hits may span several batches. A late hit retracts the protein's previous mean from
    the dataset's moments and adds the updated mean.
    """
    moments = RunningTotals(
        folders.table(hits.sparkSession, "dataset_moments"), ["organism"]
    )
    score = finite_or_null("dom_plddt")
    measures = {
        "n_hits": lit(1),
        "n_scored": score.isNotNull().cast("int"),
        "total": coalesce(score, lit(0.0)),
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sign = col("sign")
        mean = try_divide("total", "n_scored")
        deltas = to_changelog(batch, PROTEIN_KEY).select(
            "organism",
            when(col("n_hits") > 0, sign).alias("n_proteins"),
            when(mean.isNotNull(), sign).alias("n_means"),
            (sign * mean).alias("sum_of_means"),
            (sign * mean * mean).alias("sum_of_squares"),
            *(term.alias(name) for name, term in moment_terms(mean, sign).items()),
        )
        updated_moments = moments.add(deltas, batch_id).filter(
            col(BATCH_NO) == batch_id
        )
        if not updated_moments.isEmpty():
            upsert_statistics(
                _compute_plddt_statistics(updated_moments), folders.summaries
            )

    protein_sums = aggregate_running_and_batch_sums(
        filter_valid_hits(hits), PROTEIN_KEY, measures
    )
    writer = make_foreach_batch_starter(
        protein_sums, folders, "dataset_stats", process_batch
    )
    return StreamJob([writer], lambda: _compute_plddt_statistics(moments.read()))


def protein_results_job(calls: DataFrame, folders: Folders) -> StreamJob:
    """Build a job that upserts each protein's latest result into ``protein_results``.

    The highest ``call_id`` takes precedence, regardless of arrival order. Ragged lines and invalid
    hits go to ``live_quarantined_lines``.
    """
    spark = calls.sparkSession
    results_table = KeyedTable(
        folders.table(spark, "protein_results"), PROTEIN_KEY, newest_by="call_id"
    )
    quarantine_table = folders.table(spark, "live_quarantined_lines")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        proteins = get_searched_proteins(batch)
        hits = filter_valid_hits(
            parse_typed_rows(
                get_latest_output_lines(batch, proteins, "search"), SEARCH_COLUMNS
            )
        )
        results = proteins.join(
            compute_protein_means(hits).drop("n_scored"), list(PROTEIN_KEY), "left"
        )
        run_concurrently(
            spark,
            lambda: results_table.upsert(results.fillna({"n_hits": 0}), batch_id),
            lambda: append_batch(quarantine_table, quarantined_lines(batch), batch_id),
        )

    return StreamJob(
        [make_foreach_batch_starter(calls, folders, "protein_results", process_batch)],
        results_table.read,
    )


def library_search_job(
    domains: DataFrame, library: Library, folders: Folders
) -> StreamJob:
    """Build a job that appends the best library matches of new domains to ``domain_matches``.

    Domains with invalid embeddings go to ``live_unusable_embeddings``.
    """
    spark = domains.sparkSession
    matches_table = folders.table(spark, "domain_matches")
    rejects_table = folders.table(spark, "live_unusable_embeddings")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_vectors = repartition_if_needed(
            batch.select("domain_id", "organism", "embedding")
        )
        run_concurrently(
            spark,
            lambda: append_batch(
                matches_table, library.best_matches(query_vectors), batch_id
            ),
            lambda: append_batch(
                rejects_table, get_invalid_embeddings(batch), batch_id
            ),
        )

    return StreamJob(
        [make_foreach_batch_starter(domains, folders, "domain_matches", process_batch)],
        matches_table.read,
    )
