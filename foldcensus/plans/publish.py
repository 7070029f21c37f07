"""Publish per-protein files, family summaries and confidence statistics."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from foldcensus.conventions import PROTEIN_KEY
from foldcensus.functions.numbers import sum_or_zero
from foldcensus.operators.artifacts import build_parsed_reports, build_tsv_files
from foldcensus.operators.calls import (
    filter_latest_lines,
    extract_output_lines,
    rejected_lines,
    get_searched_proteins,
)
from foldcensus.operators.families import summarize_results
from foldcensus.operators.hits import filter_valid_hits
from foldcensus.operators.proteins import dataset_stats, protein_results
from foldcensus.plans.folders import Folders
from foldcensus.runtime import (
    checkpoint,
    run_concurrently,
    materialize,
    compute_task_count,
)
from foldcensus.sinks.objects import write_objects
from foldcensus.sinks.reports import write_family_summaries
from foldcensus.sinks.statistics import upsert_statistics
from foldcensus.sources.reports import list_reports, read_reports
from foldcensus.sources.tsv import SEARCH_COLUMNS, parse_typed_rows

_PROTEINS_PER_TASK = 5000


def build_protein_files(
    search_lines: DataFrame,
    segment_lines: DataFrame,
    results: DataFrame,
    key_columns: Sequence[str],
) -> list[DataFrame]:
    """Build the search files and reports for proteins with hits, followed by all segment files.

    A segment file with no other outputs marks a protein as complete with no hits, so the segment
    files must be written last.
    """
    columns = ("organism", "object_key", "content")
    search_files = build_tsv_files(search_lines, "search", key_columns).select(*columns)
    hit_files = search_files.union(build_parsed_reports(results).select(*columns))
    # Write cost depends on file count rather than size, so partition by the number of files.
    n_tasks = compute_task_count(
        results.sparkSession, results.count(), _PROTEINS_PER_TASK
    )
    batches = (hit_files, build_tsv_files(segment_lines, "segment", key_columns))
    return [files.repartition(n_tasks, "organism", "object_key") for files in batches]


def publish_protein_files(
    search_lines: DataFrame,
    segment_lines: DataFrame,
    results: DataFrame,
    folders: Folders,
    key_columns: Sequence[str] = PROTEIN_KEY,
) -> None:
    """Write each protein's segment file, plus its search file and report if it has hits."""
    for files in build_protein_files(search_lines, segment_lines, results, key_columns):
        write_objects(files, folders.outputs)


def publish_summaries(
    results: DataFrame, datasets: DataFrame, folders: Folders
) -> DataFrame:
    """Write each dataset's family summary and upsert its statistics from stored protein results.

    Returns ``datasets`` with ``n_proteins, n_hits, n_families, mean_plddt, plddt_std`` added.
    """
    summary = checkpoint(summarize_results(results))
    dfs = (datasets, dataset_stats(results), summary)
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    def update_statistics() -> DataFrame:
        totals = checkpoint(
            combined.groupBy("organism").agg(
                *(
                    F.max(name).alias(name)
                    for name in datasets.drop("organism").columns
                ),
                sum_or_zero("n_proteins").alias("n_proteins"),
                sum_or_zero("count").alias("n_hits"),
                count("cath_code").alias("n_families"),
                *(F.max(name).alias(name) for name in ("mean_plddt", "plddt_std")),
            )
        )
        upsert_statistics(totals, folders.summaries)
        return totals

    totals, _ = run_concurrently(
        results.sparkSession,
        update_statistics,
        lambda: write_family_summaries(summary, datasets, folders.summaries),
    )
    return totals


def publish_calls(calls: DataFrame, folders: Folders) -> DataFrame:
    """Publish the recorded output of tool calls, using each protein's latest successful call.

    Ragged lines and invalid hits are written to the ``quarantined_lines`` table. Returns the totals
    from :func:`publish_summaries`, including each dataset's count of searched proteins.
    """
    spark = calls.sparkSession
    searched, all_search_lines = run_concurrently(
        spark,
        lambda: checkpoint(get_searched_proteins(calls)),
        lambda: materialize(extract_output_lines(calls, "search")),
    )
    all_segment_lines = extract_output_lines(calls, "segment")
    search_lines = filter_latest_lines(all_search_lines, searched, "search")
    segment_lines = filter_latest_lines(all_segment_lines, searched, "segment")
    rejects = rejected_lines(all_search_lines, all_segment_lines)
    hits = filter_valid_hits(parse_typed_rows(search_lines, SEARCH_COLUMNS))
    results = checkpoint(protein_results(hits, "line_no"))
    datasets = (
        searched.unionByName(calls.select("organism"), allowMissingColumns=True)
        .groupBy("organism")
        .agg(count("protein_id").alias("n_searched"))
    )
    totals, *_ = run_concurrently(
        spark,
        lambda: publish_summaries(results, datasets, folders),
        lambda: publish_protein_files(search_lines, segment_lines, results, folders),
        lambda: folders.table(spark, "quarantined_lines").replace(rejects),
    )
    return totals


def summarize_reports(
    datasets: DataFrame, folders: Folders, files: DataFrame | None = None
) -> DataFrame:
    """Run :func:`publish_summaries` on the published per-protein reports without searching again.

    If ``files`` is given, reports whose input file is missing or newer are excluded.
    """
    reports = list_reports(datasets, folders.outputs)
    if files is not None:
        inputs = files.select(*PROTEIN_KEY, col("modified_at").alias("input_at"))
        reports = reports.join(inputs, list(PROTEIN_KEY)).filter(
            "modified_at >= input_at"
        )
    return publish_summaries(checkpoint(read_reports(reports)), datasets, folders)
