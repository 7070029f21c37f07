"""Apply a new library release to stored hits and published results without rerunning the tool."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    when,
)

from foldcensus.conventions import OUTPUT_SUFFIXES, PROTEIN_KEY, UNLABELLED_FAMILY
from foldcensus.operators.artifacts import (
    format_tsv_lines,
    build_parsed_reports,
    format_report_body,
    build_tsv_files,
)
from foldcensus.operators.hits import labelled_hits, replace_metadata_family
from foldcensus.operators.joins import broadcast_if_small
from foldcensus.operators.proteins import protein_results
from foldcensus.plans.folders import Folders
from foldcensus.plans.publish import publish_summaries
from foldcensus.runtime import checkpoint, run_concurrently, materialize
from foldcensus.sinks.objects import write_objects
from foldcensus.sinks.table import Table


def _compare_with_library(hits: DataFrame, library: DataFrame) -> DataFrame:
    """Apply the library's current families to hits and add ``relabelled`` and ``dropped`` flags."""
    current_family = coalesce("cath", lit(UNLABELLED_FAMILY)).alias("present_family")
    entries = broadcast_if_small(library.select("target_id", "cath", current_family))
    is_comparable = col("cath_id").isNotNull() & col("target_id").isNotNull()
    is_relabelled = (col("cath_id") != col("present_family")).eqNullSafe(True)
    updated_metadata = replace_metadata_family(col("cath"))
    joined = labelled_hits(hits).join(entries, "target_id", "left")
    return joined.withColumns(
        {
            "relabelled": is_relabelled,
            "dropped": is_comparable & col("present_family").isNull(),
            "cath_id": when(is_relabelled, col("present_family")).otherwise(
                col("cath_id")
            ),
            "metadata": when(is_relabelled, updated_metadata).otherwise(
                col("metadata")
            ),
        }
    )


def update_hits(table: Table, library: DataFrame, folders: Folders) -> DataFrame:
    """Relabel or drop the table's valid hits, and publish the affected proteins and all totals.

    Returns the affected proteins with their change counts and new results. A protein with no
    remaining hits gets no new files, and its old files are recorded in ``outdated_outputs``. The
    table is overwritten last, so an interrupted run is safe to retry.
    """
    hits = table.read()
    spark = hits.sparkSession
    flagged_hits = materialize(_compare_with_library(hits, library))
    remaining_hits = flagged_hits.filter("NOT dropped")
    results = checkpoint(
        protein_results(remaining_hits.filter("cath_id IS NOT NULL"), "hit_id")
    )
    affected = materialize(
        flagged_hits.filter("relabelled OR dropped")
        .groupBy(*PROTEIN_KEY)
        .agg(*(count_if(flag).alias(f"n_{flag}") for flag in ("relabelled", "dropped")))
        .join(results, list(PROTEIN_KEY), "left")
        .fillna({"n_hits": 0})
    )
    affected_with_hits = affected.filter("n_hits > 0")
    lines = format_tsv_lines(
        remaining_hits.join(affected_with_hits, list(PROTEIN_KEY), "left_semi"),
        "search",
    )
    object_keys = (
        concat("protein_id", lit(OUTPUT_SUFFIXES[kind]))
        for kind in ("search", "parsed")
    )
    stale_outputs = affected.filter("n_hits = 0").select(
        "organism", explode(array(*object_keys)).alias("object_key")
    )
    outdated_table = folders.table(spark, "outdated_outputs")
    run_concurrently(
        spark,
        lambda: write_objects(build_tsv_files(lines, "search"), folders.outputs),
        lambda: write_objects(
            build_parsed_reports(affected_with_hits), folders.outputs
        ),
        lambda: outdated_table.append(
            outdated_table.lacking(stale_outputs, stale_outputs.columns)
        ),
        lambda: publish_summaries(
            results, flagged_hits.select("organism").distinct(), folders
        ),
    )
    if not affected.isEmpty():
        table.replace(remaining_hits.select(*hits.columns))
    body = when(col("n_hits") > 0, format_report_body()).alias("body")
    return affected.select(
        *PROTEIN_KEY, "n_relabelled", "n_dropped", "n_hits", "mean_plddt", body
    )
