"""Rebuild missing per-protein files from stored results without rerunning the tool."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from foldcensus.conventions import PROTEIN_KEY
from foldcensus.functions.names import extract_protein_id
from foldcensus.operators.artifacts import format_tsv_lines
from foldcensus.operators.hits import filter_valid_hits
from foldcensus.operators.inventory import OUTPUT_KINDS, find_lost_outputs
from foldcensus.operators.joins import skew_join
from foldcensus.operators.proteins import protein_results
from foldcensus.operators.ranking import latest
from foldcensus.plans.folders import Folders
from foldcensus.plans.publish import publish_protein_files
from foldcensus.runtime import checkpoint, run_concurrently, materialize


def repair_outputs(
    objects: DataFrame, hits: DataFrame, segments: DataFrame, folders: Folders
) -> DataFrame:
    """Rebuild missing or empty outputs from stored rows that are no older than the input file.

    Returns ``n_sources`` and ``action`` for each lost output. Inputs with an output that can only
    be restored by rerunning the tool are saved in the ``inputs_to_rerun`` table.
    """
    spark = objects.sparkSession
    lost_outputs = materialize(find_lost_outputs(objects))

    def filter_fresh_rows(df: DataFrame) -> DataFrame:
        return skew_join(df, lost_outputs, PROTEIN_KEY).filter("written_at >= input_at")

    hits = materialize(
        filter_fresh_rows(hits.withColumn("protein_id", extract_protein_id("query")))
    )
    recency = struct("written_at", "segment_id")
    segments = segments.withColumns({"protein_id": col("filename"), "recency": recency})
    segments = checkpoint(latest(filter_fresh_rows(segments), PROTEIN_KEY, "recency"))
    sources = {"segment": segments, "search": hits, "parsed": filter_valid_hits(hits)}
    repair_sources = {
        kind: df.filter(array_contains("lost", kind)) for kind, df in sources.items()
    }

    def rebuild_outputs() -> None:
        lines = (
            format_tsv_lines(repair_sources[kind], kind)
            for kind in ("search", "segment")
        )
        results = checkpoint(protein_results(repair_sources["parsed"], "hit_id"))
        publish_protein_files(*lines, results, folders)

    actions, _ = run_concurrently(
        spark,
        lambda: checkpoint(_plan_repair_actions(lost_outputs, sources)),
        rebuild_outputs,
    )
    inputs_to_rerun = (
        actions.filter(col("action") == "rerun").select("organism", "id").distinct()
    )
    folders.table(spark, "inputs_to_rerun").replace(inputs_to_rerun)
    return actions


def _plan_repair_actions(
    lost_outputs: DataFrame, sources: dict[str, DataFrame]
) -> DataFrame:
    tagged_dfs = (
        df.select(*PROTEIN_KEY, lit(kind).alias("kind")) for kind, df in sources.items()
    )
    counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*PROTEIN_KEY)
        .pivot("kind", OUTPUT_KINDS)
        .count()
    )
    kind = col("kind")
    n_sources = coalesce(
        *(when(kind == name, col(name)) for name in OUTPUT_KINDS), lit(0)
    )
    # A protein with no evidence of any hits is only expected to have a segment file.
    is_expected = (kind == "segment") | col("lists_hits") | col("search").isNotNull()
    return (
        lost_outputs.join(counts, list(PROTEIN_KEY), "left")
        .withColumn("kind", explode("lost"))
        .filter(is_expected)
        .select(
            "organism",
            col("protein_id").alias("id"),
            "kind",
            n_sources.alias("n_sources"),
            when(n_sources > 0, "rebuilt").otherwise("rerun").alias("action"),
        )
    )
