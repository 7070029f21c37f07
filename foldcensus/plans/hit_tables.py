"""Maintain the hit tables and their family counts: label hits and merge reruns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, md5, when

from foldcensus.conventions import PROTEIN_KEY
from foldcensus.functions.names import extract_protein_id
from foldcensus.functions.numbers import decimal_number, finite_or_null, whole_number
from foldcensus.operators.calls import get_latest_output_lines, get_searched_proteins
from foldcensus.operators.hits import labelled_hits, filter_valid_hits
from foldcensus.operators.joins import skew_join
from foldcensus.plans.folders import Folders
from foldcensus.runtime import checkpoint, run_concurrently
from foldcensus.sinks.reports import write_family_summaries
from foldcensus.sinks.table import Table
from foldcensus.sources.tsv import (
    SEARCH_COLUMNS,
    SEGMENT_COLUMNS,
    ColumnTypes,
    get_ragged_lines,
    text,
    parse_typed_rows,
    parse_rows_with_extra_columns,
)

DATASET_PARTITION = "dataset"

_PARSED_TABLES = {
    "search": ("parsed_hits", SEARCH_COLUMNS),
    "segment": ("parsed_segments", SEGMENT_COLUMNS),
}
_STORED_COLUMNS: ColumnTypes = {
    **SEARCH_COLUMNS,
    "chopping": text,
    "emb_rank": whole_number,
    "emb_score": decimal_number,
    "max_tm": decimal_number,
}


class RejectedHitsError(ValueError):
    """Raised when strict labelling finds hits with invalid metadata."""


def store_parsed_lines(lines: DataFrame, kind: str, folders: Folders) -> DataFrame:
    """Parse ``search`` or ``segment`` lines into ``parsed_hits`` or ``parsed_segments``.

    Returns the parsed rows. Ragged lines go to a table of the same name with a ``_ragged`` suffix.
    """
    spark, (table_name, columns) = lines.sparkSession, _PARSED_TABLES[kind]
    parsed_rows, _ = run_concurrently(
        spark,
        lambda: folders.table(spark, table_name).replace(
            parse_rows_with_extra_columns(lines, columns)
        ),
        lambda: folders.table(spark, f"{table_name}_ragged").replace(
            get_ragged_lines(lines)
        ),
    )
    return parsed_rows


def store_labelled_hits(
    hits: DataFrame, folders: Folders, strict: bool = False
) -> DataFrame:
    """Write hits to ``labelled_hits`` and ``rejected_hits``, and return the union of both.

    In ``strict`` mode, any rejected row raises :class:`RejectedHitsError`. The rejected rows are
    still saved for inspection, but the labelled table is left unchanged.
    """
    spark = hits.sparkSession
    labelled = labelled_hits(hits)
    is_valid = col("cath_id").isNotNull()

    def save_rejected() -> DataFrame:
        rejected = folders.table(spark, "rejected_hits").replace(
            labelled.filter(~is_valid)
        )
        if strict and (n_rejected := rejected.count()):
            raise RejectedHitsError(
                f"{n_rejected} hits are in {folders.tables}/rejected_hits"
            )
        return rejected

    def save_valid() -> DataFrame:
        valid = labelled.filter(is_valid).drop("reject_reason")
        return folders.table(spark, "labelled_hits").replace(valid)

    steps = (save_rejected, save_valid)
    rejected, valid = (
        [step() for step in steps] if strict else run_concurrently(spark, *steps)
    )
    return valid.unionByName(rejected, allowMissingColumns=True)


def _with_partition_column(df: DataFrame) -> DataFrame:
    """Add the partition column, hashing ``organism`` so the name is valid on any file system."""
    return df.withColumn(DATASET_PARTITION, md5("organism"))


def get_or_create_hit_table(hits: DataFrame, folders: Folders) -> Table:
    """Return the hit table, partitioned by dataset, creating it from ``hits`` if it is missing."""
    table = folders.table(hits.sparkSession, "hits", [DATASET_PARTITION])
    if not table.version:
        columns = {
            "dom_plddt": finite_or_null("dom_plddt"),
            "protein_id": extract_protein_id("query"),
            "call_id": lit(None).cast("long"),
        }
        table.replace(_with_partition_column(hits.withColumns(columns)))
    return table


def merge_rerun(table: Table, calls: DataFrame) -> DataFrame:
    """Replace all stored hits of every protein rerun in ``calls``, and return the table.

    If a protein no longer has hits, its old hits are deleted. Other datasets' partitions are not
    rewritten. The merge is atomic and idempotent, so it is safe to retry or repeat.
    """
    searched = checkpoint(get_searched_proteins(calls))
    new_hits = parse_typed_rows(
        get_latest_output_lines(calls, searched, "search"), _STORED_COLUMNS
    )
    updates = _with_partition_column(
        new_hits.select(*PROTEIN_KEY, "call_id", *_STORED_COLUMNS)
    )
    aligned_updates = (
        table.read().limit(0).unionByName(updates, allowMissingColumns=True)
    )
    return table.merge(
        aligned_updates, _with_partition_column(searched.select(*PROTEIN_KEY))
    )


def refresh_summaries(hits: DataFrame, calls: DataFrame, folders: Folders) -> DataFrame:
    """Rewrite the family summaries to reflect a rerun, and return the changes.

    Returns ``old_count, removed, added, new_count`` per dataset and family. The new counts are the
    same whether or not ``hits`` already includes the rerun, so the refresh is idempotent.
    """
    searched = checkpoint(get_searched_proteins(calls))
    stored_hits = skew_join(
        filter_valid_hits(hits).select(*PROTEIN_KEY, "cath_id"),
        searched,
        PROTEIN_KEY,
        "left",
    )
    rerun_hits = filter_valid_hits(
        parse_typed_rows(
            get_latest_output_lines(calls, searched, "search"), SEARCH_COLUMNS
        )
    )
    change_type = col("fate")
    changes = checkpoint(
        stored_hits.withColumn(
            "fate", when(col("call_id").isNull(), "kept").otherwise("removed")
        )
        .unionByName(
            rerun_hits.withColumn("fate", lit("added")), allowMissingColumns=True
        )
        .groupBy("organism", col("cath_id").alias("cath_code"))
        .agg(
            count_if(change_type != "added").alias("old_count"),
            count_if(change_type == "removed").alias("removed"),
            count_if(change_type == "added").alias("added"),
            count_if(change_type != "removed").alias("new_count"),
        )
    )
    summary = changes.filter(col("new_count") > 0).withColumnRenamed(
        "new_count", "count"
    )
    write_family_summaries(
        summary, changes.select("organism").distinct(), folders.summaries
    )
    return changes
