"""Render per-protein output files as ``organism, object_key, content`` rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from foldcensus.conventions import (
    OUTPUT_SUFFIXES,
    PROTEIN_KEY,
    REPORT_HEADER,
    TOOL_COLUMNS,
)
from foldcensus.functions.delimited import tsv_cell, unquoted


def _object_key(kind: str) -> Column:
    return concat("protein_id", lit(OUTPUT_SUFFIXES[kind])).alias("object_key")


def format_tsv_lines(df: DataFrame, kind: str) -> DataFrame:
    """Format stored hits or segments as the tool's TSV lines, numbered in load order."""
    values = (
        coalesce(col(name).cast("string"), lit("")) for name in TOOL_COLUMNS[kind]
    )
    cells = (tsv_cell(regexp_replace(value, r"[\t\n]", " ")) for value in values)
    return df.select(
        *PROTEIN_KEY,
        lit(TOOL_COLUMNS[kind]).alias("header"),
        col("hit_id" if kind == "search" else "segment_id").alias("line_no"),
        array(*cells).alias("cells"),
    )


def build_tsv_files(
    lines: DataFrame, kind: str, group_cols: Sequence[str] = PROTEIN_KEY
) -> DataFrame:
    """Build one TSV per protein: the header, then its lines in order with all columns preserved.

    Each group is a single result file, originally written by a single tool call.
    """
    header = array_join(transform("header", tsv_cell), "\t")
    requoted_line = array_join(
        transform("cells", lambda cell: tsv_cell(unquoted(cell))), "\t"
    )
    numbered_line = struct("line_no", requoted_line.alias("text"))
    body = sort_array(collect_list(numbered_line))["text"]
    return (
        lines.groupBy(*group_cols, "header")
        .agg(body.alias("body"))
        .select(
            "organism",
            _object_key(kind),
            size("body").cast("long").alias("n_lines"),
            concat_ws("\n", header, "body", lit("")).alias("content"),
        )
    )


def format_report_body() -> Column:
    """Format a protein result's ``families`` as CSV with a header row."""
    rows = transform(
        "families", lambda family: concat_ws(",", family["cath_id"], family["count"])
    )
    return concat_ws("\n", lit(REPORT_HEADER), rows)


def build_parsed_reports(results: DataFrame) -> DataFrame:
    """Build one report per protein result, with ``header``, ``body`` and combined ``content``."""
    mean = col("mean_plddt")
    # The missing space is intentional: downstream readers use it to detect a mean of zero.
    header_suffix = when(mean == 0, " Results.mean plddt: 0").otherwise(
        concat(lit(" Results. mean plddt: "), coalesce(mean.cast("string"), lit("nan")))
    )
    return results.select(
        "organism",
        _object_key("parsed"),
        "mean_plddt",
        concat(lit("#"), "protein_id", header_suffix).alias("header"),
        format_report_body().alias("body"),
    ).withColumn("content", concat_ws("\n", "header", "body"))
