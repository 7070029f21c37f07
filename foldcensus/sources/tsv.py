"""Parse the search tool's TSV output, whose schema varies from file to file.

Spark's CSV reader applies one header to all files and provides no line numbers, so each file is
parsed here against its own header and cells are looked up by column name.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_remove,
    col,
    get,
    lit,
    map_from_arrays,
    nullif,
    posexplode_outer,
    size,
    split,
    transform,
)

from foldcensus.functions.delimited import unquoted
from foldcensus.functions.evaluation import evaluate_once
from foldcensus.functions.numbers import decimal_number, whole_number
from foldcensus.sources.files import read_files

RAGGED_REASON = "ragged"

ColumnTypes = Mapping[str, Callable[[Column], Column]]


def text(value: Column) -> Column:
    """Return the value unchanged. This is the converter for string columns."""
    return value


SEARCH_COLUMNS: ColumnTypes = {
    "query": text,
    "target_id": text,
    "metadata": text,
    "dom_plddt": decimal_number,
}
SEGMENT_COLUMNS: ColumnTypes = {
    "filename": text,
    "chopping": text,
    "nres": whole_number,
    "ndom": whole_number,
    "runtime_s": decimal_number,
}


def split_lines(df: DataFrame, column: str) -> DataFrame:
    """Explode a column of TSV text into one row per data line.

    Replaces ``column`` with ``header`` (the column names), ``line_no``, ``line`` and its raw
    ``cells``. Empty lines are dropped and do not count toward ``line_no``.
    """
    passthrough_cols = [name for name in df.columns if name != column]
    return (
        df.select(
            *passthrough_cols, array_remove(split(column, "\n"), "").alias("lines")
        )
        .withColumn("header", transform(split(get("lines", 0), "\t"), unquoted))
        .select(
            *passthrough_cols,
            "header",
            posexplode_outer("lines").alias("line_no", "line")
        )
        .filter("line_no > 0")
        .withColumn("cells", evaluate_once(split("line", "\t")))
    )


def read_lines(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Apply :func:`split_lines` to files under ``folder`` ending in ``suffix``, keeping ``path``."""
    return split_lines(
        read_files(spark, folder, suffix).select("path", "content"), "content"
    )


def is_ragged() -> Column:
    """Return a predicate for lines whose cell count differs from their header's."""
    return size("cells") != size("header")


def filter_well_formed_lines(lines: DataFrame) -> DataFrame:
    """Keep lines whose cell count matches their header's."""
    return lines.filter(~is_ragged())


def get_ragged_lines(lines: DataFrame) -> DataFrame:
    """Return the ragged lines with a ``reject_reason`` column."""
    ragged_lines = lines.filter(is_ragged()).drop("header", "cells")
    return ragged_lines.withColumn("reject_reason", lit(RAGGED_REASON))


def get_header_index(name: Column | str) -> Column:
    """Return the zero-based index of the first column called ``name``, or -1 if it is missing."""
    return array_position("header", name) - 1


def _parse_cell(cell: Column) -> Column:
    return nullif(unquoted(cell), lit(""))


def extract_columns(lines: DataFrame, names: Collection[str]) -> DataFrame:
    """Add a string column for each of ``names``. Empty cells and missing columns become null."""
    raw_df = lines.withColumns(
        {name: get("cells", get_header_index(name)) for name in names}
    )
    return raw_df.withColumns({name: _parse_cell(col(name)) for name in names})


def parse_typed_rows(lines: DataFrame, columns: ColumnTypes) -> DataFrame:
    """Parse well-formed lines into typed rows using the converters in ``columns``."""
    return (
        extract_columns(filter_well_formed_lines(lines), columns)
        .withColumns({name: convert(col(name)) for name, convert in columns.items()})
        .drop("header", "cells", "line")
    )


def parse_rows_with_extra_columns(lines: DataFrame, columns: ColumnTypes) -> DataFrame:
    """Apply :func:`parse_typed_rows`, keeping extra cells as strings in the ``other_columns`` map."""
    extra_names = array_except("header", lit(list(columns)))
    raw_values = transform(
        "other_columns", lambda name: get("cells", get_header_index(name))
    )
    extra_map = map_from_arrays("other_columns", transform(raw_values, _parse_cell))
    with_extra_names = lines.withColumn("other_columns", extra_names)
    return parse_typed_rows(
        with_extra_names.withColumn("other_columns", extra_map), columns
    )
