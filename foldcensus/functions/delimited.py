"""Column expressions for quoting, unquoting and formatting TSV and CSV fields."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, length, lit, replace, substr, when


def _quote_csv(text: Column) -> Column:
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def unquoted(cell: Column) -> Column:
    """If a TSV field is quoted, strip the enclosing quotes and unescape doubled quotes."""
    inner = substr(cell, lit(2), length(cell) - 2)
    return when(cell.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(cell)


def tsv_cell(text: Column) -> Column:
    """Format text as a TSV field, quoting it only if it contains a double quote."""
    return when(text.contains('"'), _quote_csv(text)).otherwise(text)


def _format_csv_cell(value: Column) -> Column:
    text = value.cast("string")
    needs_quotes = text.rlike(r'[",\r\n]|\A\z')
    return when(text.isNull(), "").when(needs_quotes, _quote_csv(text)).otherwise(text)


def format_csv_line(*values: Column) -> Column:
    """Format values as a CSV line. Nulls become empty fields, and empty strings are quoted."""
    return concat_ws(",", *map(_format_csv_cell, values))
