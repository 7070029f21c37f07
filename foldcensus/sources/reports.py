"""Parse published per-protein reports back into protein results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    transform,
)

from foldcensus.conventions import OUTPUT_SUFFIXES, PROTEIN_KEY, REPORT_HEADER
from foldcensus.functions.names import strip_suffix
from foldcensus.functions.numbers import decimal_number
from foldcensus.sources.files import list_files, with_content

# Family IDs are written unquoted, so match each entry up to a line-ending ",<count>".
_FAMILY_ENTRY_PATTERN = r"(?s)(.*?,[0-9]+)(?:\n|\z)"


def _parse_family_count(entry: Column) -> Column:
    count = substring_index(entry, ",", -1)
    family = left(entry, length(entry) - length(count) - 1)
    return struct(family.alias("cath_id"), count.cast("long").alias("count"))


def list_reports(datasets: DataFrame, folder: str) -> DataFrame:
    """List each dataset's ``.parsed`` files and derive ``protein_id`` from the file key."""
    key = col("key")
    suffix = OUTPUT_SUFFIXES["parsed"]
    reports = list_files(datasets, folder).filter(key.endswith(suffix))
    return reports.withColumn("protein_id", strip_suffix(key, suffix))


def read_reports(listing: DataFrame) -> DataFrame:
    """Read the listed reports as ``organism, protein_id, mean_plddt, families``.

    In both first-line formats the mean is the last space-separated token. ``nan`` becomes null.
    """
    sections = split(col("content").cast("string"), f"\n{REPORT_HEADER}\n", 2)
    entries = regexp_extract_all(get(sections, 1), lit(_FAMILY_ENTRY_PATTERN), 1)
    return with_content(listing.select(*PROTEIN_KEY, "path")).select(
        *PROTEIN_KEY,
        decimal_number(substring_index(get(sections, 0), " ", -1)).alias("mean_plddt"),
        transform(entries, _parse_family_count).alias("families"),
    )
