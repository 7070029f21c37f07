"""Column expressions for parsing fixed-width PDB records and domain residue ranges."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    split,
    struct,
    substring,
    substring_index,
    transform,
    trim,
)

# ATOM record fields, as (1-based start position, width).
_ATOM_NAME_FIELD = (13, 4)
_RESIDUE_NUMBER_FIELD = (23, 4)
_PLDDT_FIELD = (61, 6)
_MIN_ATOM_LINE_LENGTH = 66

_RANGE_PATTERN = r"[0-9]{1,9}-[0-9]{1,9}"


def is_atom(line: Column) -> Column:
    """Check if a line is a complete ATOM record."""
    return line.startswith("ATOM") & (length(line) >= _MIN_ATOM_LINE_LENGTH)


def is_residue(line: Column) -> Column:
    """Check if a line is an alpha carbon (CA) record. Each residue has one."""
    return (trim(substring(line, *_ATOM_NAME_FIELD)) == "CA") & is_atom(line)


def residue_number(line: Column) -> Column:
    """Extract the residue sequence number, or null if it is not an integer."""
    return substring(line, *_RESIDUE_NUMBER_FIELD).try_cast("int")


def plddt_text(line: Column) -> Column:
    """Extract the pLDDT confidence field as a trimmed string."""
    return trim(substring(line, *_PLDDT_FIELD))


def is_range_list(chopping: Column) -> Column:
    """Check if ``chopping`` is a list of residue ranges, such as ``5-80_95-140``."""
    return chopping.rlike(rf"\A{_RANGE_PATTERN}(?:_{_RANGE_PATTERN})*+\z")


def parse_range_list(chopping: Column) -> Column:
    """Parse a range list into an array of inclusive ``(first, last)`` structs."""
    return transform(
        split(chopping, "_"),
        lambda range_text: struct(
            substring_index(range_text, "-", 1).try_cast("int").alias("first"),
            substring_index(range_text, "-", -1).try_cast("int").alias("last"),
        ),
    )
