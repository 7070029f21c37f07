"""Column expressions for parsing protein ids, object keys and metric labels."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from foldcensus.conventions import BUCKET_SCHEME, DOMAIN_SEPARATOR

_LABEL_VALUE_PATTERN = r'(?:[^"\\]++|\\.)*+'


def extract_protein_id(domain_name: Column | str) -> Column:
    """Return the protein id before the first separator, or the whole name if there is none."""
    return substring_index(domain_name, DOMAIN_SEPARATOR, 1)


def strip_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing ``suffix``, if present."""
    return when(
        text.endswith(suffix), left(text, length(text) - len(suffix))
    ).otherwise(text)


def strip_prefix(text: Column, prefix: Column) -> Column:
    """Remove one leading ``prefix``, if present."""
    return when(text.startswith(prefix), substr(text, length(prefix) + 1)).otherwise(
        text
    )


def bucket_root(bucket: Column | str) -> Column:
    """Return the bucket's root URI, including the trailing slash."""
    return concat(lit(BUCKET_SCHEME), bucket, lit("/"))


def extract_object_key(path: Column | str) -> Column:
    """Return the object key by stripping the scheme and bucket from a path."""
    return regexp_replace(path, r"\A[a-z0-9]+://[^/]*/", "")


def is_hidden(key: Column) -> Column:
    """Check if any key segment is empty or starts with ``_`` or ``.`` (marker or temp files)."""
    return key.rlike(r"(?:\A|/)(?:[_./]|\z)")


def _label_pattern(name: str, value_pattern: str) -> str:
    return rf'(?s)\A(?:[^=]*+="{_LABEL_VALUE_PATTERN}",)*?{re.escape(name)}="({value_pattern})"'


def has_label(label_text: Column, name: str, value: str) -> Column:
    """Whether text like ``cpu="0",mode="idle"`` gives the label ``name`` exactly this value."""
    contains_label = label_text.contains(f'{name}="{value}"')
    return contains_label & label_text.rlike(_label_pattern(name, re.escape(value)))


def extract_label_value(label_text: Column, name: str) -> Column:
    """Return a label's value without unescaping it, or null if the label is missing."""
    pattern = _label_pattern(name, _LABEL_VALUE_PATTERN)
    return when(label_text.rlike(pattern), regexp_extract(label_text, pattern, 1))
