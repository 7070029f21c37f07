"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_text() -> Column:
    """Return the ``text`` column, with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Equivalent to matching ``WORD_PATTERN``, but cheaper."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that results do not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(*values: Column | str) -> Column:
    """Return a non-null 128-bit hash. A 64-bit hash would collide across billions of rows."""
    hex_hashes = (lpad(F.hex(xxhash64(lit(salt), *values)), 16, "0") for salt in (1, 2))
    return unhex(concat(*hex_hashes))


def document_key() -> Column:
    """Hash ``doc_id`` and ``text`` to identify a document even if ids are null or duplicated."""
    return digest("doc_id", "text")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which can reuse it without recomputation."""
    return transform(array(value), lambda x: body(x))[0]


def sequence_from_one(stop: Column) -> Column:
    """Return the integers from 1 to ``stop`` inclusive, or an empty array if ``stop`` < 1."""
    return when(stop >= 1, sequence(lit(1), stop)).otherwise(array().cast("array<int>"))


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def share(count: Column, total: Column) -> Column:
    """Return ``count / total``, clamping ``total`` to at least 1 so that 0 / 0 yields 0."""
    return count / greatest(total, lit(1))
