"""Derive the protein id and CATH family of each hit.

A hit's ``metadata`` should be a strict JSON object with the family under its top-level key
``cath``. A JSON null value means that the library entry is unlabelled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    left,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    to_json,
    when,
    xxhash64,
)

from foldcensus.conventions import DOMAIN_KEY, UNLABELLED_FAMILY
from foldcensus.functions.evaluation import evaluate_once
from foldcensus.functions.names import extract_protein_id
from foldcensus.functions.structures import is_range_list, parse_range_list

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fast path for the tool's typical metadata: a flat object of unescaped strings, family first. The
# regex takes a quarter of the time of JSON parsing; anything else falls back to the JSON parser.
_UNESCAPED_CHARS_PATTERN = r'[^"\\\x00-\x1f]*+'
_FAST_PATH_METADATA_PATTERN = rf'\A\{{"cath": ?"({_UNESCAPED_CHARS_PATTERN})"(?:, ?"(?!cath"){_UNESCAPED_CHARS_PATTERN}": ?"{_UNESCAPED_CHARS_PATTERN}")*+\}}\z'


def _parse_with_sentinel(element_type: str) -> Column:
    """Parse ``[metadata, sentinel]``, because Spark's parser ignores text after the first value.

    The sentinel is a hash of the metadata. It is the second element if and only if the metadata
    is a single JSON value.
    """
    wrapped_json = concat(
        lit("["), "metadata", lit(',{"end":"'), _metadata_sentinel(), lit('"}]')
    )
    return from_json(wrapped_json, f"array<{element_type}>", _STRICT_JSON_OPTIONS)


def _metadata_sentinel() -> Column:
    return xxhash64("metadata").cast("string")


def _with_family(hits: DataFrame, unlabelled_family: str | None) -> DataFrame:
    fast_path_family = col("_usual")
    parsed = col("_parsed")
    cath_value = when(
        get(parsed, 1)["end"] == _metadata_sentinel(), get(parsed, 0)["cath"]
    )
    family = (
        when(fast_path_family != "", fast_path_family)
        .when(is_variant_null(cath_value), lit(unlabelled_family))
        .when(schema_of_variant(cath_value) == "STRING", cath_value.cast("string"))
    )
    fallback_parse = _parse_with_sentinel("struct<cath: variant, end: string>")
    return (
        hits.withColumn(
            "_usual", regexp_extract("metadata", _FAST_PATH_METADATA_PATTERN, 1)
        )
        .withColumn("_parsed", when(fast_path_family == "", fallback_parse))
        .withColumn("cath_id", evaluate_once(family))
        .withColumn("protein_id", _protein_id(hits))
        .drop("_usual", "_parsed")
    )


def _protein_id(hits: DataFrame) -> Column:
    return (
        col("protein_id")
        if "protein_id" in hits.columns
        else extract_protein_id("query")
    )


def labelled_hits(hits: DataFrame) -> DataFrame:
    """Return all hits with ``protein_id`` and either a family (``cath_id``) or ``reject_reason``.

    The reject reasons are ``no_metadata``, ``bad_json`` and ``no_cath``.
    """
    is_valid_json = get(_parse_with_sentinel("string"), 1).contains(
        _metadata_sentinel()
    )
    reject_reason = (
        when(col("cath_id").isNotNull(), lit(None))
        .when(coalesce("metadata", lit("")) == "", "no_metadata")
        .when(is_valid_json, "no_cath")
        .otherwise("bad_json")
    )
    return _with_family(hits, UNLABELLED_FAMILY).withColumn(
        "reject_reason", reject_reason
    )


def filter_valid_hits(hits: DataFrame) -> DataFrame:
    """Return the hits counted in reports, labelled or not, with ``protein_id`` and ``cath_id``."""
    return _with_family(hits, UNLABELLED_FAMILY).filter(col("cath_id").isNotNull())


def rejected_hits(hits: DataFrame) -> DataFrame:
    """Return the invalid hits, with ``protein_id`` and ``reject_reason``."""
    return labelled_hits(hits).filter(col("cath_id").isNull())


def filter_classified_hits(hits: DataFrame) -> DataFrame:
    """Return the valid hits that have a family label. Family analyses use only these hits."""
    return _with_family(hits, None).filter(col("cath_id").isNotNull())


def replace_metadata_family(family: Column) -> Column:
    """Replace the family in a valid hit's ``metadata``, preserving all other keys verbatim.

    If the metadata does not match the fast path, a duplicate key is appended, which overrides the
    earlier one.
    """
    family_json = to_json(struct(family.alias("cath")), {"ignoreNullFields": "false"})
    after_family = regexp_replace(
        "metadata", rf'\A\{{"cath": ?"{_UNESCAPED_CHARS_PATTERN}"', ""
    )
    replaced = concat(left(family_json, length(family_json) - 1), after_family)
    appended = concat(
        regexp_replace("metadata", r"\}\s*\z", ", "), substr(family_json, lit(2))
    )
    return when(col("metadata").rlike(_FAST_PATH_METADATA_PATTERN), replaced).otherwise(
        appended
    )


def get_first_hit_families(hits: DataFrame) -> DataFrame:
    """Return the ``cath_id`` of each domain's earliest hit."""
    return hits.groupBy(*DOMAIN_KEY).agg(min_by("cath_id", "hit_id").alias("cath_id"))


def parse_chopping_ranges(df: DataFrame) -> DataFrame:
    """Parse ``chopping`` into ``ranges``, dropping rows where it is not a list of valid ranges."""
    chopping = col("chopping")
    return (
        df.filter(is_range_list(chopping))
        .withColumn("ranges", evaluate_once(parse_range_list(chopping)))
        .filter(forall("ranges", lambda span: span["first"] <= span["last"]))
    )
