"""Keyed, format-preserving pseudonymization of PII using built-in Spark functions."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from foldcensus.functions.evaluation import evaluate_once
from foldcensus.llm.columns import document_text, let, find_all_matches
from foldcensus.llm.feistel import permuted
from foldcensus.llm.pii_formats import FORMATS, PiiFormat, replace_matches

# Don't match inside a longer word or dotted number, but allow a time suffix after a date.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))"


def _build_combined_pattern(formats: Sequence[PiiFormat]) -> str:
    return f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_RIGHT_BOUNDARY}"


def _pseudonymize_match(
    value: Column, formats: Sequence[PiiFormat], key: str, inverse: bool
) -> Column:
    """Return a match's ``kind`` and ``pseudonym``, or null and the original value if it is invalid."""

    def parse_match(format_index: int, fmt: PiiFormat) -> Column:
        parsed = struct(
            lit(format_index).alias("format"), fmt.read(value).alias("numeral")
        )
        return when(value.rlike(f"^(?:{fmt.pattern})$"), parsed)

    def build_finding(parsed: Column) -> Column:
        kind = lit([fmt.kind for fmt in formats])[parsed["format"]]

        def format_pseudonym(numbers: Column) -> Column:
            candidates = (fmt.write(value, numbers) for fmt in formats)
            return coalesce(
                *(
                    when(parsed["format"] == i, candidate)
                    for i, candidate in enumerate(candidates)
                )
            )

        pseudonym = let(
            permuted(parsed["numeral"], concat(lit(key), kind), inverse),
            format_pseudonym,
        )
        is_valid = parsed["numeral"].isNotNull()
        return struct(
            when(is_valid, kind).alias("kind"),
            when(is_valid, pseudonym).otherwise(value).alias("pseudonym"),
        )

    return let(
        coalesce(*(parse_match(i, fmt) for i, fmt in enumerate(formats))), build_finding
    )


def pseudonymize(
    docs: DataFrame,
    secret: str,
    formats: Sequence[PiiFormat] = FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Pseudonymize the PII in ``text`` and list each ``kind, pseudonym`` in ``findings``.

    Card numbers, IBANs, social security numbers, phone numbers, dates and IP, MAC and email
    addresses are replaced with other valid values in the same layout. The mapping is deterministic
    and one-to-one across documents, and needs no lookup table or shuffle. It is also consistent
    across layouts, except for dates such as 25/12/2020 and IPv6 addresses, which are only
    consistent within one layout. Matches that fail validation are left unchanged.

    With ``inverse``, the same secret restores the original text. If a date's pseudonym has an
    ambiguous format ("May" is both an abbreviated and a full month name), the correct date is
    restored but may use the other format.

    Anyone with access to the job's query plans can read the key derived from ``secret``.

    Rows are processed independently, so ids may be null or duplicated. Null text stays null and has
    no findings. An existing ``findings`` column is overwritten; all other columns pass through.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = hashlib.sha256(secret.encode()).hexdigest()
    pattern = _build_combined_pattern(formats)
    # Every PII value contains a digit or "@", so prefilter on those before the expensive regex.
    search_text = when(document_text().rlike("[0-9@]"), document_text()).otherwise("")
    matches = find_all_matches(search_text, pattern)
    findings = transform(
        matches, lambda value: _pseudonymize_match(value, formats, key, inverse)
    )
    findings_df = docs.select(
        struct("*").alias("row"), evaluate_once(findings).alias("found")
    )
    text = col("row.text").cast("string")
    findings = col("found")
    replaced_text = when(
        size(findings) > 0, replace_matches(text, pattern, findings["pseudonym"])
    )
    row = (
        col("row")
        .withField("text", coalesce(replaced_text, text))
        .withField(
            "findings", F.filter(findings, lambda finding: finding["kind"].isNotNull())
        )
    )
    return findings_df.select(inline(array(row)))
