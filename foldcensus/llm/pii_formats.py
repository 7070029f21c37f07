"""PII formats: how each is detected, validated and encoded as a mixed-radix numeral.

``read`` returns the positions that may be permuted, or null if the value is invalid. ``write``
renders new values in the original layout and recomputes check digits, so pseudonyms are also valid.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    substr,
    substring,
    transform,
    try_to_date,
    when,
    zip_with,
)

from foldcensus.llm.columns import array_sum, let, find_all_matches
from foldcensus.llm.feistel import bounded_position

_DIGIT = r"\d"
_ALPHANUMERIC = "[A-Za-z0-9]"


class PiiFormat(Protocol):
    """Interface for a PII format.

    Values with the same ``kind`` and numeral get the same pseudonym, regardless of layout.
    """

    kind: str
    pattern: str

    def read(self, value: Column) -> Column: ...

    def write(self, value: Column, numbers: Column) -> Column: ...


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th replacement."""
    parts = zip_with(
        split(text, pattern), replacements, lambda a, b: concat_ws("", a, b)
    )
    return array_join(parts, "")


def _decode_base36(character: Column) -> Column:
    return conv(character, 36, 10).cast("int")


def _replace_alphanumerics(text: Column, numbers: Column) -> Column:
    def encode_preserving_case(original: Column, number: Column) -> Column:
        encoded = conv(number.cast("string"), 10, 36)
        return when(original >= "a", lower(encoded)).otherwise(encoded)

    characters = zip_with(
        find_all_matches(text, _ALPHANUMERIC), numbers, encode_preserving_case
    )
    return replace_matches(text, _ALPHANUMERIC, characters)


@dataclass(frozen=True)
class CharacterFormat:
    """Format that replaces the alphanumerics in the second of three capture groups in ``parts``.

    Digits map to digits, and letters map to letters that are valid in the given ``radix``.
    """

    kind: str
    pattern: str
    parts: str
    radix: int = 36

    def read(self, value: Column) -> Column:
        characters = find_all_matches(
            regexp_extract(value, self.parts, 2), _ALPHANUMERIC
        )
        return transform(
            characters,
            lambda c: bounded_position(_decode_base36(c), (0, 10, self.radix)),
        )

    def write(self, value: Column, numbers: Column) -> Column:
        prefix, body, suffix = (
            regexp_extract(value, self.parts, group) for group in (1, 2, 3)
        )
        return concat(prefix, _replace_alphanumerics(body, numbers), suffix)


def _luhn_remainder(number: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (1 + i % 2)
        return when(product > 9, product - 9).otherwise(product)

    return (
        array_sum(transform(reverse(find_all_matches(number, _DIGIT)), weight_digit))
        % 10
    )


class PaymentCardFormat(CharacterFormat):
    """Payment card number, validated with the Luhn checksum."""

    def read(self, value: Column) -> Column:
        return when(_luhn_remainder(value) == 0, super().read(value))

    def write(self, value: Column, numbers: Column) -> Column:
        def append_check_digit(body: Column) -> Column:
            check_digit = pmod(-_luhn_remainder(concat(body, lit("0"))), lit(10))
            return concat(body, check_digit.cast("string"))

        return let(
            regexp_replace(super().write(value, numbers), ".$", ""), append_check_digit
        )


def _iban_remainder(account: Column) -> Column:
    rearranged = concat(substr(account, lit(5)), substring(account, 1, 4))
    return aggregate(
        transform(find_all_matches(rearranged, _ALPHANUMERIC), _decode_base36),
        lit(0),
        lambda acc, number: (acc * when(number < 10, 10).otherwise(100) + number) % 97,
    )


class IbanFormat(CharacterFormat):
    """IBAN, validated with the ISO 7064 MOD 97-10 checksum."""

    def read(self, value: Column) -> Column:
        return when(_iban_remainder(value) == 1, super().read(value))

    def write(self, value: Column, numbers: Column) -> Column:
        def set_check_digits(account: Column) -> Column:
            check_digits = 98 - _iban_remainder(overlay(account, lit("00"), 3))
            return overlay(account, lpad(check_digits.cast("string"), 2, "0"), 3)

        return let(super().write(value, numbers), set_check_digits)


@dataclass(frozen=True)
class NumericFormat:
    """Format that replaces each ``field`` match with a number of the same width and ``bounds`` range."""

    kind: str
    pattern: str
    field: str
    bounds: Sequence[Sequence[int]]

    def read(self, value: Column) -> Column:
        fields = find_all_matches(value, self.field)
        return array(
            *(
                bounded_position(fields[i], bounds)
                for i, bounds in enumerate(self.bounds)
            )
        )

    def write(self, value: Column, numbers: Column) -> Column:
        def zero_pad(original: Column, number: Column) -> Column:
            return lpad(number.cast("string"), F.length(original), lit("0"))

        return replace_matches(
            value,
            self.field,
            zip_with(find_all_matches(value, self.field), numbers, zero_pad),
        )


_MIN_DATE = date(1900, 1, 1)
# The years 1900 to 2099 have 17 * 4297 days.
_DAY_RADICES = (17, 4297)


@dataclass(frozen=True)
class DateFormat:
    """Date from 1900 to 2099, formatted with the Spark datetime pattern ``layout``."""

    pattern: str
    layout: str
    kind: str = "date"

    def read(self, value: Column) -> Column:
        high, low = _DAY_RADICES

        def encode_day(day: Column) -> Column:
            positions = bounded_position(floor(day / low), (0, high)), bounded_position(
                day % low, (0, low)
            )
            return when(day.between(0, high * low - 1), array(*positions))

        return let(
            datediff(try_to_date(value, self.layout), lit(_MIN_DATE)), encode_day
        )

    def write(self, value: Column, numbers: Column) -> Column:
        day = date_add(lit(_MIN_DATE), numbers[0] * _DAY_RADICES[1] + numbers[1])
        return date_format(day, self.layout)


# All dates in a non-leap year with a day of month above 12, followed by the leap day.
_NON_LEAP_YEAR_DATES = (_MIN_DATE + timedelta(days) for days in range(365))
_UNAMBIGUOUS_DAYS = [
    *(f"{day:%d/%m/}" for day in _NON_LEAP_YEAR_DATES if day.day > 12),
    "29/02/",
]
_LEAP_DAY_INDEX = len(_UNAMBIGUOUS_DAYS) - 1


class DayFirstDateFormat:
    """Date such as 25/12/2020. The day stays above 12, so it is never parsed as month-first."""

    kind = "date"
    pattern = r"(?:1[3-9]|[23]\d)/\d\d/(?:19|20)\d\d"

    def read(self, value: Column) -> Column:
        day = array_position(lit(_UNAMBIGUOUS_DAYS), substring(value, 1, 6)) - 1
        year = F.year(try_to_date(value, "dd/MM/yyyy")) - _MIN_DATE.year
        year_position = when(
            day == _LEAP_DAY_INDEX, bounded_position(year / 4, (1, 50))
        ).otherwise(bounded_position(year, (0, 200)))
        return when(
            year.isNotNull(),
            array(
                bounded_position(day, (0, _LEAP_DAY_INDEX, _LEAP_DAY_INDEX + 1)),
                year_position,
            ),
        )

    def write(self, value: Column, numbers: Column) -> Column:
        year = _MIN_DATE.year + numbers[1] * when(
            numbers[0] == _LEAP_DAY_INDEX, 4
        ).otherwise(1)
        return concat(lit(_UNAMBIGUOUS_DAYS)[numbers[0]], year.cast("string"))


# Country codes from the IBAN registry, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Build the IBAN regex.

    Country-specific lengths are needed to tell where a space-separated IBAN ends and the next word
    begins.
    """

    def build_grouped_pattern(length: int, countries: str) -> str:
        groups = (
            rf" [A-Z\d]{{{min(4, length - start)}}}" for start in range(4, length, 4)
        )
        return rf"(?:{countries.replace(' ', '|')})\d\d{''.join(groups)}"

    registered = "|".join(
        build_grouped_pattern(*entry) for entry in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    fallback = r"[A-Z\d]{15,34}|[A-Z\d]{4}(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?"
    return rf"(?=[A-Z]{{2}}(?!0[01]|99)\d\d)(?:{registered}|{fallback})"


_HEX = r"[\dA-Fa-f]"
_IPV6_GROUP = f"(?::{_HEX}{{1,4}})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"

# Order matters: if two formats match at the same position, the first takes precedence.
FORMATS: tuple[PiiFormat, ...] = (
    CharacterFormat(
        "email",
        r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        parts=r"()(.*)(\.\w+)$",
    ),
    IbanFormat("iban", _iban_pattern(), parts="(....)(.*)()"),
    PaymentCardFormat(
        "card",
        r"(?:2[2-7]|[3-6]\d)\d\d(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
        r"|[7-9]\d{15}",
        parts="(..)(.*)(.)",
    ),
    NumericFormat(
        "ssn",
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        field=r"\d+",
        bounds=[(1, 666, 667, 900), (1, 100), (1, 10_000)],
    ),
    NumericFormat(
        "ipv4",
        rf"{_OCTET}(?:\.{_OCTET}){{3}}",
        field=r"\d+",
        bounds=[(0, 10, 100, 256)] * 4,
    ),
    # Global and link-local addresses. The first group only identifies a registry or scope, so keep it.
    CharacterFormat(
        "ipv6",
        rf"(?:[23]{_HEX}{{3}}(?!::)|(?i:fe80))"
        rf"(?:{_IPV6_GROUP}{{7}}|(?!(?::?{_IPV6_GROUP}){{7}}){_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}})",
        parts="(....)(.*)()",
        radix=16,
    ),
    CharacterFormat(
        "mac",
        rf"(?=..[:-])(?=\D{{0,16}}\d){_HEX}{{2}}(?:(?::{_HEX}{{2}}){{5}}|(?:-{_HEX}{{2}}){{5}})",
        parts="()(.*)()",
        radix=16,
    ),
    NumericFormat(
        "phone",
        r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
        r"|(?:\([2-9]\d\d\) ?\d{3}[ .-]|[2-9]\d\d[.-]\d{3}[.-])\d{4}",
        field=r"\d{3}(?=\D*\d{3}\D*\d{4}$)|\d{3}(?=\D*\d{4}$)|\d{4}$",
        bounds=[(0, 200, 1000), (0, 200, 1000), (0, 10_000)],
    ),
    CharacterFormat(
        "phone", r"\+[2-9](?:\)?[ .-]?\(?\d){7,14}", parts=r"(\+\d\D*\d)(.*)()"
    ),
    DateFormat(r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    DateFormat(r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    DateFormat(r"(?:0\d|1[0-2])/\d\d/\d{4}", "MM/dd/yyyy"),
    DateFormat(r"(?:[1-9]|1[0-2])/[1-9]\d?/\d{4}", "M/d/yyyy"),
    DayFirstDateFormat(),
    DateFormat(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    DateFormat(r"[1-9]\d?\.[1-9]\d?\.\d{4}", "d.M.yyyy"),
    *(
        DateFormat(
            template.format(month, day, r"\d{4}"),
            template.format(month_layout, day_layout, "yyyy"),
        )
        for template in ("{0} {1}, {2}", "{1} {0} {2}")
        for month, month_layout in ((_MONTH, "MMMM"), (_SHORT_MONTH, "MMM"))
        for day, day_layout in ((r"[1-9]\d?", "d"), (r"0\d", "dd"))
    ),
)
