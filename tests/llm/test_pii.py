"""All personal data here is made up for the tests, or is a published example value."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, floor, lit

from foldcensus.llm.feistel import permuted, bounded_position
from foldcensus.llm.pii import pseudonymize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_native_plans,
    documents,
    sort_rows,
    get_physical_plan,
)

SECRET = "made up for the tests"


def passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", value)][::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def passes_mod_97(value: str) -> bool:
    iban = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def shape(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


VALID_PII = {
    "4111111111111111": ("card", passes_luhn),
    "4111 1111 1111 1111": ("card", passes_luhn),
    "3782-822463-10005": ("card", passes_luhn),
    "GB82WEST12345698765432": ("iban", passes_mod_97),
    "DE89 3704 0044 0532 0130 00": ("iban", passes_mod_97),
    "NO93 8601 1117 947": ("iban", passes_mod_97),
    "BE68 5390 0754 7034": ("iban", passes_mod_97),
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": ("iban", passes_mod_97),
    "9792000000000003": ("card", passes_luhn),
    "2001:db8:85a3::8a2e:370:7334": ("ipv6", ipaddress.ip_address),
    "2001:0DB8:0000:0000:0000:FF00:0042:8329": ("ipv6", ipaddress.ip_address),
    "fe80::1ff:fe23:4567:890a": (
        "ipv6",
        lambda value: ipaddress.ip_address(value).is_link_local,
    ),
    "00:00:5E:00:53:AF": ("mac", lambda value: bytes.fromhex(value.replace(":", ""))),
    "00-00-5e-00-53-af": ("mac", lambda value: bytes.fromhex(value.replace("-", ""))),
    "078-05-1120": ("ssn", lambda value: "001" <= value[:3] <= "665"),
    "192.0.2.44": ("ipv4", ipaddress.ip_address),
    "+1 (866) 555-0627": ("phone", lambda value: value.startswith("+1 (")),
    "866.555.0627": ("phone", lambda value: value[0] >= "2"),
    "+44 20 7946 0958": ("phone", lambda value: value.startswith("+44 ")),
    "Jo.Doe+7@mail5.example.com": ("email", lambda value: value.endswith(".com")),
    "2020-02-29": ("date", date.fromisoformat),
    "2020/02/29": ("date", lambda value: datetime.strptime(value, "%Y/%m/%d")),
    "02/29/2020": ("date", lambda value: datetime.strptime(value, "%m/%d/%Y")),
    "29.02.2020": ("date", lambda value: datetime.strptime(value, "%d.%m.%Y")),
    "25/12/2020": ("date", lambda value: datetime.strptime(value, "%d/%m/%Y")),
}
SPELLED_DATES = {"February 29, 2020": "%B %d, %Y", "29 February 2020": "%d %B %Y"}
PII_NEAR_MISSES = (
    "4111111111111112 GB83WEST12345698765432 666-05-1120 078-00-1120 256.1.1.1 1.2.3.4.5 "
    "2021-02-29 1492-10-12 x4111111111111111 version 2.0 12345 a@b @home 1700000000000 "
    "31/04/2020 29/02/1900 25/13/2020 face::add items[2000::2] 12:30:45 ff:ff:ff:ff:ff:ff 1"
)
COMBINED_TEXT = f"{PII_NEAR_MISSES} (é {', '.join([*VALID_PII, *SPELLED_DATES])}). 2020-02-29T10:00:00Z"


@pytest.fixture(scope="module")
def results(spark) -> dict:
    texts = [*VALID_PII, *SPELLED_DATES, PII_NEAR_MISSES, COMBINED_TEXT]
    rows = pseudonymize(documents(spark, list(enumerate(texts))), SECRET).collect()
    return {texts[row.doc_id]: row for row in rows}


@pytest.mark.parametrize("value", VALID_PII)
def test_pseudonym_is_different_valid_value_in_same_format(results, value):
    (pii_type, is_valid), row = VALID_PII[value], results[value]
    assert row.findings == [(pii_type, row.text)]
    assert row.text != value
    assert shape(row.text) == shape(value)
    assert is_valid(row.text)


def test_pseudonyms_are_consistent_across_documents_and_formats(results):
    def get_pseudonym_digits(value: str) -> str:
        return re.sub(r"\D", "", results[value].text)

    assert get_pseudonym_digits("4111111111111111") == get_pseudonym_digits(
        "4111 1111 1111 1111"
    )
    assert get_pseudonym_digits("+1 (866) 555-0627") == "1" + get_pseudonym_digits(
        "866.555.0627"
    )
    iso_date = results["2020-02-29"].text
    for value, date_format in SPELLED_DATES.items():
        assert datetime.strptime(
            results[value].text, date_format
        ) == datetime.fromisoformat(iso_date)
    replaced = ", ".join(results[value].text for value in [*VALID_PII, *SPELLED_DATES])
    assert (
        results[COMBINED_TEXT].text
        == f"{PII_NEAR_MISSES} (é {replaced}). {iso_date}T10:00:00Z"
    )


def get_replaced_texts(spark, texts, inverse: bool = False) -> list[str]:
    df = pseudonymize(documents(spark, list(enumerate(texts))), SECRET, inverse=inverse)
    return [text for _, text in sorted(df.select("doc_id", "text").collect())]


def test_iban_match_excludes_trailing_words(spark, results):
    iban = "BE68 5390 0754 7034"
    suffixes = [" BANK", " 2024", " 50 EUR"]
    actual = get_replaced_texts(spark, [iban + suffix for suffix in suffixes])
    assert actual == [results[iban].text + suffix for suffix in suffixes]


def test_date_pseudonyms_are_consistent_and_reversible_across_formats(spark):
    date_formats = {
        "2021-03-07": "%Y-%m-%d",
        "3/7/2021": "%m/%d/%Y",
        "7.3.2021": "%d.%m.%Y",
        "Mar 7, 2021": "%b %d, %Y",
        "March 07, 2021": "%b %d, %Y",
        "07 Mar 2021": "%d %b %Y",
    }

    def parse_dates(texts: list[str]) -> set[datetime]:
        abbreviated = (re.sub("([A-Z]..)[a-z]*", r"\1", text) for text in texts)
        return set(map(datetime.strptime, abbreviated, date_formats.values()))

    pseudonymized = get_replaced_texts(spark, date_formats)
    (pseudonym,) = parse_dates(pseudonymized)
    assert pseudonym != datetime(2021, 3, 7)
    assert parse_dates(get_replaced_texts(spark, pseudonymized, inverse=True)) == {
        datetime(2021, 3, 7)
    }


def test_day_first_dates_stay_unambiguous_and_reversible(spark):
    days = [date(1999, 1, 1) + timedelta(n) for n in range(731)] + [date(2096, 2, 29)]
    texts = [f"{day:%d/%m/%Y}" for day in days if day.day > 12]
    pseudonymized = get_replaced_texts(spark, texts)
    assert all(datetime.strptime(text, "%d/%m/%Y").day > 12 for text in pseudonymized)
    assert sum(old == new for old, new in zip(texts, pseudonymized)) <= 1
    assert get_replaced_texts(spark, pseudonymized, inverse=True) == texts


def test_near_misses_are_unchanged(results):
    assert (results[PII_NEAR_MISSES].text, results[PII_NEAR_MISSES].findings) == (
        PII_NEAR_MISSES,
        [],
    )


def test_feistel_network_permutes_full_domain_differently_per_key(spark):
    id_col = col("id")
    numeral = array(
        bounded_position(id_col % 10, (0, 3, 10)),
        bounded_position(floor(id_col / 10) % 26 + 10, (10, 36)),
        bounded_position(floor(id_col / 260), (0, 7)),
    )
    df = spark.range(1820).select(
        numeral["value"], *(permuted(numeral, lit(k)) for k in "ab")
    )
    plaintexts, ciphertexts_a, ciphertexts_b = zip(*df.collect())
    assert sorted(plaintexts) == sorted(ciphertexts_a) == sorted(ciphertexts_b)
    assert sum(a == b for a, b in zip(ciphertexts_a, ciphertexts_b)) < 20
    assert all((a[0] < 3) == (b[0] < 3) for a, b in zip(plaintexts, ciphertexts_a))


def test_round_trip_restores_edge_case_rows(spark, tmp_path):
    many_ips = " ".join(f"10.0.{i % 256}.{i // 256}" for i in range(3000))
    docs = documents(
        spark,
        [(1, COMBINED_TEXT), (1, COMBINED_TEXT), (None, many_ips), *EDGE_CASE_ROWS],
    )
    pseudonymized_df = pseudonymize(docs, SECRET)
    assert_native_plans([get_physical_plan(pseudonymized_df)])
    assert "Exchange" not in get_physical_plan(pseudonymized_df)
    pseudonymized_df.write.parquet(str(tmp_path / "hidden"))
    restored_df = pseudonymize(
        spark.read.parquet(str(tmp_path / "hidden")), SECRET, inverse=True
    )
    assert restored_df.columns == [*docs.columns, "findings"]
    assert sort_rows(restored_df.drop("findings").collect()) == sort_rows(
        docs.collect()
    )


def test_rejects_empty_secret(spark):
    with pytest.raises(ValueError):
        pseudonymize(documents(spark, []), "")
