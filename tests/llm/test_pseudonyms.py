"""Test that pseudonymization preserves formats and linkability. All PII and keys here are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address
from itertools import product

import pytest
from pyspark.sql import functions as F

from musterline.llm.pseudonyms import feistel_permute, pseudonymize
from musterline.llm.queries import PUBLIC_PSEUDONYM_KEY, pseudonymized_documents
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    read_input_rows,
    table,
    with_extra_columns,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("scalable_plans", "side_by_side")

VALID_PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "4222222222222",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+44 20 7946 0958", "+35312345678"],
    "social_security": ["123-45-6789", "899-99-9999"],
    "ip_address": ["192.0.2.17", "255.255.255.255"],
    "email": ["Ann.Lee+7@mail.example.org", "ANN.LEE+7@MAIL.EXAMPLE.ORG"],
    "access_token": [f'API_KEY = "{"0a1B" * 10}"'],
    "date": ["1984-02-29", "1984/02/29", "29.02.1984", "02/29/1984", "29/02/1984"],
}
LONG_DATE_FORMATS = {"February 29, 1984": "%B %d, %Y", "29 February 1984": "%d %B %Y"}
INVALID_PII_VALUES = [
    "4111111111111112",
    "x4111111111111111",
    "0.4111111111111111",
    "DE88370400440532013000",
    "666-45-6789",
    "256.1.1.1",
    "1.2.3.4.5",
    "1983-02-29",
    "1850-01-01",
    "version 2.0 of 1999, +5 or @home",
]


@pytest.fixture(scope="module")
def outcome(spark) -> dict[str, tuple[str, list[str]]]:
    values = [
        *sum(VALID_PII_VALUES.values(), []),
        *LONG_DATE_FORMATS,
        *INVALID_PII_VALUES,
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, f"See ({value}).") for doc_id, value in enumerate(values)]
    )
    return {
        values[doc_id]: (text[5:-2], pii_types)
        for doc_id, text, pii_types in rows(pseudonymize(docs_df, "k"))
    }


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(card: str) -> bool:
    terms = (
        int(digit) * (1 + pos % 2)
        for pos, digit in enumerate(extract_digits(card)[::-1])
    )
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


def test_replaces_each_value_and_preserves_its_format(outcome):
    for pii_type, values in VALID_PII_VALUES.items():
        for value in values:
            pseudonym, pii_types = outcome[value]
            assert (shape(pseudonym), pii_types) == (shape(value), [pii_type])
            assert pseudonym != value


def test_pseudonyms_are_valid(outcome):
    def get_pseudonyms(pii_type):
        return [outcome[value][0] for value in VALID_PII_VALUES[pii_type]]

    assert all(map(passes_luhn, get_pseudonyms("card")))
    assert all(ip_address(address) for address in get_pseudonyms("ip_address"))
    for iban in get_pseudonyms("iban"):
        rotated = (iban[4:] + iban[:4]).replace(" ", "")
        assert int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1


def test_pseudonyms_are_consistent_across_formats(outcome):
    for pii_type in ("card", "iban", "phone"):
        first, second = (
            extract_digits(outcome[value][0])
            for value in VALID_PII_VALUES[pii_type][:2]
        )
        assert first.endswith(second)
    assert len({outcome[value][0].lower() for value in VALID_PII_VALUES["email"]}) == 1
    numeric_formats = ["%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y"]
    date_formats = (
        dict(zip(VALID_PII_VALUES["date"], numeric_formats)) | LONG_DATE_FORMATS
    )
    parsed_dates = {
        datetime.strptime(outcome[value][0], fmt) for value, fmt in date_formats.items()
    }
    assert len(parsed_dates) == 1


def test_invalid_values_are_unchanged(outcome):
    assert [outcome[value] for value in INVALID_PII_VALUES] == [
        (value, []) for value in INVALID_PII_VALUES
    ]


def test_detects_pii_adjacent_to_other_numbers(spark):
    cases = [
        ("", "BE68 5390 0754 7034", " 100 EUR", "iban"),
        ("", "BE68539007547034", " 2024", "iban"),
        ("", "MT84MALT011000012345MTLCAST001S", " 7", "iban"),
        ("", "IR06 2960 0000 0010 0324 2000 01", " 7", "iban"),
        ("since 2024 ", "4111 1111 1111 1111", "", "card"),
        ("ID12 ", "4111 1111 1111 1111", "", "card"),
        ("", "2223 0031 2200 3222", " 1225", "card"),
    ]
    texts = list(enumerate("".join(case[:3]) for case in cases))
    pseudonymized = rows(pseudonymize(create_documents_df(spark, texts), "k"))
    for (prefix, value, suffix, pii_type), (_, text, pii_types) in zip(
        cases, pseudonymized, strict=True
    ):
        assert pii_types == [pii_type]
        assert text.startswith(prefix) and text.endswith(suffix) and value not in text
    restored_df = pseudonymize(
        create_documents_df(spark, [row[:2] for row in pseudonymized]),
        "k",
        restore=True,
    )
    assert rows(restored_df, "doc_id", "text") == texts


def test_feistel_permutation_is_bijective_and_key_dependent(spark):
    radices = (3, 10, 7)
    domain = [list(values) for values in product(*map(range, radices))]
    symbols_df = table(
        spark,
        "symbols array<struct<value: int, radix: int>>",
        [(list(zip(values, radices)),) for values in domain],
    )
    first, second = zip(
        *rows(
            symbols_df.select(
                *[feistel_permute(symbols_df[0], F.lit(key)) for key in "ab"]
            )
        )
    )
    assert sorted(first) == sorted(second) == domain
    assert sum(a == b for a, b in zip(first, second)) < 10


def test_restore_with_same_key_recovers_original_text(spark):
    dates = [
        date(1900, 1, 1) + timedelta(days) for days in (*range(0, 73_048, 151), 73_048)
    ]
    texts = [
        " and ".join(f"{day}T12:00" for day in dates),
        ", ".join(f"{area:03}-01-0001" for area in range(660, 670)),
        "; ".join(
            value for values in VALID_PII_VALUES.values() for value in values[:4]
        ),
        f"{LONG_TEXT} 4111111111111111",
    ]
    pseudonymized = rows(
        pseudonymize(create_documents_df(spark, enumerate(texts)), "k")
    )
    assert [len(pii_types) for *_, pii_types in pseudonymized] == [len(dates), 9, 22, 1]
    restored_df = pseudonymize(
        create_documents_df(spark, [row[:2] for row in pseudonymized]),
        "k",
        restore=True,
    )
    assert rows(restored_df, "doc_id", "text") == list(enumerate(texts))


def test_preserves_edge_case_rows_and_extra_columns(spark):
    edge_case_df = with_extra_columns(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (1, "a" * 50_000 + "@" + "1" * 50_000)]
        ),
        "kind",
    )
    result = pseudonymize(with_extra_columns(edge_case_df, "replaced"), "k")
    assert rows(result) == [(*row, []) for row in rows(edge_case_df)]
    assert pseudonymize(create_documents_df(spark, []), "k").isEmpty()


def test_query_replaces_exactly_the_pii_in_recorded_corpus(spark, data_dir):
    pii_pattern = (
        r"[\w.]+@\w+\.example\.com|\+1 \(\d+\) \d+-\d+|\b\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    pii_pattern += r"|\b[0-9a-f]{40}\b"
    texts = dict(read_input_rows(data_dir, "documents", "doc_id", "text"))
    result = rows(
        pseudonymized_documents(spark, data_dir), "doc_id", "text", "n_replaced"
    )
    assert sum(count for *_, count in result) > 50
    for doc_id, text, count in result:
        matches = re.findall(pii_pattern, texts[doc_id], re.IGNORECASE)
        pii_values = [
            value for value in matches if not value.isdigit() or passes_luhn(value)
        ]
        assert count == len(pii_values)
        assert not any(value in text for value in pii_values)
    pseudonymized_df = create_documents_df(spark, [row[:2] for row in result])
    restored_df = pseudonymize(pseudonymized_df, PUBLIC_PSEUDONYM_KEY, restore=True)
    assert dict(rows(restored_df, "doc_id", "text")) == texts
