"""Tests that pseudonymisation is format-preserving, consistent and reversible.

All identifiers here are synthetic test data.
"""

from __future__ import annotations

import re
from datetime import date, timedelta
from ipaddress import IPv6Address

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedtone.llm import plans
from feedtone.llm.feistel import Permutation
from feedtone.llm.identifiers import find_replacements
from feedtone.llm.pseudonyms import pseudonymise, depseudonymise, get_session_key
from feedtone.llm.tables import read_corpus_table
from tests.llm.support import (
    bag,
    documents,
    keeps_clashing_columns,
    with_clashing_columns,
)

KEY = b"made up for the test"
VALID = [
    ("email", "Jo.Doe-78@mail3.example.com"),
    ("email", "éèaç.12@example.org"),
    ("iban", "DE89370400440532013000"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("card", "4111111111111111"),
    ("card", "4111-1111-1111-1111"),
    ("card", "3782 822463 10005"),
    ("ssn", "123-45-6789"),
    ("date", "2024-02-29"),
    ("date", "29.02.2024"),
    ("date", "02/29/2024"),
    ("ip", "192.0.2.17"),
    ("phone", "+1 (136) 555-0142"),
    ("phone", "202-555-0142"),
    ("phone", "+44 20 7946 0958"),
    ("email", "Иван.Петров@example.org"),
    ("iban", "FR14 2004 1010 0505 0001 3M02 606"),
    ("iban", "BE68 5390 0754 7034"),
    ("date", "31/12/1999"),
    ("date", "3/7/1985"),
    ("date", "3 September 1985"),
    ("date", "March 23, 1985"),
    ("date", "07-May-2001"),
    ("date", "2024-02-29T12"),
    ("ipv6", "2001:db8::8A2e:370:7334"),
    ("ipv6", "2001:0db8:0:0:0:ff00:42:8329"),
]


def rewrite_text(text: str, key: bytes = KEY, inverse: bool = False) -> str:
    for _, start, replacement in find_replacements(text, Permutation(key, inverse)):
        text = text[:start] + replacement + text[start + len(replacement) :]
    return text


def shape(text: str) -> list:
    return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in text]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_network_permutes_any_range(size):
    permuted = [Permutation(KEY).of_number(number, size, "d") for number in range(size)]
    assert sorted(permuted) == list(range(size))
    assert [Permutation(KEY, True).of_number(n, size, "d") for n in permuted] == list(
        range(size)
    )


@pytest.mark.parametrize(("kind", "value"), VALID)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    ((detected_kind, start, pseudonym),) = find_replacements(
        f"See {value}.", Permutation(KEY)
    )
    assert (detected_kind, start) == (kind, 4) and shape(pseudonym) == shape(value)
    assert len({value, pseudonym, rewrite_text(value, b"another key")}) == 3
    assert rewrite_text(pseudonym, inverse=True) == value


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "x4111111111111111",
        "DE88370400440532013000",
        "666-45-6789",
        "2023-02-29",
        "1066-10-14",
        "256.1.1.1",
        "1.2.3.4.5",
        "01.2.3.4",
        "CC BY-NC 4.0.",
        "a@b",
        "31 April 2020",
        "13/13/2020",
        "May 2020",
        "rows[1::2]",
        "2024:12:30",
        "1 face::add",
    ],
)
def test_invalid_identifiers_are_unchanged(text):
    assert rewrite_text(text) == text


def test_pseudonyms_are_consistent_across_formats():
    def pseudonym_digits(text: str) -> str:
        return re.sub(r"\D", "", rewrite_text(text))

    assert pseudonym_digits("4111 1111 1111 1111") == pseudonym_digits(
        "4111111111111111"
    )
    assert pseudonym_digits("+1 (202) 555-0142") == "1" + pseudonym_digits(
        "202.555.0142"
    )
    assert rewrite_text("31.12.1999").split(".")[::-1] == rewrite_text(
        "1999-12-31"
    ).split("-")
    assert (
        rewrite_text("JO.DOE@EXAMPLE.ORG") == rewrite_text("jo.doe@example.org").upper()
    )
    assert f"{date.fromisoformat(rewrite_text('1999-12-31')):%d %b %Y}" == rewrite_text(
        "31 Dec 1999"
    )
    address = IPv6Address("2001:db8::8a2e:370:7334")
    assert IPv6Address(rewrite_text(address.exploded)) == IPv6Address(
        rewrite_text(address.compressed)
    )


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("since 2023 ", "4111 1111 1111 1111", ""),
        ("to ", "BE68 5390 0754 7034", " 12 times"),
    ],
)
def test_detects_identifier_adjacent_to_number(before, value, after):
    assert rewrite_text(before + value + after) == before + rewrite_text(value) + after


@pytest.mark.parametrize(
    "layout", ["{0:%d/%m/%Y}", "{0.month}/{0.day}/{0:%Y}", "{0.day} {0:%B %Y}"]
)
def test_date_pseudonyms_are_unique_and_reversible_over_full_year(layout):
    days = [
        layout.format(date(2024, 1, 1) + timedelta(offset)) for offset in range(366)
    ]
    pseudonyms = [rewrite_text(day) for day in days]
    assert len(set(pseudonyms)) == len(days) and list(map(shape, pseudonyms)) == list(
        map(shape, days)
    )
    assert sum(pseudonym == day for pseudonym, day in zip(pseudonyms, days)) <= 1
    assert [rewrite_text(pseudonym, inverse=True) for pseudonym in pseudonyms] == days


@settings(deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([value for _, value in VALID]) | st.ip_addresses(v=4).map(str)
    )
)
def test_identifier_lists_round_trip(values):
    assert rewrite_text(rewrite_text(text := " ".join(values)), inverse=True) == text


def test_edge_case_rows_round_trip(spark):
    card = "4111111111111111"
    rows = [(1, None), (2, ""), (None, f"😀 {card}"), (3, card), (3, card)]
    rows.append((4, "a\n" * 10**6 + card))
    docs = with_clashing_columns(documents(spark, rows))
    actual = pseudonymise(docs, KEY, spans="spans").collect()
    assert keeps_clashing_columns(actual)
    assert [row.text for row in actual] == [
        t and t.replace(card, rewrite_text(card)) for _, t in rows
    ]
    assert [row.spans for row in actual[:3]] == [[], [], [("card", 2, 18)]]
    assert depseudonymise(pseudonymise(docs, KEY), KEY).collect() == docs.collect()
    assert pseudonymise(documents(spark, []), KEY).isEmpty()


def test_invalid_utf8_bytes_are_preserved(spark):
    docs = spark.range(1).select(F.lit(b"\xff 192.0.2.17").cast("string").alias("text"))
    actual = pseudonymise(docs, KEY).select(F.col("text").cast("binary")).first()[0]
    assert actual == b"\xff " + rewrite_text("192.0.2.17").encode()


def test_sample_corpus_pii_is_replaced_and_recoverable(spark, sample_dir, keyed):
    docs = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    result = plans.pii_pseudonyms(spark, sample_dir).select("doc_id", "text")
    before = dict(docs.collect())
    after = dict(result.collect())
    pii_pattern = r"\S+@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    pii_matches = [
        (n, value)
        for n, text in before.items()
        for value in re.findall(pii_pattern, text)
    ]
    assert len(pii_matches) > 20 and not any(
        value in after[n] for n, value in pii_matches
    )
    assert bag(depseudonymise(result, KEY).collect()) == bag(before.items())


def test_missing_key_warns_and_empty_key_raises(spark):
    with pytest.warns(UserWarning, match="anyone can undo"):
        get_session_key(spark)
    with pytest.raises(ValueError):
        pseudonymise(documents(spark, []), b"")
