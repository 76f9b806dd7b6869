"""Tests for PII pseudonymisation. All personal data is synthetic."""

import re
from collections import Counter
from datetime import date, datetime
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_executed_plan
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents
from voltmart.llm.feistel import permute
from voltmart.llm.pseudonyms import pseudonymise

PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (212) 555-0123": "phone",
    "+1 (152) 055-0123": "phone",
    "212.555.0123": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "ssn",
    "192.0.2.33": "ip",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "ada.42@mail.example.com": "email",
    "ADA.42@MAIL.EXAMPLE.COM": "email",
}
NON_PII_TEXT = "4111111111111112 2023-02-29 666-05-1120 192.0.2.300 1.2.3.4.5 x4111111111111111 DE88370400440532013000"
NON_PII_TEXT += " 123-456-7890"
TEXT_WITH_PII = f"{LONG_TEXT} é😀 {' '.join(PII_SAMPLES)}### 2024-02-29T10:00"


def extract_digits(value):
    return re.sub(r"\D", "", value)


def run(spark, rows, key):
    docs = documents(spark, rows).withColumn("before", F.col("text"))
    return (
        pseudonymise(docs, key)
        .select("doc_id", "before", "text", "pii_kinds")
        .collect()
    )


@pytest.fixture(scope="module")
def results(spark):
    return run(
        spark,
        [*enumerate([*PII_SAMPLES, NON_PII_TEXT, TEXT_WITH_PII]), *EDGE_CASE_ROWS],
        "one key",
    )


@pytest.fixture(scope="module")
def new(results):
    return {row.before: row.text for row in results}


def test_feistel_network_permutes_entire_mixed_radix_domain(spark):
    digits = F.expr("array(id % 3, id div 3 % 10, id div 30)")
    pairs = (
        spark.range(210)
        .select(digits, permute(digits, F.lit([3, 10, 7]), "key", "tweak"))
        .collect()
    )
    assert sorted(tuple(permuted) for _, permuted in pairs) == list(
        product(range(3), range(10), range(7))
    )
    assert sum(original == permuted for original, permuted in pairs) < 6


def test_replaces_every_value_and_preserves_format(results):
    def to_format_mask(value):
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", value)))

    for row in (row for row in results if row.before in PII_SAMPLES):
        assert row.text != row.before and to_format_mask(row.text) == to_format_mask(
            row.before
        )
        assert row.pii_kinds == [PII_SAMPLES[row.before]]


def test_pseudonyms_are_valid_values(new):
    for value, kind in PII_SAMPLES.items():
        if kind == "card":
            luhn_terms = (
                int(digit) * (1 + position % 2)
                for position, digit in enumerate(extract_digits(new[value])[::-1])
            )
            assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        if kind == "iban":
            rearranged_iban = (new[value][4:] + new[value][:4]).replace(" ", "")
            assert (
                int("".join(str(int(character, 36)) for character in rearranged_iban))
                % 97
                == 1
            )
    assert re.fullmatch(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", new["+1 (212) 555-0123"])
    assert re.fullmatch(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", new["078-05-1120"]
    )
    assert IPv4Address(new["192.0.2.33"])
    assert 1900 <= date.fromisoformat(new["2024-02-29"]).year < 2100


def test_pseudonyms_are_consistent_across_documents_and_formats(new):
    assert (
        new[TEXT_WITH_PII]
        == f"{LONG_TEXT} é😀 {' '.join(map(new.get, PII_SAMPLES))}### {new['2024-02-29']}T10:00"
    )
    assert new["4111111111111111"] == extract_digits(new["4111 1111 1111 1111"])
    assert extract_digits(new["+1 (212) 555-0123"]) == "1" + extract_digits(
        new["212.555.0123"]
    )
    assert new["ada.42@mail.example.com"].upper() == new["ADA.42@MAIL.EXAMPLE.COM"]
    pseudonym_date = datetime.fromisoformat(new["2024-02-29"])
    assert (new["02/29/2024"], new["29.02.2024"]) == (
        f"{pseudonym_date:%m/%d/%Y}",
        f"{pseudonym_date:%d.%m.%Y}",
    )


def test_non_pii_and_edge_case_rows_are_unchanged(results):
    non_pii_counts = Counter(
        (row.doc_id, row.text) for row in results if row.pii_kinds == []
    )
    assert non_pii_counts == Counter(
        [(len(PII_SAMPLES), NON_PII_TEXT), *EDGE_CASE_ROWS]
    )


def test_different_key_produces_different_pseudonyms(spark, new):
    assert all(
        row.text != new[row.before]
        for row in run(spark, list(enumerate(PII_SAMPLES)), "another key")
    )


def test_empty_input_returns_no_rows_without_python_udfs_or_shuffle(spark):
    pseudonymised_df = pseudonymise(
        spark.range(4).where("id % 7 = 5").selectExpr("string(id) AS text"), "key"
    )
    assert pseudonymised_df.collect() == []
    assert not any(
        keyword in get_executed_plan(pseudonymised_df)
        for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )
