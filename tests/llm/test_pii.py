"""Tests for PII detection and masking. All addresses, numbers and secrets are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatledger.llm.pii import BASE_KINDS, PiiScanner, detect_pii, mask_pii
from tests.llm.brute_force import base_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents_df,
)

SCANNER = PiiScanner()
FRAGMENTS = [
    *"@.+- ()aZ_%éİ0129:",
    "255",
    "256",
    "4111 1111 ",
    "11111111",
    "1.2.",
    "b.co",
    "+1 5",
]
ADVERSARIAL_FRAGMENTS = [
    "1",
    "1.",
    "a@",
    "a",
    "+1(",
    "f:",
    "tel ",
    "token=",
    "account ",
    "://",
]


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_kinds_match_reference_regexes(text):
    assert [
        span for span in SCANNER.spans(text) if span.kind in BASE_KINDS
    ] == base_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("to A.b@c.example@d.org.", [("email", "A.b@c.example")]),
        ("999.1.2.3.4 and 010.0.0.255.9", [("ip", "010.0.0.255")]),
        ("4111-1111-1111-1111, 4111-1111-1111-1112", [("card", "4111-1111-1111-1111")]),
        ("call +1 (202) 555-0199.", [("phone", "+1 (202) 555-0199")]),
        ("zoë@münchen.example", [("mailbox", "zoë@münchen.example")]),
        ("jo [AT] mail [dot] example.", [("mailbox", "jo [AT] mail [dot] example")]),
        ("source:2001:db8::8a2e:370.", [("ipv6", "2001:db8::8a2e:370")]),
        ("ftp://jo:pw!@host/", [("credentials", "jo:pw!")]),
        ("Phone no. (202) 555-0199 x", [("tel", "(202) 555-0199")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 is mine",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("my account number is 12345678", [("account", "12345678")]),
        ("SSN 219-09-9999", [("ssn", "219-09-9999")]),
        ('auth_token = "0a1b2c3d4e5f"', [("secret", "0a1b2c3d4e5f")]),
        ("IBAN GB83WEST12345698765432, hotel 1234567, SSN 000-12-3456", []),
        ("at 12:30:45 use std::fade::add, v1.2.3, me@home, a token: nothing", []),
    ],
)
def test_scanner_detects_only_valid_pii(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in SCANNER.spans(text)
    ] == expected


@pytest.mark.parametrize("unit", ADVERSARIAL_FRAGMENTS)
def test_scans_adversarial_input_in_linear_time(unit):
    assert SCANNER.spans(unit * 60_000 + " , a@b.example")[-1].kind == "email"


def test_masking_replaces_only_detected_spans(spark):
    pii_text = "😀 éa@b.example or 10.0.0.1"
    texts = [pii_text, pii_text, "x " * 500_000 + "a@b.example", *EDGE_CASE_TEXTS]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts, ids=[None] * len(texts)), "pii_spans"
    )
    rows = mask_pii(docs_df).collect()
    expected = ["😀 [MAILBOX] or [IP]"] * 2 + [
        "x " * 500_000 + "[EMAIL]",
        *EDGE_CASE_TEXTS,
    ]
    assert [row.text for row in rows] == expected
    spans = list(map(tuple, rows[0].pii_spans))
    assert spans == [("mailbox", 2, 14), ("email", 3, 14), ("ip", 18, 26)]
    assert conflicting_columns_preserved(rows)


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_utf8_df = spark.sql(
        "SELECT CAST(concat(X'FF20', CAST('a@b.example' AS BINARY)) AS STRING) text"
    )
    assert list(map(tuple, detect_pii(invalid_utf8_df).head().pii_spans)) == [
        ("email", 2, 13)
    ]
    assert detect_pii(make_documents_df(spark, [])).collect() == []
