"""Test the anchor-based PII scanner against reference regexes. All PII here is synthetic."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import DOCS_SCHEMA, BLANK_TEXTS, collect_sorted
from tidecast.llm import queries
from tidecast.llm.personal_data import (
    CORE_KINDS,
    _Scanner,
    find_personal_data,
    mask_personal_data,
)

CARD_NUMBER = "4111111111111111"


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(digits):
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_core_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [*"aZ0129.@+- (é😀İ", "a@b.c", "1.2.3", "255.", "256", "007"]
TEXT_FRAGMENTS += [CARD_NUMBER, "+1 (555) 010-", "4242 "]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_core_spans_match_reference_regexes_and_are_fully_masked(text):
    scanner = _Scanner()
    assert [
        span for span in scanner.spans(text) if span.kind in CORE_KINDS
    ] == reference_core_spans(text)
    assert not reference_core_spans(scanner.masked(text) or text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("see ftp://ann:pw!@host/x", "see ftp://[LOGIN]@host/x"),
        ("call tel:555-010-0199.", "call tel:[TEL]."),
        ("pay DE89 3704 0044 0532 0130 00 now", "pay [ACCOUNT] now"),
        ("Account no. 12345678, thanks", "Account no. [ACCOUNT], thanks"),
        ("from 2001:db8::8a2e:370:7334.", "from [ADDRESS]."),
        ("at 12 Made Up Street, Nowhere", "at [ADDRESS], Nowhere"),
        ('TOKEN = "abc123def456"', 'TOKEN = "[SECRET]"'),
        ("key AKIA" + "X" * 16, "key [SECRET]"),
        (f"{CARD_NUMBER} {CARD_NUMBER}", "[ACCOUNT] [ACCOUNT]"),
        ("+1 (555) 010-0199 10.20.30.40", "[TEL] [IP]"),
        (
            "at 12:30:45 std::add, a token: ordinary, 3 Old roads, DE00 1234 5678 9012 3456",
            None,
        ),
    ],
)
def test_masks_contextual_pii_without_false_positives(text, masked):
    assert _Scanner().masked(text) == masked


def test_handles_edge_case_rows(spark):
    long_text = "1" * 100_000 + " é@ x" * 100_000 + " ann@example.org"
    rows = [*enumerate(BLANK_TEXTS), (3, long_text), *[(None, "10.0.0.1")] * 2]
    docs = spark.createDataFrame(
        [(*row, "extra") for row in rows], f"{DOCS_SCHEMA}, spans string"
    )
    email = [("email", len(long_text) - 15, len(long_text))]
    ip = [("ip", 0, 8)]
    assert [row.spans for row in collect_sorted(find_personal_data(docs))] == [
        [],
        [],
        [],
        email,
        ip,
        ip,
    ]
    masked_rows = collect_sorted(mask_personal_data(docs))
    assert [row.text for row in masked_rows] == [
        *BLANK_TEXTS,
        f"{long_text[:-15]}[EMAIL]",
        "[IP]",
        "[IP]",
    ]
    assert {row.spans for row in masked_rows} == {"extra"}
    assert find_personal_data(docs.limit(0)).isEmpty()


def test_query_matches_reference_regexes(spark, medium_data):
    texts = pq.read_table(f"{medium_data}/documents.parquet").sort_by("doc_id")["text"]
    for row, text in zip(
        collect_sorted(queries.personal_data(spark, medium_data)), texts, strict=True
    ):
        spans = reference_core_spans(text.as_py())
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in CORE_KINDS
        )
