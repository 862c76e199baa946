"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
from collections import Counter

from carefold.llm import pii
from carefold.llm.queries import personal_data
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_matches(doc_id, text, *_):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = Counter(kind for _, _, kind, _ in spans)
    return (
        doc_id,
        *(counts[kind] for kind in REFERENCE_RULES),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_mandatory_spans_match_brute_force(spark, folder_of):
    rng = random.Random(0)
    fragments = [
        *"@@..+- ()😀é\n_",
        "a",
        "b.c",
        "x@y.z",
        "1.2.",
        "256",
        "0000255",
        "+33 6 12 34",
        "7",
    ]
    fragments += ["4111 1111 1111 1111", "000000", "10.0.0.1"]
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(400)
    ] + EDGE_CASE_ROWS
    result_df = personal_data(spark, folder_of(rows))
    expected = Counter(reference_pii_matches(*row) for row in rows)
    assert collect_multiset(result_df, *result_df.columns[:6]) == expected
    assert all(
        any(row[column_index] for row in expected) for column_index in range(1, 5)
    )


def test_additional_pii_types_are_validated_by_checksum_and_context(docs_of):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "pay GB82 WEST 1234 5698 7654 33 now": None,
        "vitale 2 69 05 49 588 157 80.": "vitale [NIR].",
        "vitale 2 69 05 49 588 157 81.": None,
        "SSN 219-09-9999": "SSN [SSN]",
        "SSN 666-09-9999": None,
        "part 219-09-9999": None,
        "Tél : 01 99 00 12 34": "Tél : [LOCAL_PHONE]",
        "born 1984-02-29": "born [BIRTH_DATE]",
        "printed 1984-02-29": None,
        "from 2001:db8::8a2e:370 at 12:30:45": "from [IPV6] at 12:30:45",
        'token = "0123456789abcdef0123abcd"': 'token = "[SECRET]"',
        "commit 0123456789abcdef0123abcd": None,
        "😀 a@b.org, +1 202 555 0100@b.org!": "😀 [EMAIL], [PHONE]!",
    }
    redacted_df = pii.redact_pii(docs_of(list(enumerate(cases))))
    expected = Counter(
        (n, masked or text) for n, (text, masked) in enumerate(cases.items())
    )
    assert collect_multiset(redacted_df, "doc_id", "text") == expected


def test_context_adjusts_score_without_dropping_mandatory_spans(docs_of):
    rows = [(1, "host 10.0.0.1"), (2, "see 10.0.0.1"), (3, "version 10.0.0.1")]
    scores = collect_multiset(pii.find_pii(docs_of(rows)), "doc_id", "spans[0].score")
    assert scores == Counter([(1, 0.95), (2, 0.6), (3, 0.35)])


def test_handles_long_character_runs_and_many_spans(docs_of):
    cases = {
        "7" * 300_000: None,
        "a" * 300_000 + "@": None,
        "a@b" + ".c" * 100_000: "[EMAIL]",
        "é😀 write to a@b.org soon\n" * 5000: "é😀 write to [EMAIL] soon\n" * 5000,
    }
    redacted_df = pii.redact_pii(docs_of(list(enumerate(cases))))
    assert collect_multiset(redacted_df, "text") == Counter(
        (masked or text,) for text, masked in cases.items()
    )


def test_rows_without_pii_are_unchanged(docs_of):
    docs_df = docs_of(EDGE_CASE_ROWS)
    redacted_df = pii.redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns and collect_multiset(
        redacted_df
    ) == collect_multiset(docs_df)
