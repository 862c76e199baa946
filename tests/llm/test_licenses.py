import random
import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carefold.llm import licenses
from carefold.llm.license_signatures import SIGNATURES, Signature
from carefold.llm.queries import license_labels
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset


def reference_mentions(doc_id, text, *_):
    words = re.findall(licenses.WORD_PATTERN, (text or "").encode().lower().decode())
    mentions = [
        (start, label)
        for phrase, label in licenses.FAMILIES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in mentions]
    labels = ",".join(sorted({label for _, label in mentions}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(mentions), first, last, labels


def reference_detections(text):
    """Detect licenses by brute force, with no keyword prefilter and pairwise overlap checks."""
    normalized = " ".join(["", *re.findall(licenses.WORD_PATTERN, text.lower()), ""])
    rank_by_span = {}
    for rank, signature in enumerate(SIGNATURES):
        for match in re.finditer(f" (?:{signature.pattern})(?= )", normalized):
            rank_by_span.setdefault(
                tuple(normalized.count(" ", 0, offset) for offset in match.span()), rank
            )
    outermost_spans = [
        (start, end, rank)
        for (start, end), rank in sorted(rank_by_span.items())
        if sum(a <= start and end <= b for a, b in rank_by_span) == 1
    ]
    return [
        (SIGNATURES[rank].label, start, end, SIGNATURES[rank].score)
        for start, end, rank in outermost_spans
        if SIGNATURES[rank].label
        and not any(
            a < end and start < b and other_rank < rank
            for a, b, other_rank in outermost_spans
        )
    ]


def test_mentions_match_brute_force(spark, folder_of):
    rng = random.Random(0)
    words = [
        "MIT",
        "mİt",
        "Apache",
        "general public",
        "LICENSE",
        "license",
        "licenses",
        "2",
        "😀",
    ]
    separators = [" ", " ", "-", "\n", "_", ", ", " ", ""]
    rows = [
        (n, "".join(rng.choice(words) + rng.choice(separators) for _ in range(20)))
        for n in range(200)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (300, "Under the MIT License, or the Apache License 2.0. " * 5000),
    ]
    result = license_labels(spark, folder_of(rows)).collect()
    assert Counter(row[:6] for row in result) == Counter(
        reference_mentions(*row) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in result
    )
    assert all(
        0 <= row.score <= 1 and bool(row.score) == bool(row.labels) for row in result
    )


def test_detects_most_specific_license(docs_of):
    cases = {
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc-sa",
        "the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
        "GNU General Public License v3 or later": "gpl-3.0-or-later",
        "// SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
        "MIT License. Tous droits RÉSERVÉS.": "mit,all-rights-reserved",
        "This is not licensed under the Apache License, Version 2.0.": "",
        "Er kam mit dem Zug, cc by mail, to renew his license.": "",
    }
    scanned_df = licenses.scan_licenses(docs_of(list(enumerate(cases))))
    actual = collect_multiset(scanned_df, "doc_id", "array_join(detections.label, ',')")
    assert actual == Counter(enumerate(cases.values()))


def test_overlaps_are_resolved_by_containment_and_then_priority(docs_of):
    signatures = [
        Signature("inner", "b", "b", 0.9),
        Signature("crossing", "c", "c d", 0.8),
        Signature("outer", "a", "a b c", 0.7),
        Signature("twin", "a", "a b c", 0.6),
        Signature("gated", "absent", "x", 0.5),
    ]
    scanned_df = licenses.scan_licenses(
        docs_of([(1, "x a b c"), (2, "a b c d b")]), signatures
    )
    actual = collect_multiset(
        scanned_df.selectExpr("doc_id", "inline(detections)").drop("score")
    )
    assert actual == Counter(
        [(1, "outer", 1, 4), (2, "crossing", 2, 4), (2, "inner", 4, 5)]
    )


@pytest.fixture(scope="module")
def notices():
    """Return (signature, text) pairs, with a few generated texts fully matching each pattern."""
    patterns = [signature.pattern.replace(".", " ") for signature in SIGNATURES]
    # Signatures are matched against normalized text, which contains only words and spaces.
    alphabet = "".join(sorted({" ", *filter(str.isalnum, "".join(patterns).lower())}))
    pairs = []

    @settings(
        max_examples=4,
        deadline=None,
        database=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(
        st.tuples(
            *(st.from_regex(p, fullmatch=True, alphabet=alphabet) for p in patterns)
        )
    )
    def collect_examples(texts):
        pairs.extend(zip(SIGNATURES, texts))

    collect_examples()
    return pairs


def test_no_signature_can_match_without_its_keyword(notices):
    assert len(notices) >= len(SIGNATURES) > 250
    assert all(signature.keyword in text.split(" ") for signature, text in notices)


def test_no_signature_is_shadowed_by_another_label(notices):
    for signature, text in notices:
        labels = [label for label, *_ in reference_detections(text)]
        assert labels == ([signature.label] if signature.label else []), text


def test_detections_match_brute_force_for_single_and_combined_notices(docs_of, notices):
    rng = random.Random(0)
    single_notices = [text for _, text in notices]
    texts = single_notices + [
        " ".join(rng.choices(single_notices, k=8)).title() for _ in range(300)
    ]
    scanned_df = licenses.scan_licenses(docs_of(list(enumerate(texts))))
    assert collect_multiset(
        scanned_df.selectExpr("doc_id", "inline(detections)")
    ) == Counter(
        (doc_id, *detection)
        for doc_id, text in enumerate(texts)
        for detection in reference_detections(text)
    )
