import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carefold.llm.expressions import WORD_PATTERN
from carefold.llm.fm_index import SEPARATOR, FMIndex
from carefold.llm.queries import repeated_passages
from carefold.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_prose


def reference_retained_words(rows, window):
    """Yield (doc_id, word count, retained words) for each document. Assumes unique IDs."""
    seen_ngrams = set()
    for doc_id, text in sorted(rows):
        words, duplicate_positions = re.findall(WORD_PATTERN, text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen_ngrams:
                duplicate_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        yield doc_id, len(words), [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]


symbols = st.lists(st.integers(1, 3), min_size=1, max_size=40)


@settings(database=None, deadline=None)
@given(st.lists(symbols, min_size=1, max_size=6), st.data())
def test_matching_statistics_match_brute_force(passages, data):
    text = [symbol for passage in passages for symbol in [*passage, SEPARATOR]]
    query = data.draw(
        st.lists(st.sampled_from(sorted({*text} - {SEPARATOR})), min_size=1)
    )
    position_limit = data.draw(st.integers(1, len(text) + 1))
    ends = np.arange(1, len(query) + 1)
    match_lengths = FMIndex(np.array(text)).matching_statistics(
        np.array(query), ends, ends, np.full(len(ends), position_limit)
    )
    searchable_prefix = bytes(text[: position_limit - 1])
    assert match_lengths.tolist() == [
        max(
            n
            for n in range(end + 1)
            if bytes(query[end - n : end]) in searchable_prefix
        )
        for end in ends
    ]


@pytest.mark.parametrize("skew", [1.1, 1.5, 4])
def test_bwt_compresses_to_near_entropy_and_remains_searchable(skew):
    rng = np.random.default_rng(0)
    text = rng.zipf(skew, 5000) % 255 + 1
    text[49::50] = SEPARATOR
    index = FMIndex(text)
    probabilities = np.unique(text, return_counts=True)[1] / len(text)
    assert index.bits_per_symbol < 1 - probabilities @ np.log2(probabilities)

    query = np.concatenate([text[:300], rng.permutation(text)[:300]])
    query = query[query != SEPARATOR]
    ends = np.arange(1, len(query) + 1)
    match_lengths = index.matching_statistics(
        query, ends, ends, np.full(len(ends), len(text))
    )
    text_bytes = bytes(text.tolist())
    query_bytes = bytes(query.tolist())
    assert match_lengths.tolist() == [
        max(
            n
            for n in range(min(end, 50) + 1)
            if query_bytes[end - n : end] in text_bytes
        )
        for end in ends
    ]


@pytest.mark.parametrize("window, salt_above", [(20, 256), (20, 3), (5, 4), (1, 8)])
def test_substring_deduplication_matches_brute_force(docs_of, window, salt_above):
    rng = random.Random(window)
    shared_words = generate_prose(0, 150).split()

    def make_passage(seed):
        start = rng.randrange(len(shared_words))
        shared_passage = " ".join(shared_words[start : start + rng.randrange(45)])
        return rng.choice(
            [
                shared_passage,
                generate_prose(seed, 9),
                generate_prose(seed, 30, 2),
                "la li " * rng.randrange(40),
            ]
        )

    rows = [
        (n * 7 % 101, "\n".join(make_passage(10 * n + k) for k in range(n % 5)))
        for n in range(101)
    ]
    result = remove_duplicate_substrings(
        docs_of(rows), window, shard_passages=50, salt_above=salt_above
    ).collect()
    assert sorted(
        (row.doc_id, row.n_words, row.text.split()) for row in result
    ) == list(reference_retained_words(rows, window))
    assert all(row.n_removed == row.n_words - len(row.text.split()) for row in result)


def test_handles_long_documents_and_many_duplicates(spark, folder_of):
    long_text = generate_prose(1, 200_000)
    rows = [
        (0, f"{long_text} {'ha ' * 20_000}"),
        (1, f"é😀 {long_text[-5000:]}"),
        (2, generate_prose(2, 19)),
    ]
    rows += [(n, generate_prose(2, 19 + n % 3)) for n in range(3, 900)]
    assert collect_multiset(repeated_passages(spark, folder_of(rows))) == Counter(
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, n_words, retained_words in reference_retained_words(rows, 20)
    )


def test_handles_whitespace_duplicate_rows_and_null_ids(docs_of):
    rows = [(1, "a b c"), (1, "a b c"), (2, " x\ta b\nc  y\n"), (None, "a b c z")]
    result_df = remove_duplicate_substrings(docs_of(rows + EDGE_CASE_ROWS), window=3)
    assert collect_multiset(result_df, "doc_id", "text", "to_json(removed)") == Counter(
        [
            *((*row[:2], "[]") for row in rows[:2] + EDGE_CASE_ROWS),
            (2, " x\ty\n", '[{"start":1,"end":4}]'),
            (None, "z", '[{"start":0,"end":3}]'),
        ]
    )
