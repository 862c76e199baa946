from collections import Counter
from dataclasses import replace

from carefold.llm.token_counts import (
    TokenRollup,
    count_tokens,
    deleted,
    inserted,
    compute_revision_delta,
)
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_prose

TOTALS_COLUMNS = ("source", "lang", "n_docs", "n_tokens", "n_bytes")


def test_token_counts_match_reference_tokenizer(docs_of, vocabulary, library_encode):
    rows = [*EDGE_CASE_ROWS, (1, generate_prose(1, 100_000)), (2, "<|endoftext|>")]
    assert collect_multiset(
        count_tokens(docs_of(rows), vocabulary), "doc_id", "n_tokens", "n_bytes"
    ) == Counter(
        (doc_id, len(library_encode(text or "")), len((text or "").encode()))
        for doc_id, text, *_ in rows
    )


def test_deltas_update_totals_incrementally(spark, tmp_path, docs_of, vocabulary):
    def compute_counts(*rows):
        return count_tokens(docs_of(rows, parts=1), vocabulary)

    unchanged_row = (1, "one two", "en", "a")
    deleted_row = (2, "one", "fr", "b")
    updated_row = (3, "one", None, None)
    rollup = TokenRollup(spark, tmp_path / "totals")
    assert collect_multiset(rollup.totals()) == {}
    assert rollup.commit(
        "day/1",
        inserted(
            compute_counts(unchanged_row, unchanged_row, deleted_row, updated_row)
        ),
    )
    deltas = deleted(compute_counts(deleted_row)), compute_revision_delta(
        compute_counts(updated_row), compute_counts((3, "one two three", "en", "a"))
    )
    assert rollup.commit("day 2", *deltas)
    assert not TokenRollup(spark, tmp_path / "totals").commit("day 2", *deltas)
    assert rollup.commit("nothing", inserted(compute_counts()))

    assert rollup.batches() == ["day/1", "day 2", "nothing"]
    assert collect_multiset(rollup.totals(), *TOTALS_COLUMNS) == {
        ("a", "en", 3, 7, 27): 1
    }
    assert collect_multiset(rollup.totals(as_of="day/1"), *TOTALS_COLUMNS) == Counter(
        [("a", "en", 2, 4, 14), ("b", "fr", 1, 1, 3), (None, None, 1, 1, 3)]
    )


def test_interrupted_commit_applies_exactly_once_per_tokenizer(
    spark, tmp_path, docs_of, vocabulary, stop_at
):
    docs_df = docs_of([(1, "one two")], parts=1)
    rollup = TokenRollup(spark, tmp_path)
    char_vocabulary = replace(vocabulary, version="letters", pattern="(?s).")
    deltas = [
        inserted(count_tokens(docs_df, vocab))
        for vocab in (vocabulary, char_vocabulary)
    ]
    for fail_after_write in (False, True):
        with stop_at("first", fail_after_write):
            rollup.commit("first", *deltas)
    assert not rollup.commit("first", *deltas)
    assert dict(rollup.totals().select("tokenizer", "n_tokens").collect()) == {
        vocabulary.version: 2,
        "letters": 7,
    }
