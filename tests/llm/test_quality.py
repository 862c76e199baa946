import random
import re
from collections import Counter

from carefold.llm import quality
from carefold.llm.expressions import WORD_PATTERN
from carefold.llm.queries import quality_verdicts, read_table
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_prose

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id, text, *_):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        *(
            doc_id,
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text)),
        ),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_brute_force(spark, folder_of):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "b\n", "#é\r\n", "\n", " \x0b"]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
    rows += [
        *EDGE_CASE_ROWS,
        (200, generate_prose(1, 60_000) + " x" * 30_000),
        (201, "x " * 8),
        (202, "x " * 9),
    ]
    result_df = quality_verdicts(spark, folder_of(rows))
    assert collect_multiset(result_df, *BASE_COLUMNS) == Counter(
        reference_quality_metrics(*row) for row in rows
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_reports_rejection_reason_for_each_defect(docs_of):
    # These texts are deliberately corrupted.
    words = generate_prose(2, 60).split()
    text_by_reason = {
        "symbols": " ".join(f"{word}#" for word in words),
        "shouting": " ".join(words).upper(),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "bullet_list": "\n".join(f"• {word}" for word in words),
        "cut_off_lines": "\n".join(f"{word}... " for word in words),
        "garbled": " ".join(f"{word}�" for word in words),
        "few_letters": " ".join(str(1000 + n) for n in range(60)),
        "word_length": " ".join(word * 5 for word in words),
        "duplicate_lines": "\n".join(f"{word}\nshare this page" for word in words),
        "": " ".join(words),
    }
    metrics_df = quality.compute_quality_metrics(
        docs_of(list(enumerate(text_by_reason.values())))
    )
    expected = Counter(
        (doc_id, reason, not reason) for doc_id, reason in enumerate(text_by_reason)
    )
    assert (
        collect_multiset(quality.apply_policy(metrics_df), "doc_id", "reasons", "kept")
        == expected
    )


def test_documents_exactly_at_thresholds_are_kept(docs_of):
    repetitive_text = (
        f"{generate_prose(3, 15)} {generate_prose(4, 70)} {generate_prose(3, 15)}"
    )
    rows = [
        (1, generate_prose(5, 19)),
        (2, generate_prose(5, 20)),
        (3, repetitive_text),
        (4, repetitive_text.replace(generate_prose(4, 1), "")),
    ]
    assert collect_multiset(
        quality.filter_by_quality(docs_of(rows), quality.MINIMAL), "doc_id"
    ) == {(2,): 1, (3,): 1}


def test_ablations_match_rerunning_the_policy(docs_of):
    rows = [
        (1, generate_prose(1, 30)),
        (2, generate_prose(2, 60).upper()),
        (3, generate_prose(3, 10).upper()),
        (4, generate_prose(4, 60)),
    ]
    ablations_df = quality.compute_rule_ablations(
        quality.compute_quality_metrics(docs_of(rows)), [quality.STANDARD]
    )
    stats_by_rule = {row.rule: row for row in ablations_df.collect()}
    uppercase_stats = stats_by_rule["shouting"]
    min_words_stats = stats_by_rule["under_50_words"]
    assert (
        uppercase_stats.n_failing,
        uppercase_stats.n_decided,
        uppercase_stats.words_decided,
    ) == (2, 1, 60)
    assert uppercase_stats.always_with == quality.RULE_BITS["shouting"]
    assert uppercase_stats.ever_with & quality.RULE_BITS["too_short"]
    assert (
        min_words_stats.enforced,
        min_words_stats.n_failing,
        min_words_stats.n_decided,
    ) == (False, 2, 1)


def test_filter_preserves_columns_and_duplicate_rows(docs_of):
    docs_df = docs_of(
        [
            *EDGE_CASE_ROWS,
            *[(1, generate_prose(1, 40))] * 2,
            (None, generate_prose(2, 40), None, None),
        ]
    )
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and collect_multiset(
        filtered_df
    ) == collect_multiset(docs_df.filter("length(text) > 100"))


def test_filter_decisions_match_labels(spark, sample):
    labeled_df = quality_verdicts(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        labeled_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
