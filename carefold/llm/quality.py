"""Document quality rules, evaluated into a table of metrics and failure bitmasks.

All rules are evaluated in a single pass over the text. A policy is a mask over the stored failure
bits, so changing a policy or measuring a rule's impact never rescans the text. Implemented
entirely in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from carefold.llm.expressions import (
    WORD_PATTERN,
    bind,
    alias_passthrough_columns,
    doc_id,
    restore_passthrough_columns,
    text_or_empty,
    with_computed_columns,
    words,
)

REPEAT_WINDOW = 8

# Failure condition for each rule. Append only: a rule's position determines its bit.
RULES = {
    "too_short": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "duplicate_lines": "n_dup_lines > 2 AND 10 * dup_line_chars > 3 * line_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "2 * n_capitals > n_letters",
    "stuttering": "4 * n_stutters > n_words",
    "tiny_vocabulary": "n_distinct_words < least(sqrt(n_words), 50)",
    "garbled": "50 * n_garbled > word_chars",
    "bullet_list": "n_lines > 2 AND 10 * n_bullet_lines > 9 * n_lines",
    "cut_off_lines": "n_lines > 2 AND 10 * n_ellipsis_lines > 3 * n_lines",
    "no_sentences": "10 * n_sentence_lines < n_lines",
    "under_50_words": "n_words < 50",
    "over_100k_words": "n_words > 100000",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of enforced rules. To change a published policy, add a new version."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return col("failures").bitwiseAND(self.mask) == 0


MINIMAL = Policy("minimal-1", ("too_short", "repeated_windows"))
STANDARD = Policy(
    "standard-1",
    (
        *MINIMAL.rules,
        *(
            "symbols",
            "duplicate_lines",
            "word_length",
            "few_letters",
            "shouting",
            "stuttering",
        ),
        *("tiny_vocabulary", "garbled", "bullet_list", "cut_off_lines"),
    ),
)
STRICT = Policy(
    "strict-1", (*STANDARD.rules, "no_sentences", "under_50_words", "over_100k_words")
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, quality metrics and a `failures` bitmask of failed rules for each input row.

    Rows are evaluated independently, so null ids and duplicate rows pass through and there is no
    shuffle. Null text is treated as empty: all its metrics are 0 and it fails `too_short`. Long
    texts are not truncated.
    """
    return _evaluate_rules(docs.select(doc_id(), text_or_empty()))


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the `policy` version, a `kept` flag and the rejection `reasons` to each metrics row."""
    reason_exprs = (
        f"IF((failures & {RULE_BITS[rule]}) != 0, '{rule}', NULL)"
        for rule in policy.rules
    )
    reasons = concat_ws(",", *map(expr, reason_exprs))
    return metrics_df.withColumns(
        {"policy": lit(policy.version), "kept": policy.keeps(), "reasons": reasons}
    )


def filter_by_quality(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass `policy`, with all input columns. See `compute_quality_metrics`."""
    metrics_df = _evaluate_rules(
        docs.select(*alias_passthrough_columns(docs), text_or_empty())
    )
    return metrics_df.filter(policy.keeps()).select(*restore_passthrough_columns(docs))


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[Policy] = (STANDARD,)
) -> DataFrame:
    """Measure each rule's impact under each policy in a single pass over the metrics.

    `n_failing` counts the documents that fail the rule. Of those, `n_decided` (with `words_decided`
    words in total) fail no other rule in the policy, so adding or removing the rule would flip
    their outcome. `always_with` and `ever_with` are the bitwise AND and OR of the failing
    documents' bitmasks. Empty input returns an empty result.
    """
    failure_counts = metrics_df.groupBy("failures").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    ablations = array(
        *(
            struct(
                lit(policy.version).alias("policy"),
                lit(rule).alias("rule"),
                lit(rule in policy.rules).alias("enforced"),
                expr(f"(failures & {bit}L) != 0 AS fails"),
                expr(f"(failures & {policy.mask | bit}L) = {bit}L AS decides"),
            )
            for policy in policies
            for rule, bit in RULE_BITS.items()
        )
    )
    return (
        failure_counts.select("*", inline(ablations))
        .groupBy("policy", "rule", "enforced")
        .agg(
            expr("sum(IF(fails, n_docs, 0)) AS n_failing"),
            expr("sum(IF(decides, n_docs, 0)) AS n_decided"),
            expr("sum(IF(decides, n_words, 0)) AS words_decided"),
            expr("coalesce(bit_and(failures) FILTER (WHERE fails), 0) AS always_with"),
            expr("coalesce(bit_or(failures) FILTER (WHERE fails), 0) AS ever_with"),
        )
    )


def _evaluate_rules(docs: DataFrame) -> DataFrame:
    """Replace the `text` column with its quality metrics and the `failures` bitmask."""
    text = col("text")
    tokenized_df = with_computed_columns(
        docs,
        words=words(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        # Strip a-z and spaces: they make up most of the text and no rule counts them.
        notable=regexp_replace(text, "[a-z ]+", ""),
    )
    metric_columns = {
        name: value.cast("bigint") for name, value in _build_metric_columns().items()
    }
    failures_expr = " | ".join(
        f"IF({condition}, {RULE_BITS[rule]}L, 0L)" for rule, condition in RULES.items()
    )
    metrics_df = with_computed_columns(tokenized_df, **metric_columns).drop(
        "text", "words", "lines", "notable"
    )
    return metrics_df.withColumn("failures", expr(failures_expr))


def _build_metric_columns() -> dict[str, Column]:
    tokens, lines = col("words"), col("lines")

    def count_chars(parts: Column) -> Column:
        return length(concat_ws("", parts))

    def count_matches(pattern: str) -> Column:
        return regexp_count("notable", lit(pattern))

    def count_lines_matching(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    def count_lines_ending_with(pattern: str) -> Column:
        suffixes = transform(
            lines, lambda line: substring(rtrim(line, lit(" \t\r")), -3, 3)
        )
        return size(F.filter(suffixes, lambda suffix: suffix.rlike(f"(?:{pattern})$")))

    return {
        "n_words": size(tokens),
        "word_chars": count_chars(tokens),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": size(lines),
        "line_chars": count_chars(lines),
        "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
        "n_distinct_words": size(array_distinct(tokens)),
        "n_stutters": size(
            F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
        ),
        "n_letters": count_chars(tokens) - count_matches(r"[^\p{L}\x20\x09-\x0D\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_garbled": count_matches(r"[\x00-\x08\x0E-\x1F�]"),
        "n_bullet_lines": count_lines_matching(r"^\s*+[-*•·‣▪]\s"),
        "n_ellipsis_lines": count_lines_ending_with(r"\.\.\.|…"),
        "n_sentence_lines": count_lines_ending_with(r"""[.!?。！？"'”»)]"""),
    }


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a window (word n-gram) that occurs at least twice in the text."""
    n_windows = size(tokens) - (REPEAT_WINDOW - 1)
    # Fast path: distinct hashes imply distinct windows, so most texts skip the sort.
    all_distinct = size(array_distinct(_window_hashes(tokens))) == n_windows
    return (
        when(n_windows < 2, 0)
        .when(all_distinct, 0)
        .otherwise(
            bind(_find_repeated_window_starts(tokens, n_windows), _count_covered_words)
        )
    )


def _window_hashes(tokens: Column) -> Column:
    """Hash each window by combining the hashes of its halves. Its length must be a power of two."""

    def combine_halves(hashes: Column, width: int) -> Column:
        halves = (
            F.slice(hashes, start, size(hashes) - width) for start in (1, 1 + width)
        )
        return zip_with(
            *halves, lambda left, right: left.bitwiseXOR(shiftleft(right, width))
        )

    hashes = transform(tokens, lambda word: xxhash64(word))
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = bind(hashes, partial(combine_halves, width=2**level))
    return hashes


def _find_repeated_window_starts(tokens: Column, n_windows: Column) -> Column:
    """Return the sorted start offsets of windows that have an exact duplicate in the text."""

    def build_entry(start: Column) -> Column:
        parts = (
            concat(tokens[start + offset], lit(" ")) for offset in range(REPEAT_WINDOW)
        )
        return concat(*parts, start.cast("string"))

    def keep_duplicates(entries: Column, windows: Column) -> Column:
        def is_duplicate(_: Column, i: Column) -> Column:
            return (windows[i] == get(windows, i - 1)) | (
                windows[i] == get(windows, i + 1)
            )

        return F.filter(entries, is_duplicate)

    def find_duplicates(entries: Column) -> Column:
        windows = transform(
            entries, lambda entry: substring_index(entry, " ", REPEAT_WINDOW)
        )
        return bind(windows, partial(keep_duplicates, entries))

    duplicates = bind(
        sort_array(transform(sequence(lit(0), n_windows - 1), build_entry)),
        find_duplicates,
    )
    return sort_array(
        transform(duplicates, lambda entry: substring_index(entry, " ", -1).cast("int"))
    )


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, i: Column) -> Column:
        return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

    return aggregate(transform(starts, count_newly_covered), lit(0), add)
