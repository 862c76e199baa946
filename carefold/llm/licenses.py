"""License notice detection using ordered signature rules in Spark SQL, without a shuffle.

Each text is tokenized into lowercase words. A single set intersection finds the rule keywords it
contains, and only those rules are evaluated. Overlaps are then resolved: nested detections are
dropped, and for partially overlapping or identical spans the earlier rule takes priority.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    col,
    concat_ws,
    create_map,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from carefold.llm.expressions import (
    bind,
    doc_id,
    find_matches,
    running,
    text_or_empty,
    with_computed_columns,
)
from carefold.llm.license_signatures import SIGNATURES, Signature

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Literal mentions of the most common license families, reported even if a signature overrides them.
FAMILIES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
MENTION_SCORE = 0.3


def scan_licenses(
    docs_df: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan each row for licenses, returning `doc_id`, `n_words`, `mentions` and `detections`.

    A mention holds the `label` and `start` of a phrase in `FAMILIES`. A detection holds the `label`,
    `start`, exclusive `end` and `score` of an unsuppressed signature match. Positions are zero-based
    word offsets, and both arrays are sorted by position. Null and empty texts produce zero words and
    empty arrays. Long texts are not truncated. Null ids and duplicate rows are preserved. Other
    columns are ignored, and empty input produces an empty result.
    """
    texts_df = docs_df.select(doc_id(), text_or_empty())
    words_df = with_computed_columns(
        texts_df, words=regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    )
    keywords = {s.keyword for s in signatures} | {
        phrase.split()[-1] for phrase in FAMILIES
    }
    keyword_array = split(lit(" ".join(sorted(keywords))), " ")
    # Prefix every word with a space so word offsets can be computed by counting spaces.
    spaced = concat_ws(" ", lit(""), "words", lit(""))
    keywords_df = with_computed_columns(
        words_df, keywords=array_intersect("words", keyword_array), spaced=spaced
    )

    def if_any_keyword(found: Column) -> Column:
        return when(size("keywords") > 0, found).otherwise(array())

    return with_computed_columns(
        keywords_df,
        n_words=size("words").cast("bigint"),
        mentions=if_any_keyword(_mentions()),
        detections=if_any_keyword(_resolve_overlaps(_candidates(signatures))),
    ).select("doc_id", "n_words", "mentions", "detections")


def _add_word_boundaries(pattern: str) -> str:
    return f" (?:{pattern})(?= )"


def _find_match_positions(pattern: Column) -> Column:
    def count_words(segment: Column) -> Column:
        return octet_length(segment) - octet_length(replace(segment, lit(" ")))

    return find_matches(col("spaced"), pattern, count_words)


def _mentions() -> Column:
    labels = create_map(*(lit(item) for pair in FAMILIES.items() for item in pair))
    return transform(
        _find_match_positions(lit(_add_word_boundaries("|".join(FAMILIES)))),
        lambda m: struct(
            labels[ltrim(m["value"])].alias("label"), m["start"].alias("start")
        ),
    )


def _candidates(signatures: Sequence[Signature]) -> Column:
    """Match rules whose keyword is present, sorting by start, descending length and rule order."""
    # A single JSON literal adds one node to the query plan regardless of the number of rules.
    rule_dicts = [
        {
            **signature._asdict(),
            "pattern": _add_word_boundaries(signature.pattern),
            "rank": rank,
        }
        for rank, signature in enumerate(signatures)
    ]
    rules = from_json(
        lit(json.dumps(rule_dicts)),
        "array<struct<label: string, keyword: string, pattern: string, score: double, rank: int>>",
    )

    def apply_rule(rule: Column) -> Column:
        return transform(
            _find_match_positions(rule["pattern"]),
            lambda match: struct(
                match["start"].alias("start"),
                (match["start"] - match["end"]).alias("minus_length"),
                rule["rank"].alias("rank"),
                match["end"].alias("end"),
                rule["label"].alias("label"),
                rule["score"].alias("score"),
            ),
        )

    active_rules = F.filter(
        rules, lambda rule: array_contains("keywords", rule["keyword"])
    )
    return sort_array(flatten(transform(active_rules, apply_rule)))


def _resolve_overlaps(candidates: Column) -> Column:
    resolved = bind(
        bind(candidates, _drop_nested_detections), _drop_lower_priority_overlaps
    )
    return transform(
        F.filter(resolved, lambda match: match["label"].isNotNull()),
        lambda match: struct(
            *(match[f].alias(f) for f in ("label", "start", "end", "score"))
        ),
    )


def _drop_nested_detections(found: Column) -> Column:
    """Drop detections contained in another detection.

    In `_candidates` order, a detection is nested exactly when an earlier one ends at or after it.
    """

    def filter_by_max_end(max_ends: Column) -> Column:
        return F.filter(
            found, lambda match, i: (i == 0) | (match["end"] > get(max_ends, i - 1))
        )

    return bind(running(found["end"], greatest), filter_by_max_end)


def _drop_lower_priority_overlaps(found: Column) -> Column:
    """Drop detections that overlap a higher-priority detection.

    With nested detections removed, starts and ends are both strictly increasing, so a detection of
    n words can only overlap its n nearest neighbors on each side.
    """

    def should_keep(match: Column, i: Column) -> Column:
        def is_suppressed_by(j: Column) -> Column:
            overlaps = (found[j]["start"] < match["end"]) & (
                match["start"] < found[j]["end"]
            )
            return overlaps & (found[j]["rank"] < match["rank"])

        length = match["end"] - match["start"]
        first = greatest(i - length, lit(0))
        last = least(i + length, size(found) - 1)
        return ~exists(sequence(first, last), is_suppressed_by)

    return F.filter(found, should_keep)
