"""PII detection and redaction in Spark SQL, without a shuffle.

For each PII type, a regular expression finds candidate spans, a validator such as a checksum
verifies them, and nearby context words raise or lower their confidence scores.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from carefold.llm.expressions import (
    bind,
    alias_passthrough_columns,
    doc_id,
    find_matches,
    restore_passthrough_columns,
    running,
    text_or_empty,
    with_computed_columns,
)

MIN_SCORE = 0.5

# Context window size on each side of a match, truncated at any other candidate of the same type.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25
NEGATIVE_CONTEXT_WORDS = (
    "version|isbn|sku|serial|order|invoice|example|sample|dummy|checksum|commit"
)

_CHUNK_CHARS = 512


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        aggregate(transform(split(reverse(digits), ""), weight_digit), lit(0), add) % 10
        == 0
    )


def mod_97(code: Column) -> Column:
    """Compute an arbitrary-length number modulo 97, mapping the letters A-Z to 10-35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    return aggregate(split(code, ""), lit(0), update_remainder)


def _is_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    return bind(
        _extract_digits(value),
        lambda n: when(length(n).between(12, 19), passes_luhn(n)),
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return bind(
        rotated, lambda code: length(code).between(15, 34) & (mod_97(code) == 1)
    )


def _is_nir(value: Column) -> Column:
    """Validate a French NIR's check digits, 97 - (number mod 97). Corsica's 2A/2B map to 19/18."""
    digits = _extract_digits(
        regexp_replace(regexp_replace(value, "2A", "19"), "2B", "18")
    )
    return bind(
        digits, lambda n: mod_97(n.substr(1, 13)) + n.substr(14, 2).cast("int") == 97
    )


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|0000$")


def _is_ipv6(value: Column) -> Column:
    n_groups = regexp_count(value, lit("[^:]+"))
    n_double_colons = regexp_count(value, lit("::"))
    return when(n_double_colons == 0, n_groups == 8).otherwise(
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


def _looks_random(value: Column) -> Column:
    n_distinct_chars = size(array_distinct(split(value, "")))
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (n_distinct_chars >= 10)


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one PII type.

    `pattern` only runs on texts that match the cheaper `gate` prefilter. A validated span has a
    base score of `prior`, which is boosted if a `context` word is nearby. If `mandatory` is set,
    spans are reported regardless of their score.
    """

    kind: str
    pattern: str
    prior: float
    context: str
    confirm: Callable[[Column], Column] | None = None
    gate: str = "[0-9]"
    mandatory: bool = False


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long runs.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        prior=0.85,
        context="e-?mail|mailto|contact|courriel|correo|kontakt",
        gate="@",
        mandatory=True,
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        prior=0.6,
        context="ip|host|server|client|address|adresse|dirección",
        confirm=_is_ip,
        mandatory=True,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        prior=0.65,
        context="card|visa|mastercard|amex|credit|debit|carte|tarjeta|karte|kreditkarte",
        confirm=_is_card,
        mandatory=True,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        prior=0.65,
        context="phone|call|mobile|fax|t[eé]l|t[eé]l[eé]phone|tel[eé]fono?",
        confirm=_is_phone,
        mandatory=True,
    ),
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3}|[A-Z0-9]{1,3})?\b",
        prior=0.8,
        context="iban|account|bank|compte|konto|cuenta",
        confirm=_is_iban,
    ),
    Recogniser(
        "nir",
        r"\b[12](?:[ .]?[0-9]{2}){2}[ .]?(?:[0-9]{2}|2[AB])(?:[ .]?[0-9]{3}){2}[ .]?[0-9]{2}\b",
        prior=0.65,
        context="nir|ins|insee|sécurité sociale|sécu|vitale",
        confirm=_is_nir,
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        prior=0.4,
        context="ssn|social security|taxpayer",
        confirm=_is_ssn,
    ),
    Recogniser(
        "local_phone",
        r"(?<![\w+])(?<![0-9][ .-])"
        r"(?:0[1-9](?:[ .-]?[0-9]{2}){4}|(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})\b",
        prior=0.3,
        context="phone|call|mobile|fax|t[eé]l|t[eé]l[eé]phone|tel[eé]fono?|portable",
    ),
    Recogniser(
        "birth_date",
        r"\b(?:[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}"
        r"|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9])\b",
        prior=0.2,
        context="born|birth|birthday|dob|née? le|naissance|geboren|geburtsdatum|nacimiento",
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?![\w:])",
        prior=0.6,
        context="ip|ipv6|host|server|client|address|adresse|dirección",
        confirm=_is_ipv6,
    ),
    Recogniser(
        "secret",
        r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+={0,2}",
        prior=0.3,
        context="token|secret|password|passwd|key|apikey|bearer|authorization|credentials?",
        confirm=_looks_random,
    ),
)


def find_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id` and the PII `spans` (`kind`, `start`, `end`, `score`) for each input row.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start offset, then
    by recogniser order, and spans of different types may overlap. A candidate that fails validation
    is dropped, and its substrings are not retried. Null and empty texts have no spans, and long
    texts are not truncated. Null ids and duplicate rows pass through. Other columns are ignored,
    and empty input returns an empty result.
    """
    texts = docs.select(doc_id(), text_or_empty())
    return _with_pii_spans(texts, recognisers, min_score).select("doc_id", "spans")


def redact_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span detected by `find_pii` with a tag such as `[EMAIL]`.

    Overlapping spans are merged and use the first span's tag. All rows and columns are preserved,
    and all other text, including nulls, is unchanged.
    """
    texts = docs.select(*alias_passthrough_columns(docs), "text")
    text, spans = col("text"), col("spans")
    masked = when(size(spans) > 0, _mask_spans(text, spans)).otherwise(text)
    columns = restore_passthrough_columns(docs)
    columns[docs.columns.index("text")] = col("masked").alias("text")
    return with_computed_columns(
        _with_pii_spans(texts, recognisers, min_score), masked=masked
    ).select(*columns)


def _with_pii_spans(
    texts: DataFrame, recognisers: Sequence[Recogniser], min_score: float
) -> DataFrame:
    prefilters = list(dict.fromkeys(recogniser.gate for recogniser in recognisers))
    flagged_df = with_computed_columns(
        texts, passed=array(*(col("text").rlike(pattern) for pattern in prefilters))
    )
    spans_by_kind = (
        when(
            col("passed")[prefilters.index(recogniser.gate)],
            _recognise(recogniser, rank, min_score),
        ).otherwise(array())
        for rank, recogniser in enumerate(recognisers)
    )
    spans = transform(
        sort_array(concat(*spans_by_kind)),
        lambda span: struct(
            *(span[f].alias(f) for f in ("kind", "start", "end", "score"))
        ),
    )
    return with_computed_columns(flagged_df, spans=spans)


def _recognise(recogniser: Recogniser, rank: int, min_score: float) -> Column:
    matches = find_matches(col("text"), lit(recogniser.pattern))
    if recogniser.confirm:
        matches = F.filter(matches, lambda match: recogniser.confirm(match["value"]))
    spans = transform(
        matches,
        lambda match: struct(
            match["start"].alias("start"),
            lit(rank).alias("rank"),
            match["end"].alias("end"),
            lit(recogniser.kind).alias("kind"),
            _score(recogniser, match).alias("score"),
        ),
    )
    return (
        spans
        if recogniser.mandatory
        else F.filter(spans, lambda s: s["score"] >= min_score)
    )


def _score(recogniser: Recogniser, match: Column) -> Column:
    window_size = lit(CONTEXT_CHARS)
    context = concat_ws(
        " ", right(match["before"], window_size), left(match["after"], window_size)
    )

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")

    adjustment = CONTEXT_BONUS * has_keyword(
        recogniser.context
    ) - CONTEXT_PENALTY * has_keyword(NEGATIVE_CONTEXT_WORDS)
    return F.round(
        greatest(least(adjustment + recogniser.prior, lit(1.0)), lit(0.0)), 2
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its tag. `spans` must be sorted and non-empty."""

    def build_masked_text(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # `substr` scans from the start of the string, so pass it only the relevant chunks.
            chunk_indices = sequence(
                *((offset / _CHUNK_CHARS).cast("int") for offset in (start, end))
            )
            chunk_text = concat_ws(
                "", transform(chunk_indices, lambda i: get(chunks, i))
            )
            return chunk_text.substr(start % _CHUNK_CHARS + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat_ws("", transform(spans, build_segment), suffix)

    text_chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    running_max_ends = running(spans["end"], greatest)
    return bind(
        text_chunks,
        lambda chunks: bind(
            running_max_ends, lambda ends: build_masked_text(chunks, ends)
        ),
    )
