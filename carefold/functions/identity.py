"""Normalization of names and health numbers, from the least to the most aggressive."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    translate,
    trim,
    when,
)

HEALTH_NUMBER_DIGITS = 15

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
CURLY_APOSTROPHE = "\N{RIGHT SINGLE QUOTATION MARK}"

# Accented Latin letters and their unaccented equivalents.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def extract_digits(text: Column | str) -> Column:
    """Return the ASCII digits of a string in order, or null if there are none."""
    return _null_if_empty(regexp_replace(text, "[^0-9]+", ""))


def normalize_health_number(text: Column | str) -> Column:
    """Strip non-digits from a health number. Return null if the digit count is wrong."""
    digits = extract_digits(text)
    return when(length(digits) == HEALTH_NUMBER_DIGITS, digits)


def clean_name(name: Column | str) -> Column:
    """Normalize spaces and apostrophes, collapse repeated spaces and trim. Return null if empty."""
    translated = translate(name, NO_BREAK_SPACE + CURLY_APOSTROPHE, " '")
    return _null_if_empty(trim(regexp_replace(translated, " {2,}", " ")))


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name, preserving accents. Return null if the result is empty."""
    return _null_if_empty(lower(btrim(name, lit(" " + NO_BREAK_SPACE))))


def extract_normalized_letters(name: Column | str) -> Column:
    """Lowercase a name and strip accents and non-letters. Return null if no letters remain."""
    unaccented = translate(lower(name), _ACCENTED, _UNACCENTED)
    return _null_if_empty(regexp_replace(unaccented, r"\P{L}+", ""))
