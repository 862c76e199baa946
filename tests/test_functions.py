import json
from datetime import date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from carefold.functions import dates, identity, json_text
from tests.awkward import BROKEN_JSON, NON_OBJECT_JSON, PAYLOADS
from tests.building import make_dataframe

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(), inner, max_size=3),
    max_leaves=6,
)
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def apply(spark, expression, values, data_type="string"):
    df = make_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def members_by_python(text):
    return {
        name: (JSON_TYPES[type(value)], value if isinstance(value, str) else None)
        for name, value in json.loads(text).items()
    }


def parse_members_with_spark(spark, texts):
    parsed = apply(spark, json_text.list_members("x"), texts)
    assert all(
        len({m["member_name"] for m in members}) == len(members) for members in parsed
    )
    return [
        {m["member_name"]: (m["json_type"], m["text_value"]) for m in members}
        for members in parsed
    ]


def test_is_valid_json_requires_exactly_one_complete_value(spark):
    is_valid = json_text.is_valid_json("x")
    assert set(apply(spark, is_valid, BROKEN_JSON + ["1,2", "01", "nul", " "])) == {
        False
    }
    assert set(apply(spark, is_valid, PAYLOADS + NON_OBJECT_JSON)) == {True}
    assert apply(spark, is_valid, [None]) == [None]


def test_read_members_rejects_envelope_injection(spark):
    # Crafted input that mimics the end of the JSON envelope used for parsing.
    injection_payload = '{"a":1}],"seal":"0"} and the rest'
    assert apply(spark, json_text.read_members("x", ["a"]), [injection_payload]) == [
        None
    ]


def test_read_members_returns_strings_and_keeps_last_duplicate_key(spark):
    texts = ['{"a":"x","a":"y","A":"z"}', '{"a":[1, true]}', '{"a":"x","a":null}', "[]"]
    members = apply(spark, json_text.read_members("x", ["a"]), texts)
    assert members == [{"a": "y"}, {"a": "[1,true]"}, {"a": None}, None]


def test_list_members_handles_edge_case_and_large_payloads(spark):
    texts = [*PAYLOADS, json.dumps({"long": 'a"\\\n' * 50_000, "after": "end"})]
    assert parse_members_with_spark(spark, texts) == list(map(members_by_python, texts))


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.dictionaries(st.text(), JSON_VALUES), min_size=5, max_size=9),
    st.booleans(),
)
def test_list_members_matches_python_json_parser(spark, objects, escaped):
    texts = [
        json.dumps(value, ensure_ascii=escaped, indent=escaped or None)
        for value in objects
    ]
    assert parse_members_with_spark(spark, texts) == list(map(members_by_python, texts))


def test_to_json_object_is_compact_with_nulls_and_minimal_escapes(spark):
    serialized = apply(
        spark, json_text.to_json_object("x"), [None, "", 'é/🙂"\\\n\x01']
    )
    assert serialized == ['{"x":null}', '{"x":""}', '{"x":"é/🙂\\"\\\\\\n\\u0001"}']


def test_date_conversions_use_utc_before_and_after_epoch(spark):
    midnights = [dates.utc(1969, 12, 31), dates.utc(1970, 1, 1), dates.utc(2025, 6, 1)]
    timestamps = [
        m + timedelta(microseconds=offset) for m in midnights for offset in (-1, 0)
    ]
    assert apply(spark, dates.utc_day("x"), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert (
        apply(spark, dates.utc_midnight("x"), [m.date() for m in midnights], "date")
        == midnights
    )


def test_floor_div_is_exact_for_negative_and_64_bit_values(spark):
    values = [-1001, -1000, -1, 0, 999, 2**62 + 999]
    quotients = apply(spark, dates.floor_div(col("x"), 1000), values, "bigint")
    assert quotients == [value // 1000 for value in values]


def test_leap_day_birthday_is_march_first_in_non_leap_years(spark):
    as_of_dates = [
        date(2004, 2, 28),
        date(2004, 2, 29),
        date(2005, 2, 28),
        date(2005, 3, 1),
    ]
    ages = apply(
        spark, dates.completed_years("DATE '2004-02-29'", "x"), as_of_dates, "date"
    )
    assert ages == [None, 0, 0, 1]


def test_date_and_timestamp_parsing_rejects_invalid_values_and_formats(spark):
    invalid_dates = [
        "2025-02-29",
        "2025-2-1",
        " 2025-02-01",
        "2025-02-01\n",
        "0000-01-01",
        "2025",
    ]
    parsed = apply(spark, dates.parse_day("x"), ["2024-02-29", *invalid_dates])
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid_dates)

    invalid_timestamps = [
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
        "2024-01-01T10:00:00+01:00",
    ]
    parsed = apply(
        spark, dates.parse_instant("x"), ["2024-01-01T23:59:59Z", *invalid_timestamps]
    )
    assert parsed == [
        datetime(2024, 1, 1, 23, 59, 59, tzinfo=timezone.utc),
        None,
        None,
        None,
    ]


def test_name_cleaning_normalization_and_letter_extraction(spark):
    names = [
        "\N{NO-BREAK SPACE}D’Été  Le-Goff ",
        "E\N{COMBINING ACUTE ACCENT}te",
        " ",
        None,
    ]
    decomposed = names[1]
    assert apply(spark, identity.clean_name("x"), names) == [
        "D'Été Le-Goff",
        decomposed,
        None,
        None,
    ]
    normalized = ["d’été  le-goff", decomposed.lower(), None, None]
    assert apply(spark, identity.normalize_name("x"), names) == normalized
    assert apply(spark, identity.extract_normalized_letters("x"), names) == [
        "detelegoff",
        "ete",
        None,
        None,
    ]
