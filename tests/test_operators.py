"""Compare skew-resistant operators with brute force when one key has at least 1/3 of the rows."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    expr,
    lag,
    last,
    lead,
    lit,
    nth_value,
    row_number,
)

from carefold.operators import ordered, pairs
from carefold.operators.frames import count_rows, restrict
from carefold.operators.intervals import (
    join_days_to_periods,
    merge_spans,
    overlapping_pairs,
)
from carefold.operators.numbering import MAX_ID, number_rows
from carefold.operators.skew import detect_hot_keys, join_group_summary, salted_join
from carefold.sources.scratch import Scratch
from tests.building import make_dataframe
from tests.comparison import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 600 rows: 300 with key 0, 100 with a null key, and `value` mostly null."""
    rng = random.Random(1)
    keys = [0] * 300 + [None] * 100 + [rng.randrange(1, 90) for _ in range(200)]
    rows = [
        (n, key, rng.choice([None, 1, 2, 3]), n if rng.random() < 0.02 else None)
        for n, key in enumerate(keys)
    ]
    return make_dataframe(
        spark, rows, "id bigint, key bigint, time int, value bigint"
    ).repartition(5)


def test_detect_hot_keys_flags_only_skewed_keys(skewed):
    hot_keys_df = (
        skewed.filter(detect_hot_keys(skewed, ["key"])).select("key").distinct()
    )
    assert collect_sorted_rows(hot_keys_df) == [(None,), (0,)]
    assert detect_hot_keys(skewed, ["id"]) is None
    assert detect_hot_keys(skewed.filter("false"), ["key"]) is None


def test_window_measures_match_native_window_functions(skewed):
    order = [desc_nulls_last("time"), "id"]
    window = Window.partitionBy("key").orderBy(*order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measure_pairs = {
        "place": (ordered.row_number(), row_number().over(window).cast("bigint")),
        "size": (ordered.group_size(), F.count("*").over(full_window)),
        "total": (ordered.running_sum("id"), F.sum("id").over(window)),
        "known": (ordered.last_non_null("value"), last("value", True).over(window)),
        "id_before": (ordered.previous_value("id"), lag("id").over(window)),
        "value_before": (ordered.previous_value("value"), lag("value").over(window)),
        "id_after": (ordered.next_value("id"), lead("id").over(window)),
        "second": (ordered.nth_value("id", 2), nth_value("id", 2).over(full_window)),
        "in_a_later_slice": (
            ordered.nth_value("id", 120),
            nth_value("id", 120).over(full_window),
        ),
        "last_time": (ordered.last_value("time"), last("time").over(full_window)),
        "last_id": (ordered.last_value("id"), last("id").over(full_window)),
    }
    result_df = ordered.with_window_measures(
        skewed, ["key"], order, {n: m for n, (m, _) in measure_pairs.items()}
    )
    assert_same_rows(
        result_df,
        skewed.withColumns({n: native for n, (_, native) in measure_pairs.items()}),
    )


def test_hot_key_is_split_across_window_partitions(skewed):
    rows_in_window = ordered.WindowMeasure(
        over=ordered.group_size().over,
        digest="count(*)",
        carry=lambda digest, slices: col(digest),
        merge=lambda local_value, carry: local_value,
    )
    window_sizes_df = ordered.with_window_measures(
        skewed, ["key"], ["time", "id"], {"n": rows_in_window}
    )
    assert window_sizes_df.agg(F.max("n")).first()[0] < 150


def test_salted_joins_match_unsalted_joins(skewed):
    totals_df = skewed.groupBy("key").agg(
        expr("min(id) AS first_id"), expr("count(*) AS n")
    )
    expected_df = skewed.join(totals_df, "key")
    aggregations = ["min(id) AS first_id", "count(*) AS n"]
    with_summary_df = join_group_summary(skewed, ["key"], aggregations, ["id"], "n > 2")
    assert_same_rows(with_summary_df, expected_df.filter("n > 2"))
    assert_same_rows(salted_join(skewed, totals_df, ["key"], ["id"]), expected_df)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_across_range_partitions(
    spark, skewed, setting, partitions
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with Scratch(spark) as scratch:
        numbered_df = number_rows(
            skewed.repartition(partitions), [desc("id")], "n", scratch, 2**40
        )
        assert collect_sorted_rows(numbered_df, "id", "n") == [
            (n, 2**40 + 600 - n) for n in range(600)
        ]


def test_number_rows_raises_on_overflow(spark, skewed):
    with Scratch(spark) as scratch, pytest.raises(OverflowError):
        number_rows(skewed, ["id"], "n", scratch, after=MAX_ID - 599)


def random_spans(count, horizon):
    rng = random.Random(2)
    starts = [
        (rng.choice([0, 0, 1, 2, 3]), rng.randrange(-9, horizon)) for _ in range(count)
    ]
    lengths = [horizon] + [rng.choice([1, 1, 2, 5, 20]) for _ in range(count - 1)]
    return [
        (n, key, start, start + length)
        for n, ((key, start), length) in enumerate(zip(starts, lengths))
    ]


def test_overlapping_pairs_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pairs, "RUN_LENGTH", 3)
    spans = random_spans(300, 400)
    expected = sorted(
        (a, b)
        for (a, a_key, a_start, a_end), (b, b_key, b_start, b_end) in combinations(
            spans, 2
        )
        if a_key == b_key and a_start < b_end and b_start < a_end
    )
    overlaps_df = overlapping_pairs(
        make_dataframe(spark, spans, "id int, key int, starts int, ends int"), ["key"]
    )
    id_columns = "earlier.id, later.id"
    assert (
        collect_sorted_rows(
            overlaps_df, f"least({id_columns})", f"greatest({id_columns})"
        )
        == expected
    )


def test_hot_key_without_overlaps_avoids_quadratic_self_join(spark):
    adjacent_spans_df = spark.range(300_000).selectExpr(
        "id", "1 AS key", "id AS starts", "id + 1 AS ends"
    )
    assert overlapping_pairs(adjacent_spans_df, ["key"]).isEmpty()


def test_join_days_to_periods_matches_brute_force(spark):
    def to_date(offset):
        return date(2024, 1, 1) + timedelta(offset)

    spans = random_spans(120, 60)
    periods = [
        (n, key, to_date(start), to_date(end) if n % 9 else None)
        for n, key, start, end in spans
    ]
    points = [
        (n, key if n % 11 else None, to_date(end) if n % 7 else None)
        for n, key, _, end in spans
    ]
    expected = [
        (point_id, period_id)
        for point_id, point_key, day in points
        for period_id, period_key, start_date, end_date in periods
        if point_key == period_key and day and start_date <= day <= (end_date or day)
    ]
    joined_df = join_days_to_periods(
        make_dataframe(spark, points, "point int, key int, day date"),
        make_dataframe(spark, periods, "period int, key int, since date, until date"),
        *("key", "day", "since", "until"),
    )
    assert collect_sorted_rows(joined_df, "point", "period") == expected


@pytest.mark.parametrize("reach", [0, 1, 7])
def test_merge_spans_matches_sequential_merge(spark, reach):
    spans = random_spans(200, 1500)
    expected = defaultdict(list)
    for _, key, start, end in sorted(spans, key=lambda span: span[2]):
        if expected[key] and start - expected[key][-1][1] <= reach:
            prev_start, prev_end, count = expected[key].pop()
            expected[key].append((prev_start, max(prev_end, end), count + 1))
        else:
            expected[key].append((start, end, 1))
    spans_df = make_dataframe(
        spark, spans, "id int, key int, starts int, ends int"
    ).withColumn("n", lit(1))
    merged_df = merge_spans(spans_df, "key", "starts", "ends", reach, ["n"])
    assert collect_sorted_rows(merged_df) == sorted(
        (key, *span) for key in expected for span in expected[key]
    )


def test_restrict_infers_key_column_or_raises(spark):
    df = make_dataframe(spark, [(1,), (2,), (None,)], "patient_id bigint")
    for schema in (
        "patient_id bigint, id bigint",
        "id bigint, nom bigint",
        "anything bigint",
    ):
        keys_df = make_dataframe(spark, [(1, 2), (1, 2), (None, 2)], schema)
        assert collect_sorted_rows(restrict(df, "patient_id", keys_df)) == [(1,)]
    with pytest.raises(ValueError):
        restrict(df, "patient_id", make_dataframe(spark, [], "a bigint, b bigint"))


def test_count_rows_includes_empty_dataframes(spark):
    dataframes = {"full": {"n": spark.range(3)}, "empty": {"n": spark.range(0)}}
    assert collect_sorted_rows(count_rows(dataframes, "name")) == [
        ("empty", 0),
        ("full", 3),
    ]


def test_hot_key_without_matching_dates_produces_no_candidate_pairs(spark):
    points_df = spark.range(2000).selectExpr(
        "0 AS key", "date_add(date'2020-01-01', int(2 * id)) AS day"
    )
    periods_df = points_df.selectExpr(
        "key", "date_add(day, 1) AS since", "date_add(day, 1) AS until"
    )
    joined_df = join_days_to_periods(
        points_df, periods_df, "key", "day", "since", "until"
    )
    assert joined_df.collect() == []
    # A pure equi-join discards no candidate pairs, and one side is unique on the join key.
    plan = joined_df._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len(joins) == 2 and not any(
        "since" in join or "until" in join for join in joins
    )
