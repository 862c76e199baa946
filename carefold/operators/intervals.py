"""Interval joins and merges whose cost scales with the output size.

Joining on the key alone and then filtering on time would be quadratic for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, desc, expr, sort_array

from carefold.operators.joins import hint_shuffle_join
from carefold.operators.ordered import last_non_null, running_sum, with_window_measures
from carefold.operators.pairs import pair_with_following_rows
from carefold.operators.skew import prepare_for_skew_join
from carefold.sources.scratch import Scratch


def join_days_to_periods(
    points: DataFrame, periods: DataFrame, key: str, day: str, start: str, end: str
) -> DataFrame:
    """Join each point to the periods with the same key that contain its day, bounds inclusive.

    A null `end` means the period is open-ended. Each key's distinct days are collected into a
    sorted array, whose size is bounded by the date range. Two binary searches find the index range
    that each period covers. Points are then equi-joined on key and day, so no post-filter is needed.
    """
    days_by_key = points.groupBy(key).agg(sort_array(collect_set(day)).alias("_days"))
    start_index = _count_leading_days_sql(f"< {start}")
    stop_index = (
        f"IF({end} IS NULL, size(_days), {_count_leading_days_sql(f'<= {end}')})"
    )
    covered_days = f"""transform(array(struct({start_index} AS first, {stop_index} AS beyond)), stretch ->
        IF(stretch.first < stretch.beyond,
           transform(sequence(stretch.first, stretch.beyond - 1), place -> _days[place]),
           NULL))[0]"""
    period_days = (
        periods.filter(f"{start} IS NOT NULL")
        .join(prepare_for_skew_join(days_by_key, key), key)
        .selectExpr(*periods.columns, f"explode({covered_days}) AS {day}")
    )
    return points.join(period_days, [key, day])


def _count_leading_days_sql(comparison: str) -> str:
    """Build a SQL binary search that counts the leading `_days` satisfying `comparison`."""
    candidate = "found + shiftleft(1, level)"
    return f"""aggregate(sequence(int(log2(size(_days) + 1)), 0, -1), 0,
        (found, level) -> IF(get(_days, {candidate} - 1) {comparison}, {candidate}, found))"""


def overlapping_pairs(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find overlapping pairs of half-open intervals (`id`, `starts`, `ends`) within each key.

    Returns the keys and two structs, `earlier` and `later`, ordered by start. A sweep line numbers
    the intervals by start and records how many have started when each one ends. The intervals
    numbered in between are exactly its later overlaps, so no non-matching pairs are generated.
    """
    events = intervals.selectExpr(
        *keys,
        "id",
        "inline(array(struct(starts AS at, 1 AS opens), struct(ends AS at, 0 AS opens)))",
    )
    measures = {
        "started": running_sum("opens"),
        "running": running_sum("2 * opens - 1"),
    }
    numbered = (
        with_window_measures(events, keys, ["at", "opens", "id"], measures)
        .groupBy(*keys, "id")
        .agg(
            expr("min(started) AS place"),
            expr("max(started) AS reach"),
            expr("max(running * opens) > 1 AS starts_in_another"),
            expr("struct(id, min(at) AS starts, max(at) AS ends) AS item"),
        )
    )
    return pair_with_following_rows(
        numbered.filter("reach > place OR starts_in_another"), keys
    )


def select_non_overlapping_claims(
    claims: DataFrame, keys: Sequence[str], start: str, end: str, scratch: Scratch
) -> DataFrame:
    """Greedily select non-overlapping claims for each key and return their `start` values.

    Starts must be unique, and a null `end` is open-ended. The earliest claim is selected, then the
    first one after it ends, and so on. Pointer jumping resolves a chain of n claims in log n steps.
    """
    claims = scratch.keep(claims.select(*keys, start, end))
    events = claims.selectExpr(
        *keys,
        f"stack(2, {start}, {start}, NULL, {end}, NULL, {start}) AS (at, arrives, leaves)",
    ).filter("at IS NOT NULL")
    linked = with_window_measures(
        events, keys, [desc("at"), "leaves"], {"next": last_non_null("arrives")}
    )
    edges, n_edges = scratch.keep_and_total(linked.select("leaves", "next").dropna())
    selected = claims.groupBy(*keys).agg(F.min(start).alias("leaves")).select("leaves")
    while n_edges:
        successors = hint_shuffle_join(edges)
        selected = scratch.keep(
            selected.union(selected.join(successors, "leaves").select("next"))
        )
        two_hop = (
            edges.toDF("leaves", "via")
            .join(successors.toDF("via", "next"), "via")
            .drop("via")
        )
        edges, n_edges = scratch.keep_and_total(two_hop)
    return selected.toDF(start)


def merge_spans(
    spans: DataFrame, key: str, start: str, end: str, reach: int, totals: Sequence[str]
) -> DataFrame:
    """Merge spans with the same key when one starts at most `reach` after an earlier one ends.

    `start` and `end` are integer columns, and the `totals` columns are summed. Spans that start in
    the same bucket of `reach + 1` units always merge, so they are pre-aggregated before the shuffle.
    The window sees at most one row per bucket, so it is bounded by the time range, not the row count.
    """
    aggregations = [expr(f"min({start}) AS {start}"), expr(f"max({end}) AS {end}")]
    aggregations += [expr(f"sum({column}) AS {column}") for column in totals]
    bucket = expr(f"{start} - pmod({start}, {reach + 1}) AS _cell")
    buckets = spans.groupBy(key, bucket).agg(*aggregations)

    window = Window.partitionBy(key).orderBy("_cell")
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_breaks", col(start) - reach > previous_max_end)
        .withColumn("_run", count_if("_breaks").over(window))
        .groupBy(key, "_run")
        .agg(*aggregations)
        .drop("_run")
    )
