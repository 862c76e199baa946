"""Skew-tolerant window functions for groups of any size.

A window sorts each group in a single task. `with_window_measures` does that only for non-skewed
groups. It range-partitions a hot group into consecutive slices, evaluates the window per slice, and
then corrects each slice with state carried from the others, such as a count offset or a last value.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    flatten,
    get,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from carefold.operators.skew import detect_hot_keys
from carefold.session import shuffle_partitions
from carefold.sources.scratch import materialize


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be evaluated per slice.

    `over` is the window function itself. `digest` aggregates a slice, whose row numbers are in
    `_place`. `carry` computes a slice's correction from the aggregates of all slices in its group,
    and `merge` combines a row's slice-local value with that correction to give the final value.
    """

    over: Callable[[WindowSpec], Column]
    digest: str
    carry: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(column: str) -> WindowMeasure:
    """Return the cumulative sum of a non-nullable column, including the current row."""
    return WindowMeasure(
        over=lambda window: F.sum(expr(column)).over(_cumulative_frame(window)),
        digest=f"sum({column})",
        carry=lambda agg_col, window: F.sum(agg_col).over(_preceding_frame(window)),
        merge=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group, as a bigint."""
    return running_sum("1")


def group_size() -> WindowMeasure:
    """Return the number of rows in the group."""
    return WindowMeasure(
        over=lambda window: count("*").over(_unbounded_frame(window)),
        digest="count(*)",
        carry=lambda agg_col, window: F.sum(agg_col).over(_unbounded_frame(window)),
        merge=lambda local, carry: carry,
    )


def last_non_null(column: str) -> WindowMeasure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        over=lambda window: last(column, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        digest=f"max_by({column}, _place) FILTER (WHERE {column} IS NOT NULL)",
        carry=lambda agg_col, window: last(agg_col, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        merge=coalesce,
    )


def previous_value(column: str) -> WindowMeasure:
    """Return the value from the previous row (lag)."""
    return WindowMeasure(
        over=lambda window: lag(column).over(window),
        digest=f"max_by({column}, _place)",
        carry=lambda agg_col, window: lag(agg_col).over(window),
        merge=lambda local, carry: when(expr("_place = 1"), carry).otherwise(local),
    )


def next_value(column: str) -> WindowMeasure:
    """Return the value from the next row (lead)."""
    return WindowMeasure(
        over=lambda window: lead(column).over(window),
        digest=f"min_by({column}, _place)",
        carry=lambda agg_col, window: lead(agg_col).over(window),
        merge=lambda local, carry: when(expr("_place = _size"), carry).otherwise(local),
    )


def nth_value(column: str, n: int) -> WindowMeasure:
    """Return the value from the group's `n`th row for every row. Intended for small `n`."""

    def compute_carry(agg_col: str, window: WindowSpec) -> Column:
        heads = [
            F.nth_value(agg_col, i + 1).over(_unbounded_frame(window)) for i in range(n)
        ]
        return get(flatten(array_compact(array(*heads))), n - 1)["value"]

    head_sql = (
        f"collect_list(struct(_place, {column} AS value)) FILTER (WHERE _place <= {n})"
    )
    return WindowMeasure(
        over=lambda window: F.nth_value(column, n).over(_unbounded_frame(window)),
        digest=f"sort_array({head_sql})",
        carry=compute_carry,
        merge=lambda local, carry: carry,
    )


def last_value(column: str) -> WindowMeasure:
    """Return the value from the group's last row for every row."""
    return WindowMeasure(
        over=lambda window: last(column).over(_unbounded_frame(window)),
        digest=f"max_by({column}, _place)",
        carry=lambda agg_col, window: last(agg_col).over(_unbounded_frame(window)),
        merge=lambda local, carry: carry,
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each of `measures`, partitioned by `keys` and sorted by `order`.

    Avoid orderings with many ties, because tied rows stay in one slice. If given, `sized_by` is
    used for hot key detection: a cheaper DataFrame with the same keys and at least these rows.
    """
    is_hot = detect_hot_keys(df if sized_by is None else sized_by, keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    window_columns = {name: measure.over(window) for name, measure in measures.items()}
    if is_hot is None:
        return df.withColumns(window_columns)
    sliced = _compute_sliced_measures(df.filter(is_hot), keys, order, measures)
    return df.filter(~is_hot).withColumns(window_columns).unionByName(sliced)


def _compute_sliced_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    slice_window = Window.partitionBy("_group", "_slice").orderBy(*order)
    # Range boundaries are non-deterministic, so materialize the slices before reading them twice.
    sliced = materialize(
        df.repartitionByRange(shuffle_partitions(df.sparkSession), *keys, *order)
        .withColumns({"_group": struct(*keys), "_slice": spark_partition_id()})
        .withColumn("_place", F.row_number().over(slice_window))
        .withColumns(
            {name: measure.over(slice_window) for name, measure in measures.items()}
        )
    )

    # Adjacent ranges share at most one group, so the aggregate has up to one row per partition plus
    # one per hot key: under three times the shuffle partition count, regardless of input size.
    group_window = Window.partitionBy("_group").orderBy("_slice")
    slice_aggs = [F.max("_place").alias("_size")]
    carry_columns = {}
    merged_columns = []
    for name, measure in measures.items():
        carry_name = f"_carry_{name}"
        slice_aggs.append(expr(measure.digest).alias(carry_name))
        carry_columns[carry_name] = measure.carry(carry_name, group_window)
        merged_columns.append(measure.merge(col(name), col(carry_name)).alias(name))
    corrections = broadcast(
        sliced.groupBy("_group", "_slice").agg(*slice_aggs).withColumns(carry_columns)
    )
    return sliced.join(corrections, ["_group", "_slice"]).select(
        *df.columns, *merged_columns
    )
