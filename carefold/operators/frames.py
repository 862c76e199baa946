"""Shared helpers for combining, filtering and aggregating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    explode,
    expr,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from carefold.operators.skew import prepare_for_skew_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    # Spark analyses every intermediate union, so a balanced tree is much cheaper than a left fold.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))


def restrict(df: DataFrame, column: str, keys_df: DataFrame | None) -> DataFrame:
    """Semi-join `df` to `keys_df` on `column`, or return `df` unchanged if `keys_df` is None.

    The join key in `keys_df` is `column` if present, otherwise `id`, otherwise its only column.
    """
    if keys_df is None:
        return df
    candidates = [name for name in (column, "id") if name in keys_df.columns]
    if not candidates and len(keys_df.columns) > 1:
        raise ValueError(f"Expected a column {column} or id among {keys_df.columns}.")
    distinct_keys = (
        keys_df.select((candidates or keys_df.columns)[0]).toDF(column).distinct()
    )
    return df.join(prepare_for_skew_join(distinct_keys, column), column, "left_semi")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, with partial aggregation before the shuffle."""
    value_columns = [column for column in df.columns if column not in keys]
    first_row = min_by(struct(*value_columns), struct(*order_by)).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array naming the conditions each row satisfies. Names must not contain whitespace."""
    # Avoid `array_compact`, which would evaluate the conditions in interpreted mode, without codegen.
    names = concat_ws(
        " ", *(when(condition, name) for name, condition in conditions.items())
    )
    return regexp_extract_all(names, lit(r"\S+"), 0)


def count_rows(
    dfs_by_label: Mapping[str, Mapping[str, DataFrame]], label_column: str
) -> DataFrame:
    """Count rows in a single pass, returning one row per outer key and one column per inner key."""
    columns = list(next(iter(dfs_by_label.values())))
    tagged_df = union_all(
        df.selectExpr(f"'{name}' AS {label_column}", f"'{column}' AS counter")
        for name, dfs_by_column in dfs_by_label.items()
        for column, df in dfs_by_column.items()
    )
    # Add an uncounted placeholder row per label so labels with only empty DataFrames still appear.
    labels_df = tagged_df.sparkSession.range(1).select(
        explode(lit(list(dfs_by_label))), lit(None)
    )
    count_exprs = (
        expr(f"count_if(counter = '{column}') AS {column}") for column in columns
    )
    return tagged_df.union(labels_df).groupBy(label_column).agg(*count_exprs)
