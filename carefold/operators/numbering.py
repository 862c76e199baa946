"""Consecutive row numbering across a table, without moving it to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from carefold.sources.scratch import Scratch

MAX_ID = 2**63 - 1

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    scratch: Scratch,
    after: int = 0,
    partition_by: str | None = None,
) -> DataFrame:
    """Add a column `name` of consecutive row numbers, sorted by `order` and starting at `after + 1`.

    Each range partition is numbered locally, then offset by the row count of preceding partitions.
    If `order` has no ties, the numbers don't depend on how the input was partitioned.

    Pass the first column of `order` as `partition_by` to enable partition pruning on that column.
    """
    indexed = scratch.keep(
        rows.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {2**_ROW_INDEX_BITS - 1} AS _place",
        ),
        partition_by,
    )
    row_counts = dict(indexed.groupBy("_range").count().collect())
    if after + sum(row_counts.values()) > MAX_ID:
        raise OverflowError(
            f"There are not enough 64-bit values of {name} left above {after}."
        )
    preceding_counts = (row_counts.get(i, 0) for i in range(max(row_counts, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_counts, initial=after + 1)
    )
    numbered = indexed.withColumn(name, expr(f"array({offsets})[_range] + _place"))
    return numbered.drop("_range", "_place")
