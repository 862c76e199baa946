"""Column expressions that process whole documents in near-linear time in the text length."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sentinel that makes documents with a null id sort last.
MAX_ID = 2**63 - 1


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit("")).alias("text")


def document_key() -> tuple[Column, Column]:
    """Return a non-null (`ordinal`, `digest`) key, ordered by id and shared only by duplicates."""
    ordinal = coalesce(doc_id(), lit(MAX_ID))
    return ordinal.alias("ordinal"), xxhash64(ordinal, "text").alias("digest")


def deduplicate_documents(keyed_docs: DataFrame) -> DataFrame:
    """Keep one row per `document_key`, partitioned so a join on the key needs no second shuffle.

    Spark also applies the window group limit before the shuffle, so duplicates do not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy("ordinal", "digest").orderBy("digest")
    )
    return keyed_docs.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def with_computed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Spark inlines a projection into filters and lambdas, but never the output of a generator.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", inline(array(struct(*fields))))


def alias_passthrough_columns(docs: DataFrame) -> list[Column]:
    """Alias all columns by position to avoid name collisions with an operator's own columns.

    A single struct would also work, but Spark 4.1 may lose its fields when pruning under a generator.
    """
    escaped_names = (name.replace("`", "``") for name in docs.columns)
    return [
        col(f"`{name}`").alias(f"carried_{i}") for i, name in enumerate(escaped_names)
    ]


def restore_passthrough_columns(docs: DataFrame) -> list[Column]:
    """Restore the original column names of `docs` after `alias_passthrough_columns`."""
    return [col(f"carried_{i}").alias(name) for i, name in enumerate(docs.columns)]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once."""
    return transform(array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan with an associative `combine`, in log2(n) passes."""

    def scan_step(totals: Column, stride: Column) -> Column:
        def accumulate(total: Column, i: Column) -> Column:
            return when(i < stride, total).otherwise(combine(totals[i - stride], total))

        return when(stride < size(totals), transform(totals, accumulate)).otherwise(
            totals
        )

    strides = expr(f"array({', '.join(str(2**power) for power in range(31))})")
    return aggregate(strides, values, scan_step)


def find_matches(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match empty text.

    Each match has its `value`, the text `before` and `after` it up to the adjacent matches, and
    zero-based `start` and exclusive `end` offsets in units of `length_fn`, which must be additive.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(
            values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
        )
        return transform(
            running(lengths, add),
            lambda end, i: struct(
                (end - length_fn(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        matches = bind(split(text, pattern), lambda gaps: build_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return bind(regexp_extract_all(text, pattern, 0), locate_matches)
