"""Data skew handling, to keep a hot key from overloading a single task.

Aggregations are already covered by partial aggregation, and joins of two shuffled inputs by
adaptive query execution, which splits oversized partitions. Spark has no equivalent for a join with
a per-key aggregate, which is handled here, or for a window, which `ordered` splits into slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, xxhash64

from carefold.session import shuffle_partitions

# Session config for the minimum row count at which a group is worth splitting.
HOT_GROUP_ROWS = "spark.carefold.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000

_SAMPLES_PER_HOT_GROUP = 200

# Limited by the 64-bit mask. Salted inputs are plain shuffles, which Spark can split further.
SALT_BUCKETS = 64


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the keys that would overload a task, or None if there are none.

    A key is hot when it has more than half the average rows per task, so there are fewer hot keys
    than twice the shuffle partition count. Sizes are estimated from a small sample of the keys.
    The estimate only selects a group's execution path: every row is processed either way.
    """
    spark = rows.sparkSession
    min_hot_rows = int(spark.conf.get(HOT_GROUP_ROWS, str(DEFAULT_HOT_GROUP_ROWS)))
    max_hot_keys = 2 * shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / min_hot_rows)
    key_hash = xxhash64(*keys)
    top_counts = dict(
        rows.select(key_hash.alias("digest"))
        .sample(fraction, seed=0)
        .rollup("digest")
        .count()
        .filter(f"count >= {min_hot_rows * fraction}")
        .orderBy(desc("count"))
        .take(max_hot_keys + 1)
    )
    sample_size = top_counts.pop(None, 0)
    hot_hashes = [
        key for key, count in top_counts.items() if count * max_hot_keys > sample_size
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def prepare_for_skew_join(agg_df: DataFrame, key: str) -> DataFrame:
    """Prepare a per-key aggregate so Spark can split hot keys on the other side of the join.

    Spark would otherwise reuse the aggregate's partitioning, keeping each key in a single task.
    Passing the key through a generator hides that partitioning, at the cost of one small shuffle.
    """
    return agg_df.withColumn(key, expr(f"stack(1, {key})"))


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return rows.selectExpr(
        "*", f"pmod(hash({', '.join(spread_by)}), {SALT_BUCKETS}) AS _salt"
    )


def join_group_summary(
    rows: DataFrame,
    keys: Sequence[str],
    summary: Sequence[str],
    spread_by: Sequence[str],
    having: str = "true",
) -> DataFrame:
    """Join each group's `summary` SQL aggregates to its rows, keeping groups that satisfy `having`.

    Rows are salted by `spread_by`, and a summary is replicated only for the salts that its group
    uses, so small groups add no overhead. Rows with a null key are dropped.
    """
    salted = _with_salt(rows, spread_by)
    summaries = (
        salted.groupBy(*keys)
        .agg(*map(expr, summary), expr("bit_or(shiftleft(1L, _salt)) AS _in_use"))
        .filter(having)
        .selectExpr("*", f"explode(sequence(0, {SALT_BUCKETS - 1})) AS _salt")
        .filter("bit_get(_in_use, _salt) = 1")
        .drop("_in_use")
    )
    return salted.join(summaries, [*keys, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner join to a lookup table with one row per key, salted as in `join_group_summary`."""
    salted = _with_salt(rows, spread_by)
    salted_keys = salted.select(*keys, "_salt").distinct()
    return salted.join(lookup_df.join(salted_keys, list(keys)), [*keys, "_salt"]).drop(
        "_salt"
    )
