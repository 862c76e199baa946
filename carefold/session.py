"""Helpers to create and configure a Spark session and run independent job steps concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

CONCURRENT_STEPS = 10

# This library relies on adaptive query execution (AQE) to handle join skew. These settings let AQE
# split skewed partitions anywhere in a plan and at a lower size threshold. They also let it use a
# shuffled hash join instead of sorting the wide side when runtime statistics show a small side.
JOIN_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
}

# These do not affect the results of built-in queries. They set the time zone for ad-hoc SQL, allow
# predicate pushdown on Parquet timestamps, and disable call site capture for column expressions.
# The codegen cache is enlarged because two jobs exceed its default of 100 classes, so chained jobs
# would repeatedly compile the same code.
SETTINGS = {
    **JOIN_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` with `spark-submit`."""
    builder = SparkSession.builder.appName("carefold").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply `settings` without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `set_defaults` for the duration of a `with` block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
