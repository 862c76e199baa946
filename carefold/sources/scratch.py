"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from carefold.session import shuffle_partitions
from carefold.sources.locations import Location, observe_total

# Local property with the innermost `scratch_scope` directory, inherited by `run_in_parallel` steps.
_SCOPE_KEY = "carefold.scratchScope"


def _checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to its warehouse directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return warehouse_dir


class Scratch:
    """A temporary directory, deleted when its `with` block, `scratch_scope` or application ends."""

    def __init__(self, spark: SparkSession):
        scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_KEY)
        self.folder = (
            Location(spark, scope_dir or _checkpoint_root(spark))
            / f"carefold-{uuid4().hex}"
        )
        self._files, self._path = self.folder.hadoop()
        self._files.mkdirs(self._path)
        if not scope_dir:
            self._files.deleteOnExit(self._path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()

    def release(self) -> None:
        """Delete the directory and all its tables."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize `df` as Parquet and read it back to truncate its lineage.

        Unlike a checkpoint, a written table gives Spark accurate size statistics, so it is only
        broadcast when it is actually small.
        """
        table_dir = self.folder / uuid4().hex
        df.write.parquet(table_dir.path, partitionBy=partition_by)
        return table_dir.read(df.schema)

    def keep_and_total(
        self, df: DataFrame, sum_expr: str = "1"
    ) -> tuple[DataFrame, float]:
        """Materialize `df` and sum `sum_expr` in the same pass. The default gives the row count."""
        observed_df, get_total = observe_total(df, sum_expr)
        return self.keep(observed_df), get_total()

    def keep_bucketed(self, df: DataFrame, key: str) -> DataFrame:
        """Materialize a large table bucketed by `key`, so joins and grouping on it avoid a shuffle.

        Each task writes one file per bucket it has rows for, so partitions should hold few keys.
        """
        spark = df.sparkSession
        table_name = f"carefold_{uuid4().hex}"
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        writer = df.write.bucketBy(min(shuffle_partitions(spark), max_buckets), key)
        path = (self.folder / table_name).absolute().path
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
        # Bucket metadata only comes from the catalog. Once the plan is resolved, drop the entry.
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table that stays readable after the calling function returns."""
    return Scratch(df.sparkSession).keep(df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the intermediate tables and temporary outputs this thread creates in the block.

    Results must be written or collected inside the block. On error, the tables are retained until
    the outer scope or application ends, because the exception may hold DataFrames that read them.
    """
    sc, scratch = spark.sparkContext, Scratch(spark)
    outer_scope_dir = sc.getLocalProperty(_SCOPE_KEY)
    sc.setLocalProperty(_SCOPE_KEY, scratch.folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_KEY, outer_scope_dir)
    scratch.release()
