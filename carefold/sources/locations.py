"""Path utilities and atomic writes for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


def observe_total(
    rows: DataFrame, sum_expr: str
) -> tuple[DataFrame, Callable[[], float]]:
    """Return the observed DataFrame and a callable that gets the sum of `sum_expr` after a write.

    The metric is collected in the write stage, where Spark counts each task once even on retry.
    """
    metrics = Observation()
    return (
        rows.observe(metrics, expr(f"sum({sum_expr}) AS total")),
        lambda: metrics.get["total"] or 0,
    )


@dataclass(frozen=True)
class Location:
    """A file or directory path.

    Writes never overwrite existing data. They go to a hidden staging path that is then renamed, so
    anything at the final path is complete and can be reused by a restarted job. As with streaming
    checkpoints, the file system must support atomic renames.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self):
        """Return the Hadoop `FileSystem` and `Path` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> Location:
        """Return this location with a fully qualified path."""
        fs, path = self.hadoop()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size in bytes."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def create(self) -> Location:
        """Create this directory if it does not exist."""
        fs, path = self.hadoop()
        fs.mkdirs(path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of this directory's non-hidden entries."""
        fs, path = self.hadoop()
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the Parquet table at this path."""
        reader = self.spark.read
        return (reader.schema(schema) if schema else reader).parquet(self.path)

    def publish(self, rows: DataFrame, format: str = "parquet", **options) -> None:
        """Write `rows` atomically, skipping the write if the path already exists."""
        if not self.exists():
            with self.draft() as staging:
                rows.write.save(staging.path, format, **options)

    def publish_and_count(
        self, rows: DataFrame, format: str = "parquet", weight: str = "1"
    ) -> int:
        """Write `rows` with `publish` and return the row count, weighted by `weight`."""
        if self.exists():
            existing_df = self.spark.read.load(self.path, format, rows.schema)
            return existing_df.selectExpr(f"sum({weight})").first()[0] or 0
        observed_df, get_total = observe_total(rows, weight)
        self.publish(observed_df, format)
        return get_total()

    def read_note(self) -> dict:
        """Read the small JSON metadata file at this path."""
        fs, path = self.hadoop()
        with closing(fs.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def publish_note(self, metadata: dict) -> None:
        """Atomically write a small JSON metadata file to this path."""
        with self.draft() as staging:
            fs, path = staging.hadoop()
            with closing(fs.create(path, False)) as stream:
                stream.write(json.dumps(metadata, indent=2, sort_keys=True).encode())

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a hidden sibling path for staging, and rename it to this path on success."""
        parent, separator, _ = self.path.rstrip("/").rpartition("/")
        staging = Location(self.spark, f"{parent}{separator}_draft-{uuid4().hex}")
        (fs, target_path), (_, staging_path) = self.hadoop(), staging.hadoop()
        try:
            yield staging
            if fs.exists(target_path) or not fs.rename(staging_path, target_path):
                raise OSError(
                    f"Could not publish {self.path}. Is another job writing there?"
                )
        except Exception:
            fs.delete(staging_path, True)
            raise
