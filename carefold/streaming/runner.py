"""Shared helpers for reading tables as streams and processing each micro-batch once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr

from carefold.model import TABLES
from carefold.session import set_defaults, shuffle_partitions
from carefold.sources import extracts
from carefold.sources.database import Database
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch

BYTES_PER_TASK = 128 * 2**20

# Duplicates can arrive arbitrarily late, so deduplication state never expires and is kept on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int, Scratch], None]


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    By default, a job processes the available data and returns. If `every` is set, e.g. "1 minute",
    it runs until stopped. Each batch reads about `batch_bytes` of files, which defaults to
    `BYTES_PER_TASK` per shuffle partition.
    """

    every: str | None = None
    batch_bytes: int | None = None


def read_stream(db: Database, name: str, pace: Pace) -> DataFrame:
    """Read the feed, or a model table that has its own extract, as a file stream.

    If an upstream job or stream has written the table, its files are read instead of the extract.
    """
    batch_bytes = pace.batch_bytes or BYTES_PER_TASK * shuffle_partitions(db.spark)
    schema = extracts.SCHEMAS[name] if name == extracts.FEED else TABLES[name].schema

    def read_parquet_stream(path: str, read_schema: str) -> DataFrame:
        # Override maxFileAge, since by default Spark ignores late files that are over a week old.
        reader = db.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        )
        return reader.schema(read_schema).parquet(path)

    # A literal streaming path must be a directory. Use a glob so a single file can also match.
    extract = extracts.get_extract_location(
        db.folder, "{" + extracts.get_extract_name(name) + "}"
    )
    df = read_parquet_stream(db.written.get(name, extract.path), schema)
    for path, last_batch in db.streamed.get(name, ()):
        appended_df = read_parquet_stream(path, f"{schema}, batch bigint").filter(
            f"batch BETWEEN 0 AND {last_batch}"
        )
        df = df.union(appended_df.drop("batch"))
    return db.unhandled(df) if name == extracts.FEED else df


def consume(
    stream: DataFrame, folder: Location, pace: Pace, handle: BatchHandler
) -> None:
    """Call `handle` with each micro-batch and its id, resuming from the checkpoint in `folder`.

    A restart may replay the last batch with the same id, which this package's tables ignore. Each
    batch is first materialized to scratch space. This updates the streaming state exactly once and
    lets `handle` use adaptive query execution, which streaming plans do not support.
    """
    spark = folder.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            handle(scratch.keep(batch_df), batch_id, scratch)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    set_defaults(spark, STATE_SETTINGS)
    query = writer.start(checkpointLocation=(folder / "_checkpoint").path)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def consume_first_arrivals(
    stream: DataFrame,
    folder: Location,
    pace: Pace,
    handle: BatchHandler,
    key: str = "id",
) -> None:
    """Run `consume` with deduplication across all batches, adding an `arrived_at` timestamp.

    Rows with the same `key` are duplicates, so only keys are kept in state and full rows bypass it.
    `dropDuplicates` would send all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. A key is new if it has been seen at only one batch timestamp. That
    timestamp is checkpointed, so a replayed batch gets the same `arrived_at` values.
    """
    new_keys = (
        stream.select(key, current_timestamp().alias("batch_time"))
        .groupBy(key)
        .agg(
            expr("min(batch_time) AS arrived_at"), expr("max(batch_time) AS last_seen")
        )
        .filter("arrived_at = last_seen")
        .drop("last_seen")
    )

    def process_new_rows(batch_df: DataFrame, batch_id: int, scratch: Scratch) -> None:
        keys_df = batch_df.filter("arrived_at IS NOT NULL").select(key, "arrived_at")
        records_df = batch_df.filter("arrived_at IS NULL").drop("arrived_at")
        handle(records_df.join(keys_df, key).distinct(), batch_id, scratch)

    consume(
        stream.unionByName(new_keys, allowMissingColumns=True),
        folder,
        pace,
        process_new_rows,
    )
