"""Read and write JSON Lines exports for consumers outside Spark."""

from collections.abc import Sequence
from itertools import accumulate, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from carefold.functions.json_text import to_json_object
from carefold.sources.literals import literal_table
from carefold.sources.locations import Location

ROW_COUNT_FILE = "_ROW_COUNT.json"


def write_json_lines(df: DataFrame, folder: Location) -> int:
    """Write a DataFrame to a new folder as UTF-8 JSON Lines and return the row count.

    Null fields are kept, and duplicate column names get a suffix, as in `nom_2`. Sort order is
    preserved across files. The row count is also saved to `ROW_COUNT_FILE` in the folder.
    """
    if folder.exists():
        raise FileExistsError(
            f"{folder.path} exists already, and an export never overwrites."
        )
    lines = df.toDF(*_deduplicate_column_names(df.columns)).select(
        to_json_object("*").alias("json")
    )
    n_rows = folder.publish_and_count(lines, "text")
    (folder / ROW_COUNT_FILE).publish_note({"n_rows": n_rows})
    return n_rows


def read_json_lines(folder: Location) -> DataFrame:
    """Read the lines of an export into a single `json` column."""
    return folder.spark.read.text(folder.path).toDF("json")


def read_numbered_lines(folder: Location) -> DataFrame:
    """Read the lines of an export with a 1-based `row_no` that follows write order.

    Lines are numbered within each file split, then offset by the row counts of preceding splits.
    """
    lines = folder.spark.read.text(folder.path).selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS tick",
        "value AS json",
    )
    splits = lines.groupBy("file", "split").agg(
        expr("min(tick) AS tick"), expr("count(*) AS n")
    )
    splits = sorted(
        splits.collect(), key=lambda row: (len(row.file), row.file, row.split)
    )
    start_rows = accumulate((row.n for row in splits), initial=1)
    offsets = [
        (row.file, row.split, start - row.tick)
        for row, start in zip(splits, start_rows)
    ]
    offsets = literal_table(
        folder.spark, offsets, "file string, split bigint, shift bigint"
    )
    with_offsets = lines.join(broadcast(offsets), ["file", "split"])
    return with_offsets.selectExpr("tick + shift AS row_no", "json")


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    unique_names = []
    for name in names:
        candidates = (
            f"{name}_{n}"
            for n in count(2)
            if f"{name}_{n}" not in (*names, *unique_names)
        )
        unique_names.append(next(candidates) if name in unique_names else name)
    return unique_names
