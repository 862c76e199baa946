"""Helpers for building small test extracts and DataFrames."""

import json
from collections.abc import Mapping, Sequence
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carefold.functions.dates import utc
from carefold.sources.extracts import SCHEMAS

Row = Mapping[str, object] | Sequence[object]


def _to_arrow_table(rows: Sequence[Row], schema: str) -> pa.Table:
    """Build an Arrow table from mappings or positional rows. Omitted columns are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_dataframe(spark: SparkSession, rows: Sequence[Row], schema: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def append_extract_file(data_dir: Path, name: str, rows: Sequence[Row]) -> None:
    """Atomically add a file to an extract, so a running stream never reads a partial file."""
    extract_dir = data_dir / f"{name}.parquet"
    extract_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[name]), extract_dir / "_arriving")
    (extract_dir / "_arriving").rename(extract_dir / f"{uuid4().hex}.parquet")


def write_extracts(
    data_dir: Path, extracts: Mapping[str, Sequence[Row]], parts: int = 1
) -> Path:
    """Write every extract as `parts` Parquet files. Omitted extracts are written empty."""
    for name in SCHEMAS:
        for part in range(parts):
            append_extract_file(data_dir, name, extracts.get(name, [])[part::parts])
    return data_dir


def request(
    request_id: int, operation: str, table: str, lot: int = 1, **fields
) -> tuple:
    """Build a change feed row with `fields` as its JSON payload."""
    return (
        request_id,
        lot,
        utc(2025, 3, 1),
        utc(2025, 3, 1),
        operation,
        table,
        json.dumps(fields),
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `directory`."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
