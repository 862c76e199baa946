"""Shared helpers for idempotent batch jobs, each with a write-once output folder.

    _STARTED.json     metadata and start time of the job that owns the folder
    tables/<name>/    full snapshot of each table the job changed
    ...               job-specific quarantined rows and reports
    _COMPLETE.json    written last; records the current location of every table

Each output is published atomically, so a restart keeps completed outputs and writes the rest.
A completed folder can be used as the source of any query or job.
"""

import json
import os
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from carefold.model import TABLES
from carefold.sources.database import COMPLETION_MARKER, START_MARKER, Change, Database
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch, scratch_scope

Output = str | os.PathLike | None


class JobRejectedError(Exception):
    """Raised when a job aborts without changing any table; `rows` holds the offending rows."""

    def __init__(self, reason: str, rows: DataFrame):
        super().__init__(reason)
        self.rows = rows


def claim_output_folder(
    db: Database, output: Output, job: str, **parameters
) -> Location:
    """Claim and return the output folder, which must be new, empty, or owned by the same job.

    If `output` is None, the job is a dry run: it writes to scratch space that lasts for the
    lifetime of the application.
    """
    folder = (
        Scratch(db.spark).folder
        if output is None
        else Location(db.spark, os.fspath(output))
    )
    folder = folder.absolute().create()
    metadata = json.loads(
        json.dumps({"job": job, "source": db.describe(), **parameters}, default=str)
    )
    marker = folder / START_MARKER
    if not marker.exists() and not folder.names():
        marker.publish_note(
            {"claim": metadata, "at": datetime.now(timezone.utc).isoformat()}
        )
    elif not marker.exists() or read_job_metadata(folder) != metadata:
        raise FileExistsError(
            f"{folder.path} holds other data. Give the job a folder of its own."
        )
    return folder


def read_job_metadata(folder: Location) -> dict:
    """Read the `job` name, `source` and parameters from the folder's start marker."""
    return (folder / START_MARKER).read_note()["claim"]


def get_job_start_time(folder: Location) -> datetime:
    """Return the job's original start time, which is the same across all rows and retries."""
    return datetime.fromisoformat((folder / START_MARKER).read_note()["at"])


def run_once(
    db: Database,
    output: Output,
    job: str,
    run_job: Callable[[Location], Database],
    **parameters,
) -> Location:
    """Call `run_job` on the output folder and record the resulting state, unless already complete.

    Intermediate tables created by `run_job` are released as soon as the job completes.
    """
    folder = claim_output_folder(db, output, job, **parameters)
    marker = folder / COMPLETION_MARKER
    if not marker.exists():
        with scratch_scope(db.spark):
            marker.publish_note(run_job(folder).describe())
    return folder


def get_tables_root(folder: Location) -> Location:
    """Return the root directory of a job's output tables."""
    return folder / "tables"


def get_table_location(folder: Location, name: str) -> Location:
    """Return the output location of a model table."""
    return get_tables_root(folder) / name


def write_table(folder: Location, name: str, rows: DataFrame) -> Change:
    """Write a new snapshot of a model table."""
    location = get_table_location(folder, name)
    location.publish(rows.selectExpr(*TABLES[name].columns))
    return Change(written={name: location.path})


def fingerprint(rows: DataFrame) -> str:
    """Return a row count and checksum that identify a DataFrame passed as a job parameter."""
    row_count, checksum = rows.selectExpr(
        "count(*)", "sum(cast(xxhash64(*) AS decimal(28)))"
    ).first()
    return f"{row_count}:{checksum}"
