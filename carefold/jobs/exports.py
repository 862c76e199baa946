"""Export tables and query results as JSON Lines."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from carefold.jobs.runner import Output
from carefold.plans.adhoc import Arguments, select
from carefold.sources.database import Database, Source
from carefold.sources.json_lines import (
    read_json_lines,
    read_numbered_lines,
    write_json_lines,
)
from carefold.sources.literals import literal_table
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch, materialize

log = logging.getLogger(__name__)

PATIENT_APPOINTMENTS = """
SELECT r.id AS rdv_id, r.date_heure_debut, r.type_rdv_libelle, r.structure_nom, p.nom, p.prenom
FROM v_rendez_vous r
JOIN rdv_patient a ON a.rdv_id = r.id
JOIN patient p ON p.id = a.patient_id
ORDER BY r.id, p.id
"""


def _write_json_lines(rows: DataFrame, output: Output) -> tuple[Location, int]:
    spark = rows.sparkSession
    folder = (
        Location(spark, os.fspath(output))
        if output
        else Scratch(spark).folder / "lines"
    )
    row_count = write_json_lines(rows, folder)
    log.info("Wrote %d rows to %s", row_count, folder.path)
    return folder, row_count


def export_json(rows: DataFrame, output: Output = None) -> DataFrame:
    """Write `rows` as JSON Lines, and return each line as `json` with the total count, `n_rows`."""
    folder, row_count = _write_json_lines(rows, output)
    return read_json_lines(folder).selectExpr("json", f"{row_count}L AS n_rows")


def export_results_json(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export deduplicated lab results, and return each JSON line with its result id."""
    db = Database.open(spark, source)
    results = db.without_copies("analyse_resultat", db.stored("analyse_resultat"))
    lines = export_json(results, output)
    return lines.selectExpr("bigint(get_json_object(json, '$.id')) AS id", "json")


def sql_select_any(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    text: str = PATIENT_APPOINTMENTS,
    args: Arguments = None,
) -> DataFrame:
    """Run an ad hoc SELECT over the tables and views, and export the result as JSON Lines.

    Returns `row_no`, `json` and `n_rows`, preserving the query's row order. An empty result is
    reported as one row with `n_rows` 0 and nulls in the other columns.
    """
    folder, row_count = _write_json_lines(select(spark, source, text, args), output)
    if not row_count:
        return literal_table(
            spark, [(None, None, 0)], "row_no bigint, json string, n_rows bigint"
        )
    numbered_lines = materialize(read_numbered_lines(folder))
    return numbered_lines.selectExpr("*", f"{row_count}L AS n_rows").orderBy("row_no")
