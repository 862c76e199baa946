"""Apply the feed's insert requests to one table or to all tables.

Each job writes the table with its existing and new rows, records the new rows with their request
under `inserted/`, and quarantines requests under `invalid/` and `unmatched/`. New ids are
consecutive and assigned in submission order, regardless of arrival order.
"""

from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from carefold.feed.intake import (
    ClassifiedRequests,
    build_list_rows,
    filter_requests_by_kind,
    classify_requests_by_table,
)
from carefold.feed.requests import INSERTS, RequestKind, build_kind_filter
from carefold.integrity.faults import skip_conflicts
from carefold.jobs.appending import append_to_table, insert_rows, get_inserted_location
from carefold.jobs.runner import Output, run_once
from carefold.model import TABLES
from carefold.operators.frames import count_rows
from carefold.operators.numbering import number_rows
from carefold.plans.lookups import lookup_by_id
from carefold.session import run_in_parallel
from carefold.sources.database import Change, Database, Source
from carefold.sources.extracts import LIST_COLUMNS, pack_list_table
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch, materialize

# Tables used to resolve the foreign keys of other requests.
PARENT_TABLES = ("structure", "professionnel", "patient")


def _apply_insert_requests(
    db: Database, folder: Location, requests: Mapping[str, DataFrame]
) -> list[Change]:
    """Apply deduplicated requests to mutually independent tables, resuming any partial run."""
    pending_requests = {
        name: rows
        for name, rows in requests.items()
        if not get_inserted_location(folder, name).exists()
    }
    with Scratch(db.spark) as scratch:
        classified_by_table = classify_requests_by_table(db, pending_requests, scratch)
        tasks = [
            partial(
                _append_request_rows,
                db,
                folder,
                INSERTS[name],
                classified_by_table.get(name),
                scratch,
            )
            for name in requests
        ]
        return list(chain.from_iterable(run_in_parallel(db.spark, tasks)))


def _append_request_rows(
    db: Database,
    folder: Location,
    kind: RequestKind,
    intake: ClassifiedRequests | None,
    scratch: Scratch,
) -> list[Change]:
    """Append the new rows from `intake` or, if it is None, those written by an earlier attempt."""
    inserted_location = get_inserted_location(folder, kind.table)
    new_rows = (
        inserted_location.read()
        if intake is None
        else _prepare_new_rows(db, folder, kind, intake, scratch)
    )
    list_rows = {
        name: get_inserted_location(folder, name).read() for name in kind.lists.values()
    }
    rows_by_table = {kind.table: new_rows, **list_rows}
    tasks = [
        partial(append_to_table, db, folder, *item) for item in rows_by_table.items()
    ]
    return list(chain.from_iterable(run_in_parallel(db.spark, tasks)))


def _prepare_new_rows(
    db: Database,
    folder: Location,
    kind: RequestKind,
    intake: ClassifiedRequests,
    scratch: Scratch,
) -> DataFrame:
    """Quarantine invalid and unmatched requests, skip conflicts, and assign ids to the new rows.

    List-table rows are written first, so a restart that finds the parent rows also finds those.
    """
    name, order_by = kind.table, kind.row_order
    deduplicated_rows = skip_conflicts(
        TABLES[name], intake.candidates, order_by, db.stored(name)
    )
    tasks = [
        partial(
            number_rows, deduplicated_rows, order_by, "id", scratch, db.last_id(name)
        ),
        partial((folder / "invalid" / name).publish, intake.invalid),
        partial((folder / "unmatched" / name).publish, intake.unmatched),
    ]
    new_rows = run_in_parallel(db.spark, tasks)[0]

    def write_list_rows(request_field: str, table: str) -> None:
        participants = scratch.keep(intake.listed[request_field])
        get_inserted_location(folder, table).publish(
            build_list_rows(participants, new_rows, table)
        )

    run_in_parallel(
        db.spark, [partial(write_list_rows, *item) for item in kind.lists.items()]
    )
    return new_rows


def _insert(
    spark: SparkSession, source: Source, output: Output, name: str
) -> DataFrame:
    """Apply one table's inserts and return the new rows with request ids, parent ids and lists."""
    db = Database.open(spark, source)
    kind = INSERTS[name]

    def execute(folder: Location) -> Database:
        return db.after(
            *_apply_insert_requests(
                db, folder, {name: filter_requests_by_kind(db.feed(), kind).distinct()}
            )
        )

    folder = run_once(db, output, "insert", execute, table=name)
    new_rows = get_inserted_location(folder, name).read()
    columns = [*kind.row_order, *TABLES[name].columns]
    for table in kind.lists.values():
        new_rows = new_rows.join(
            pack_list_table(get_inserted_location(folder, table).read(), table),
            "id",
            "left",
        )
        list_column = LIST_COLUMNS[table]
        columns.append(
            f"concat_ws(',', cast({list_column} AS array<string>)) AS {list_column}"
        )
    return new_rows.selectExpr(*dict.fromkeys(columns))


def insert_patients(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Insert patients, skipping duplicate health numbers. Null health numbers never conflict."""
    return _insert(spark, source, output, "patient")


def insert_practitioners(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Insert practitioners with known codes, skipping duplicate registration numbers."""
    return _insert(spark, source, output, "professionnel")


def insert_facilities(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Insert facilities under the oldest entity matching by name. Skip duplicate identifiers."""
    new_rows = _insert(spark, source, output, "structure")
    return new_rows.selectExpr("request_id", *TABLES["structure"].columns)


def insert_posts(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Insert posts, allowing one open and unlimited closed posts per practitioner and facility."""
    return _insert(spark, source, output, "situation_exercice")


def insert_care_team(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Insert care-team memberships, skipping duplicates. Rows with no condition never conflict."""
    new_rows = _insert(spark, source, output, "cercle_de_soin")
    return new_rows.selectExpr("* EXCEPT (id, date_fin)", "id")


def insert_appointments(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Insert a 30-minute next-day appointment and its attendees for each request.

    Unmatched attendees are omitted, but the appointment is still created. Attendee ids are
    concatenated only in the returned report; the job itself writes one row per attendee.
    """
    return _insert(spark, source, output, "rendez_vous")


def insert_attendees(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Add each attending patient's active care team to the appointment, unless already attending.

    Returns the inserted attendances, each with the number of attending patients whose care team
    includes the practitioner.
    """
    db = Database.open(spark, source)
    key_columns = ["rdv_id", "professionnel_id"]
    active_teams = (
        db.stored("cercle_de_soin")
        .filter("date_fin IS NULL")
        .select("patient_id", "professionnel_id")
        .distinct()
        .join(lookup_by_id(db, "professionnel", "professionnel_id"), "professionnel_id")
    )
    invitations = db.listed("rdv_patient", ["patient_id"]).join(
        active_teams, "patient_id"
    )
    invitees = materialize(
        invitations.groupBy(*key_columns).agg(expr("count(*) AS n_patients"))
    )
    new_rows = insert_rows(
        spark, db, "rdv_professionnel", invitees.select(*key_columns), output
    )
    return invitees.join(new_rows, key_columns, "left_semi")


def insert_documents(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Insert documents, defaulting their date to the request's submission time."""
    return _insert(spark, source, output, "document").drop("auteur_struct_id")


def insert_lab_results(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Insert lab results, resolving their patient, prescriber and laboratory foreign keys."""
    return _insert(spark, source, output, "analyse_resultat").selectExpr(
        "id", "* EXCEPT (id)"
    )


def insert_alerts(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Insert alerts with a JSON payload, marked unread by default."""
    return _insert(spark, source, output, "alerte").drop("cible_struct_id")


def apply_insert_feed(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Apply all insert requests in one run, and count the request outcomes per table.

    Facilities, practitioners and patients are inserted first, so other requests can reference them.
    """
    initial_db = Database.open(spark, source)

    def execute(folder: Location) -> Database:
        db = initial_db
        with Scratch(spark) as scratch:
            # Read the feed once and partition by target, so each table scans only its partition.
            requests = (
                db.feed()
                .filter(build_kind_filter(INSERTS.values()))
                .drop("lot_id", "recu_le")
            )
            feed = scratch.keep(requests.distinct(), partition_by="cible")
            for is_parent in (True, False):
                kinds = [
                    k
                    for k in INSERTS.values()
                    if (k.table in PARENT_TABLES) == is_parent
                ]
                db = db.after(
                    *_apply_insert_requests(
                        db,
                        folder,
                        {k.table: filter_requests_by_kind(feed, k) for k in kinds},
                    )
                )
            (folder / "report").publish(_count_request_outcomes(feed, folder))
        return db

    return (
        run_once(initial_db, output, "apply_insert_feed", execute) / "report"
    ).read()


def _count_request_outcomes(feed: DataFrame, folder: Location) -> DataFrame:
    def read_outcome(outcome: str, name: str) -> DataFrame:
        return (folder / outcome / name).read("request_id bigint, in_list boolean")

    frames_by_table = {
        name: {
            "n_requests": feed.filter(f"cible = '{name}'"),
            "n_invalid": read_outcome("invalid", name),
            "n_unmatched": read_outcome("unmatched", name)
            .filter("NOT in_list")
            .distinct(),
            "n_inserted": read_outcome("inserted", name),
        }
        for name in INSERTS
    }
    return count_rows(frames_by_table, "cible")
