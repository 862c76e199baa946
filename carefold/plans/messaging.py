"""Message and alert queries: recipients, reply times, and unread backlogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, desc_nulls_last, expr, inline

from carefold.functions.dates import SECOND, floor_div, micros_between
from carefold.functions.json_text import list_members, read_strings
from carefold.operators.frames import restrict
from carefold.operators.ordered import last_non_null, row_number, with_window_measures
from carefold.operators.skew import salted_join
from carefold.plans.lookups import lookup_by_id
from carefold.sources.database import Database, Source


def _with_surname(
    rows: DataFrame, db: Database, name: str, practitioner: str, patient: str
) -> DataFrame:
    """Add the surname as `name`, looked up by the `practitioner` key, falling back to `patient`."""
    return (
        rows.join(
            lookup_by_id(db, "professionnel", practitioner, _pro_nom="nom"),
            practitioner,
            "left",
        )
        .join(lookup_by_id(db, "patient", patient, _patient_nom="nom"), patient, "left")
        .withColumn(name, coalesce("_pro_nom", "_patient_nom"))
        .drop("_pro_nom", "_patient_nom")
    )


def message_recipients(
    spark: SparkSession, source: Source, messages: DataFrame | None = None
) -> DataFrame:
    """Return one row per recipient of each threaded message, with subject, sender and read flag."""
    db = Database.open(spark, source)
    sender_cols = ["sender_role", "sender_pro_id", "sender_patient_id"]
    df = db.with_owner("message_destinataire", "thread_id", "created_at", *sender_cols)
    df = restrict(df, "message_id", messages)
    subjects = lookup_by_id(db, "msg_thread", "thread_id", sujet="sujet")
    df = salted_join(df, subjects, ["thread_id"], spread_by=["message_id"])
    df = _with_surname(df, db, "sender_nom", "sender_pro_id", "sender_patient_id")
    return _with_surname(df, db, "recipient_nom", "pro_id", "patient_id").selectExpr(
        "message_id",
        "pos",
        "thread_id",
        "sujet",
        "created_at",
        "sender_role",
        "sender_nom",
        "role AS recipient_role",
        "recipient_nom",
        "lu",
    )


def thread_reply_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the time from each patient message to the next practitioner message in its thread."""
    is_reply = "sender_role = 'professionnel'"
    messages = (
        Database.open(spark, source)
        .stored("message")
        .filter("thread_id IS NOT NULL AND created_at IS NOT NULL")
        .filter(f"sender_role = 'patient' OR {is_reply}")
        .selectExpr(
            "id",
            "thread_id",
            "created_at",
            f"IF({is_reply}, struct(id, sender_pro_id, created_at), NULL) AS answer",
        )
    )
    newest_first = [desc("created_at"), desc("id")]
    wait_seconds = floor_div(micros_between("created_at", "reply.created_at"), SECOND)
    return (
        with_window_measures(
            messages, ["thread_id"], newest_first, {"reply": last_non_null("answer")}
        )
        .filter("answer IS NULL")
        .withColumn("wait_seconds", wait_seconds)
        .selectExpr(
            "id AS message_id",
            "thread_id",
            "reply.id AS reply_id",
            "reply.sender_pro_id AS reply_pro_id",
            "wait_seconds",
        )
    )


def practitioner_unread_alerts(
    spark: SparkSession,
    source: Source,
    practitioners: DataFrame | None = None,
    read: bool = False,
) -> DataFrame:
    """Return each practitioner's unread alerts (read alerts if `read`), numbered newest first."""
    db = Database.open(spark, source)
    base_cols = ["id", "cible_pro_id", "created_at"]
    alerts = (
        db.stored("alerte")
        .filter((col("lu") == read) & col("cible_pro_id").isNotNull())
        .select(
            *base_cols,
            read_strings("payload_json", ["patient", "analyse"]).alias("payload"),
        )
        .selectExpr(
            *base_cols,
            "payload.patient AS patient_nom",
            "payload.analyse AS analyse_code",
        )
    )
    ranked_alerts = with_window_measures(
        db.without_copies("alerte", restrict(alerts, "cible_pro_id", practitioners)),
        ["cible_pro_id"],
        [desc_nulls_last("created_at"), desc("id")],
        {"inbox_no": row_number()},
        sized_by=alerts,
    )
    return ranked_alerts.join(
        lookup_by_id(db, "professionnel", "cible_pro_id"), "cible_pro_id"
    ).selectExpr(*alerts.columns, "int(inbox_no) AS inbox_no")


def facility_alert_backlog(
    spark: SparkSession, source: Source, facilities: DataFrame | None = None
) -> DataFrame:
    """Return each facility's read and unread alert counts and its oldest unread alert."""
    db = Database.open(spark, source)
    unread_filter = "NOT lu AND created_at IS NOT NULL"
    backlog = (
        db.table("alerte", "cible_struct_id AS structure_id", "lu", "created_at")
        .groupBy("structure_id")
        .agg(
            expr("count(*) AS n_alerts"),
            expr("count_if(lu) AS n_read"),
            expr("count_if(NOT lu) AS n_unread"),
            expr(
                f"min(struct(created_at, id)) FILTER (WHERE {unread_filter}) AS oldest"
            ),
        )
    )
    facility_names = lookup_by_id(db, "structure", "structure_id", structure_nom="nom")
    return (
        restrict(facility_names, "structure_id", facilities)
        .join(backlog, "structure_id", "left")
        .fillna(0, ["n_alerts", "n_read", "n_unread"])
        .selectExpr(
            "* EXCEPT (oldest)",
            "oldest.id AS oldest_unread_id",
            "oldest.created_at AS oldest_unread_at",
        )
    )


def alert_payload_members(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each alert payload into its top-level members, with JSON type and string value."""
    alerts = Database.open(spark, source).table("alerte", "payload_json")
    return alerts.select(
        col("id").alias("alert_id"), inline(list_members("payload_json"))
    )
