"""Graph queries: shared patients, contact tracing, message flow and duplicate patient records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from carefold.functions.identity import normalize_name, normalize_health_number
from carefold.operators.graph import connected_components, nearest_sources, page_rank
from carefold.operators.ordered import group_size, row_number, with_window_measures
from carefold.operators.pairs import pair_with_following_rows
from carefold.operators.skew import join_group_summary, prepare_for_skew_join
from carefold.plans.lookups import condition_cohort
from carefold.sources.database import Database, Source
from carefold.sources.scratch import materialize


def shared_patient_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return practitioner pairs that share patients, with their caseloads' Jaccard similarity.

    Pairs are generated within each care team, so every pair contributes to the result. Pair
    generation for a very large team is distributed across all tasks.
    """
    raw_memberships = Database.open(spark, source).stored("cercle_de_soin")
    raw_memberships = raw_memberships.selectExpr(
        "patient_id", "professionnel_id AS item"
    ).dropna()
    memberships = raw_memberships.distinct()
    measures = {"place": row_number(), "reach": group_size()}
    teams = with_window_measures(
        memberships, ["patient_id"], ["item"], measures, sized_by=raw_memberships
    )
    caseloads = prepare_for_skew_join(memberships.groupBy("item").count(), "item")
    return (
        pair_with_following_rows(teams, ["patient_id"])
        .groupBy("earlier", "later")
        .agg(expr("count(*) AS n_shared"))
        .join(caseloads.toDF("earlier", "n_first"), "earlier")
        .join(caseloads.toDF("later", "n_second"), "later")
        .selectExpr(
            "earlier AS first_pro_id",
            "later AS second_pro_id",
            "n_shared",
            "n_shared / (n_first + n_second - n_shared) AS overlap",
        )
    )


def _with_component(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add each row's connected `component` in `edges`. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node)
    joined = rows.join(components, node, "left")
    return joined.withColumn("component", coalesce("component", node))


def duplicate_patient_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster duplicate patient records by transitive matches on health number or identity.

    An identity is the surname, given name and birth date. Records that share either match key are
    linked to the one with the lowest ID, which gives the same components as linking every pair.
    """
    patients = (
        Database.open(spark, source)
        .stored("patient")
        .withColumnRenamed("id", "patient_id")
    )
    health_numbers = patients.select(
        "patient_id", normalize_health_number("ins").alias("number")
    )
    identities = patients.select(
        "patient_id",
        normalize_name("nom").alias("nom"),
        normalize_name("prenom").alias("prenom"),
        "date_naissance",
    )

    def build_edges(df: DataFrame) -> DataFrame:
        id_col, *key_cols = df.columns
        matches = join_group_summary(
            df, key_cols, [f"min({id_col}) AS b"], [id_col], "count(*) > 1"
        )
        return matches.selectExpr(f"{id_col} AS a", "b")

    clustered = _with_component(
        patients.select("patient_id"),
        "patient_id",
        build_edges(health_numbers).union(build_edges(identities)),
    )
    agg_exprs = ["min(patient_id) AS cluster_id", "count(*) AS cluster_size"]
    return join_group_summary(clustered, ["component"], agg_exprs, ["patient_id"]).drop(
        "component"
    )


def care_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of practitioners linked by patients they currently share.

    Each patient is represented by their lowest-ID practitioner, so the iterative algorithm runs
    on a practitioner-only graph that is far smaller than the membership table.
    """
    memberships = (
        Database.open(spark, source)
        .stored("cercle_de_soin")
        .filter("date_fin IS NULL")
        .select("patient_id", "professionnel_id")
        .dropna()
        .distinct()
    )
    min_id_exprs = ["min(professionnel_id) AS b"]
    edges = materialize(
        join_group_summary(
            memberships, ["patient_id"], min_id_exprs, ["professionnel_id"]
        )
        .groupBy(expr("professionnel_id AS a"), "b")
        .count()
    )
    practitioners = edges.groupBy(expr("a AS professionnel_id")).agg(
        expr("sum(IF(a = b, count, 0)) AS n_represented")
    )
    agg_exprs = [
        "min(professionnel_id) AS network_id",
        "count(*) AS n_practitioners",
        "sum(n_represented) AS n_patients",
    ]
    clustered = _with_component(practitioners, "professionnel_id", edges)
    networks = join_group_summary(
        clustered, ["component"], agg_exprs, ["professionnel_id"]
    )
    return networks.drop("component", "n_represented")


def contact_hops(
    spark: SparkSession, source: Source, condition: str = "AF-003"
) -> DataFrame:
    """Trace contacts: count shared-appointment hops from each patient to a condition's cohort.

    `source_id` is the nearest cohort member, with ties broken by lowest ID.
    """
    db = Database.open(spark, source)
    attendance = db.listed("rdv_patient", ["patient_id"]).toDF("group", "node")
    shared_appointments = attendance.groupBy("group").count().filter("count > 1")
    attendance = attendance.join(shared_appointments, "group", "left_semi")
    cohort = condition_cohort(db, condition).toDF("node")
    return nearest_sources(attendance, cohort).toDF("patient_id", "hops", "source_id")


def practitioner_centrality(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each practitioner's PageRank in the graph of messages between practitioners."""
    edges = (
        Database.open(spark, source)
        .listed("message_destinataire", ["pro_id"], "sender_pro_id")
        .selectExpr("sender_pro_id AS source", "pro_id AS target")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(expr("count(*) AS weight"))
    )
    return page_rank(edges, iterations, damping).toDF("professionnel_id", "score")
