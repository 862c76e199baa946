"""Models that train on rows before a cutoff and predict on more recent rows."""

from datetime import date, datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    isnotnull,
    lit,
    pmod,
    unix_micros,
    weekday,
)

from carefold.functions.dates import HOUR, floor_div, utc
from carefold.learning.additive import fit_and_score
from carefold.plans.lookups import labels
from carefold.sources.database import Database, Source
from carefold.sources.scratch import materialize

# Number of hashed word features. Bounds the model size regardless of vocabulary size.
TITLE_FEATURES = 2**16

# A factor level with this many results has its estimated effect shrunk by half.
TURNAROUND_SHRINKAGE = 5

# The precision of the normal prior on each effect, in log-odds.
RISK_SHRINKAGE = 1


def learn_document_type(
    spark: SparkSession, source: Source, cutoff: datetime = utc(2025, 7, 1)
) -> DataFrame:
    """Predict a type for each titled document that is recent, undated or without a known code.

    Trains Naive Bayes on the title words of documents created before `cutoff` with a known code.
    """
    db = Database.open(spark, source)
    # Upper-case first so that spellings such as "ß" and "SS" normalise to the same token.
    words_sql = (
        r"regexp_extract_all(lower(upper(titre)), r'[\p{L}\p{M}\p{N}]+', 0) AS words"
    )
    documents = (
        db.stored("document")
        .filter("titre IS NOT NULL")
        .selectExpr("id", "type_document_code AS code", "created_at", words_sql)
        .join(labels(db, "tre_type_doc", "code", "libelle"), "code", "left")
        .withColumn("teaches", isnotnull("libelle") & (col("created_at") < cutoff))
    )
    training = materialize(documents.filter("teaches").groupBy("code", "words").count())
    to_predict = documents.filter("teaches IS NOT TRUE").select("id", "words")
    if training.isEmpty():
        return to_predict.selectExpr("id", "string(NULL) AS predicted_code")

    indexer = StringIndexer(inputCol="code", outputCol="label").fit(training)
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=TITLE_FEATURES,
            binary=True,
        ),
        # Scale smoothing down because it applies to every hash bucket, and most are empty.
        NaiveBayes(weightCol="count", smoothing=64 / TITLE_FEATURES, probabilityCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted_code", labels=indexer.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(training))
    return model.transform(to_predict).select("id", "predicted_code")


def learn_lab_turnaround(
    spark: SparkSession, source: Source, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict the turnaround time in days for each sample taken on or after `cutoff`.

    The prediction sums the median effects of the analysis type, weekday and laboratory. Medians
    minimise absolute error and are robust to the rare result that takes months. Effects are whole
    days, so each median is computed over a small histogram.
    """
    factors = ["type_analyse_code", "weekday", "laboratoire_id"]
    date_columns = ["date_prelevement", "date_resultat"]
    results = (
        Database.open(spark, source)
        .table("analyse_resultat", "type_analyse_code", "laboratoire_id", *date_columns)
        .withColumn("weekday", weekday("date_prelevement"))
    )
    training = (
        results.withColumn("days", datediff("date_resultat", "date_prelevement"))
        .filter((col("date_resultat") < cutoff) & expr("days >= 0"))
        .groupBy(*factors, "days")
        .agg(expr("count(*) AS n"))
    )
    shrinkage_weight = f"sum(n) / (sum(n) + {TURNAROUND_SHRINKAGE})"
    scored = fit_and_score(
        materialize(training),
        results.filter(col("date_prelevement") >= cutoff).select("id", *factors),
        factors,
        intercept="round(percentile(days, 0.5, n))",
        effect=f"round({shrinkage_weight} * percentile(days - score, 0.5, n))",
    )
    return scored.selectExpr("id", "greatest(score, 0D) AS predicted_days")


def learn_unread_alerts(
    spark: SparkSession, source: Source, cutoff: datetime = utc(2025, 7, 1)
) -> DataFrame:
    """Score the risk that each alert created at or after `cutoff` stays unread.

    Fits a logistic model with effects for the recipient type, hour of day, practitioner and
    facility. Each effect is estimated with one penalised Newton step.
    """
    factors = ["kind_of_target", "hour", "cible_pro_id", "cible_struct_id"]
    recipient_type = expr(
        "2 * int(cible_pro_id IS NULL) + int(cible_struct_id IS NULL)"
    )
    hour = pmod(floor_div(unix_micros("created_at"), HOUR), lit(24))
    alerts = (
        Database.open(spark, source)
        .table("alerte", "cible_pro_id", "cible_struct_id", "created_at", "lu")
        .withColumns({"kind_of_target": recipient_type, "hour": hour})
    )
    training = (
        alerts.filter((col("created_at") < cutoff) & isnotnull("lu"))
        .groupBy(*factors)
        .agg(expr("count(*) AS n"), expr("count_if(NOT lu) AS unread"))
    )
    risk = "(1 / (1 + exp(-score)))"
    scored = fit_and_score(
        materialize(training),
        alerts.filter(col("created_at") >= cutoff).select("id", *factors),
        factors,
        intercept="ln((sum(unread) + 1) / (sum(n - unread) + 1))",
        effect=f"sum(unread - n * {risk}) / (sum(n * {risk} * (1 - {risk})) + {RISK_SHRINKAGE})",
    )
    return scored.selectExpr("id", f"{risk} AS unread_risk")
