"""Queries that run each operator on a full table in a source directory, with production settings.

Each query returns a report with one row per document, with long texts replaced by digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from carefold.llm import (
    bpe,
    embedding_dedup,
    language_id,
    licenses,
    mixing,
    pii,
    quality,
    simhash,
    substring_dedup,
)
from carefold.llm.expressions import text_or_empty, words
from carefold.llm.vocabulary import Vocabulary
from carefold.session import JOIN_SETTINGS, set_defaults
from carefold.sources.locations import Location
from carefold.sources.scratch import materialize

# Sources that aren't listed are general web text.
TRAINING_RECIPE = mixing.MixtureConfig(
    domains={
        **{f"src{number}": "books" for number in range(10, 16)},
        **{f"src{number}": "science" for number in range(16, 20)},
    },
    default_domain="web",
    weights={
        **{("web",): 50, ("books",): 30, ("science",): 20},
        **{("*", "en"): 45, ("*", "fr"): 25, ("*", "de"): 15, ("*", "es"): 15},
        ("*", "*", "src0"): 3,
    },
    max_epochs=2,
    seed=1,
)


def read_table(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read `<name>.parquet` from `source`. Also sets session defaults for handling skewed joins."""
    set_defaults(spark, JOIN_SETTINGS)
    return (Location(spark, str(source)) / f"{name}.parquet").read()


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster. The first per cluster is `kept`."""
    return embedding_dedup.cluster_embeddings(read_table(spark, source, "embeddings"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's count of words removed as duplicates, and a digest of the rest."""
    deduplicated_text = concat_ws(" ", words(text_or_empty()))
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, source)
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(deduplicated_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the mandatory PII types."""
    mandatory_kinds = [
        recogniser.kind for recogniser in pii.RECOGNISERS if recogniser.mandatory
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return pii.find_pii(read_table(spark, source)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in mandatory_kinds
        ),
        sha2(format_spans(filter_spans(*mandatory_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_max("spans.score").alias("top_score"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and its minimal and standard policy results."""
    metrics_df = materialize(quality.compute_quality_metrics(read_table(spark, source)))
    results_df = quality.apply_policy(metrics_df).withColumn(
        "base_failed", ~quality.MINIMAL.keeps()
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return results_df.select(*leading_cols, *results_df.drop(*leading_cols).columns)


def training_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Sample a corpus-sized mixture using `TRAINING_RECIPE`, with a row per sampled occurrence."""
    sampled_df = mixing.sample_mixture(read_table(spark, source), TRAINING_RECIPE)
    return sampled_df.select(
        "document.doc_id",
        "domain",
        "document.lang",
        "document.source",
        "epoch",
        "draw",
        "n_tokens",
    )


def token_round_trip(
    spark: SparkSession, source: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(rank_file)
    return bpe.encode(read_table(spark, source), vocabulary, and_decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.cluster_by_simhash(read_table(spark, source))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    docs = read_table(spark, source)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language_id.identify(docs, language_id.train(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def license_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license family mentions and all of its license labels.

    `score` is the highest confidence among accepted signature matches. A mention alone scores lower.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    mention_score = when(size("mentions") > 0, licenses.MENTION_SCORE).otherwise(0.0)
    return licenses.scan_licenses(read_table(spark, source)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.start").cast("bigint").alias("first_word"),
        array_max("mentions.start").cast("bigint").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "detections.label")).alias("labels"),
        coalesce(array_max("detections.score"), mention_score).alias("score"),
    )
