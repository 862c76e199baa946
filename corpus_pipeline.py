"""From raw documents to training tokens: filter, deduplicate, mask, mix and tokenise.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
All but the last preserve their input columns. Every stage processes long texts without truncation,
accepts nulls in any column, and returns an empty table for empty input.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py SOURCE OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from carefold import create_session
from carefold.llm import bpe, mixing, pii, quality, simhash
from carefold.llm.queries import TRAINING_RECIPE, read_table
from carefold.llm.vocabulary import Vocabulary
from carefold.sources.locations import Location
from carefold.sources.scratch import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts.

    Rows are evaluated independently, so duplicates are either all kept or all dropped.
    """
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact or near duplicates.

    Identical rows form one cluster, as do all null and empty texts. Null ids sort last.
    """
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`, preserving all rows and nulls."""
    redacted_df = pii.redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to the recipe's weights, using the input word count as the budget.

    A document appears once per epoch that samples it. Documents with no words are dropped.
    """
    return mixing.mix_documents(docs, TRAINING_RECIPE)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each text (null as empty) and add a SHA-256 of the decoded text for auditing."""
    encoded_df = bpe.encode(docs, Vocabulary.load(), and_decode=True)
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage writes to `<output>/<name>` for the next to read, so an interrupted run resumes when
    given the same `output`. Without one, the tables are deleted when the application ends. Empty
    input produces empty output, and extra columns are passed through up to the last stage.
    """
    output_dir = (
        Location(spark, str(output)).create() if output else Scratch(spark).folder
    )
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = output_dir / name
        if not stage_dir.exists():
            stage_dir.publish(stage(spark, docs, sf_dir))
        docs = stage_dir.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder that gets a table for each stage")
    arguments = parser.parse_args()
    run(create_session(), arguments.source, arguments.output)
