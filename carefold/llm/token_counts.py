"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Only changed documents are tokenized. Each batch of changes is aggregated into a small delta, added
to the previous totals and published under the batch name with a single rename. This makes commits
atomic and idempotent.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from carefold.llm.batches import slice_batches
from carefold.llm.expressions import doc_id, text_or_empty
from carefold.llm.vocabulary import Vocabulary
from carefold.operators.frames import union_all
from carefold.sources.literals import literal_table
from carefold.sources.locations import Location

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")

_TOTALS_SCHEMA = ", ".join(
    [*(f"{key} string" for key in KEYS), *(f"{name} bigint" for name in MEASURES)]
)

# The `tiktoken` pre-tokenizer overflows its stack on a run of about a million characters.
_SAFE_CHARS = 500_000


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer`, `n_bytes` and `n_tokens` for each input row.

    Null and empty texts count as 0, and long texts are not truncated. Other nulls and duplicate
    rows pass through. Store the result to process later deletes and updates without the original
    text. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(
        doc_id(),
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(vocabulary.version).alias("tokenizer"),
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        text_or_empty(),
    )
    count_fn = partial(
        _count_batch_tokens, shared=docs.sparkSession.sparkContext.broadcast(vocabulary)
    )
    return texts.mapInArrow(
        count_fn, f"{texts.drop('text').schema.toDDL()}, n_tokens bigint"
    )


def inserted(counts: DataFrame) -> DataFrame:
    """Return the positive delta for inserted documents, given their `count_tokens` rows."""
    return _to_signed_counts(counts, 1)


def deleted(counts: DataFrame) -> DataFrame:
    """Return the negative delta for deleted documents, given their `count_tokens` rows."""
    return _to_signed_counts(counts, -1)


def compute_revision_delta(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the delta for updated documents, whose source or language may also have changed."""
    return deleted(old_counts).unionByName(inserted(new_counts))


class TokenRollup:
    """Token totals stored in a directory. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, str(folder))

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [unquote(name.partition("-")[2]) for name in self._commits()]

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return `KEYS` and `MEASURES` as of the given batch, defaulting to the latest.

        The result is empty before the first commit. A null source or language is a valid grouping
        key. Groups whose totals are all 0 are omitted.
        """
        commits = self._commits()
        if as_of is not None:
            commits = commits[: self.batches().index(as_of) + 1]
        if not commits:
            return literal_table(self._folder.spark, [], _TOTALS_SCHEMA)
        return (self._folder / commits[-1]).read(_TOTALS_SCHEMA)

    def commit(self, batch_name: str, *deltas: DataFrame) -> bool:
        """Apply signed `deltas` and return True, or return False if the batch is already committed.

        Deltas are additive, so batches may arrive out of order, though a delete that arrives before
        its insert shows as a temporary negative total. Rows are not deduplicated.
        """
        committed = self.batches()
        if batch_name in committed:
            return False
        totals = (
            union_all([self.totals(), *deltas])
            .groupBy(*KEYS)
            .agg(*(F.sum(name).alias(name) for name in MEASURES))
            .filter(" OR ".join(f"{name} != 0" for name in MEASURES))
        )
        (
            self._folder.create() / f"{len(committed):010}-{quote(batch_name, safe='')}"
        ).publish(totals)
        return True

    def _commits(self) -> list[str]:
        return self._folder.names() if self._folder.exists() else []


def _to_signed_counts(counts: DataFrame, sign: int) -> DataFrame:
    signed_measures = (
        f"{sign} * coalesce({name}, 0L) AS {name}" for name in ("n_tokens", "n_bytes")
    )
    return counts.selectExpr(*KEYS, f"{sign}L AS n_docs", *signed_measures)


def _count_batch_tokens(
    batches: Iterable[pa.RecordBatch], shared: Broadcast[Vocabulary]
) -> Iterator[pa.RecordBatch]:
    vocabulary = shared.value
    tokenizer = tiktoken.Encoding(
        vocabulary.version,
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )

    def count_text_tokens(text: str) -> int:
        if len(text) <= _SAFE_CHARS:
            return len(tokenizer.encode_to_numpy(text, disallowed_special=()))
        words = regex.finditer(vocabulary.pattern, text)
        return sum(len(vocabulary.encode_word(word[0].encode())) for word in words)

    for batch in slice_batches(batches, "text"):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        counts = pa.array(
            [count_text_tokens(text.decode(errors="replace")) for text in texts],
            pa.int64(),
        )
        yield batch.drop_columns("text").append_column("n_tokens", counts)
