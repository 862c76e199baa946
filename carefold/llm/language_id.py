"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled text. Inference runs in each task on
batches of fixed-length windows covering the full text, and requires no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from carefold.llm.batches import (
    flatten_to_bytes,
    slice_batches,
    lengths_to_offsets,
    expand_ranges,
)
from carefold.llm.byte_convnet import PADDING, ByteConvNet
from carefold.llm.expressions import doc_id, text_or_empty
from carefold.sources.literals import literal_table

UNDETERMINED = "und"

WINDOW_BYTES = 96
EXCERPT_BYTES = 512
SAMPLE_DOCS = 16_000

# Limit the number of languages because the labels and their weights are sent to every task.
MAX_LANGUAGES = 10_000

_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each output class."""

    languages: tuple[str, ...]
    network: ByteConvNet


def train(
    labelled_df: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    widths: Sequence[int] = (2, 3, 4),
    n_filters: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows with a null language or no letters.

    Samples at most `sample_docs` distinct excerpts of `EXCERPT_BYTES`, stratified evenly by
    language. Sampling uses a hash of the text, so it is independent of ids and partitioning. An
    empty sample produces a model with no languages. Increase `n_filters` (per kernel width) and
    `steps` for more than about ten languages.
    """
    sample = _sample_excerpts(labelled_df, sample_docs, seed)
    labels = sample["lang"].to_numpy(zero_copy_only=False)
    languages, class_starts, class_sizes = np.unique(
        labels, return_index=True, return_counts=True
    )
    rng = np.random.default_rng(seed)
    network = ByteConvNet(len(languages), widths, n_filters, rng)
    data, offsets = _preprocess_texts(sample["excerpt"].combine_chunks())

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        classes = rng.integers(len(languages), size=_WINDOWS_PER_BATCH)
        rows = class_starts[classes] + rng.integers(class_sizes[classes])
        # Train on windows of all lengths because short texts are the hardest to classify.
        lengths = rng.integers(network.widest, WINDOW_BYTES + 1, len(rows))
        lengths = np.minimum(lengths, offsets[rows + 1] - offsets[rows])
        starts = rng.integers(offsets[rows], offsets[rows + 1] - lengths + 1)
        return _extract_windows(data, starts, starts + lengths), classes

    if len(languages):
        network.fit(
            (sample_batch() for _ in range(steps)), np.linspace(0.04, 0.001, steps)
        )
    return LanguageModel(tuple(languages), network)


def identify(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from `text`, returning `doc_id`, `lang_pred` and `score`.

    The score (0 to 1) is the language's length-weighted mean probability over all windows of the
    text. Ties go to the language that sorts first. Null texts and texts with no letters get `und`
    with score 0, as do all texts if the model has no languages. Null ids and duplicate rows are
    preserved. Other columns are ignored, and empty input produces an empty result.
    """
    return docs_df.select(doc_id(), text_or_empty()).mapInArrow(
        partial(_predict_batches, model=model),
        "doc_id bigint, lang_pred string, score double",
    )


def _sample_excerpts(labelled_df: DataFrame, sample_docs: int, seed: int) -> pa.Table:
    """Return a stratified sample of excerpts, sorted by language."""
    texts_df = labelled_df.selectExpr("string(lang) AS lang", "text").filter(
        "lang IS NOT NULL"
    )
    lang_counts = texts_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are over {MAX_LANGUAGES} different values of lang.")
    fractions = [
        (lang, sample_docs / len(lang_counts) / count) for lang, count in lang_counts
    ]
    fractions = literal_table(
        labelled_df.sparkSession, fractions, "lang string, chance double"
    )
    start = (
        f"pmod(xxhash64(draw), greatest(octet_length(text) - {EXCERPT_BYTES}, 0) + 1)"
    )
    return (
        texts_df.join(broadcast(fractions), "lang")
        .withColumn("draw", pmod(xxhash64(lit(seed), "text"), lit(2**52)) / 2**52)
        .filter((col("draw") < col("chance")) & col("text").rlike(_LETTER_PATTERN))
        .selectExpr(
            "lang",
            "draw",
            f"substr(binary(text), {start} + 1, {EXCERPT_BYTES}) AS excerpt",
        )
        .distinct()
        .orderBy(xxhash64("draw"), "lang")
        .limit(sample_docs)
        .toArrow()
        .sort_by("lang")
    )


def _preprocess_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z and pad each text with a space on both sides, returning bytes and offsets."""
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(b"", texts.cast("binary"), b"", b" ")
    )
    return np.frombuffer(data.tobytes().lower(), np.uint8), offsets


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )


def _predict_batches(
    batches: Iterable[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([UNDETERMINED, *model.languages])
    for batch in slice_batches(batches, "text"):
        scores = np.zeros((len(batch), len(labels)))
        has_letter = np.asarray(
            pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
        )
        if model.languages and has_letter.any():
            scores[has_letter, 1:] = _mean_probabilities(
                batch["text"].filter(has_letter), model
            )
        lang_pred = labels.take(scores.argmax(axis=1))
        score = scores.max(axis=1)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "lang_pred": lang_pred, "score": score}
        )


def _mean_probabilities(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    data, offsets = _preprocess_texts(texts)
    # Windows overlap just enough for the widest filter to cover every position in the text.
    stride = WINDOW_BYTES - model.network.widest + 1
    n_windows = -(-np.diff(offsets) // stride)
    text_indices, window_indices = expand_ranges(np.zeros_like(n_windows), n_windows)
    starts = offsets[text_indices] + window_indices * stride
    ends = np.minimum(starts + WINDOW_BYTES, offsets[text_indices + 1])

    probs = np.empty((len(starts), len(model.languages)))
    for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        probs[batch] = model.network.probabilities(
            _extract_windows(data, starts[batch], ends[batch])
        )
    totals = np.add.reduceat(
        probs * (ends - starts)[:, None], lengths_to_offsets(n_windows)[:-1]
    )
    return totals / totals.sum(axis=1, keepdims=True)
