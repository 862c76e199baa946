"""Byte-level BPE using a global shuffle of distinct words.

1. Each block of documents is split into pre-tokens, here called words, and dictionary-encoded:
   the block stores its distinct words, and each document stores indices into them (`slots`).
2. The words are shuffled by hash, so that every distinct word of the corpus is encoded once.
3. The token ids are joined back to the blocks, and each document is reassembled by position.

A word is shuffled once per block rather than once per occurrence, so frequent words do not become
hot keys. The dictionary indices are stored in a bucketed table and are never shuffled.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training jobs
memory-map. `unpack_token_ids` unpacks them.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    conv,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from carefold.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    slice_batches,
    lengths_to_offsets,
    find_run_starts,
)
from carefold.llm.expressions import doc_id, text_or_empty
from carefold.llm.vocabulary import Vocabulary
from carefold.session import shuffle_partitions
from carefold.sources.scratch import Scratch

BLOCK_BYTES = 16 << 20

# Target packed size of a hash range. Each task caches the words of one range at a time.
RANGE_BYTES = 2 << 20

ID_BYTES = 4

# Each block has one row per document with `slots` set, plus one dictionary row with `words` set.
_BLOCK_SCHEMA = "block bigint, doc_id bigint, slots binary, words binary"


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    and_decode: bool = False,
) -> DataFrame:
    """Tokenise each input row into `doc_id`, `n_tokens` and packed `ids`, without special tokens.

    Null and empty texts produce no tokens. Long texts and words are not truncated. Null ids and
    duplicate rows are preserved, and empty input gives an empty result. Other columns are ignored.

    With `and_decode`, the ids are also decoded during reassembly. Unlike a separate call to
    `decode`, this does not need a second Python worker per task.
    """
    spark = docs.sparkSession
    n_partitions = shuffle_partitions(spark)
    pretokenize = partial(
        _pretokenize_blocks, pattern=vocabulary.pattern, block_bytes=block_bytes
    )
    pretokenized = docs.select(doc_id(), text_or_empty()).mapInArrow(
        pretokenize, _BLOCK_SCHEMA
    )
    blocks = Scratch(spark).keep_bucketed(pretokenized, "block")

    word_lists = blocks.filter("words IS NOT NULL").select("block", "words")
    n_bytes = word_lists.selectExpr("sum(octet_length(words))").first()[0] or 0
    shard_schema = "block bigint, hash_range bigint, packed binary"
    encoded = (
        word_lists.mapInArrow(
            partial(
                _partition_words_by_hash,
                n_ranges=max(n_partitions, n_bytes // RANGE_BYTES),
            ),
            shard_schema,
        )
        .repartitionById(n_partitions, expr(f"int(hash_range % {n_partitions})"))
        .sortWithinPartitions("hash_range")
        .mapInArrow(
            partial(
                _encode_distinct_words, shared=spark.sparkContext.broadcast(vocabulary)
            ),
            shard_schema,
        )
    )
    token_bytes = _broadcast_token_bytes(spark, vocabulary) if and_decode else None

    def reassemble_block(block: pa.Table, encoded_shards: pa.Table) -> pa.Table:
        rows = _reassemble_documents(block, encoded_shards)
        if not and_decode:
            return rows
        decoded = [
            _join_token_bytes(ids, token_bytes.value) for ids in rows["ids"].chunks
        ]
        return rows.append_column("decoded", pa.chunked_array(decoded, pa.binary()))

    schema = (
        "doc_id bigint, n_tokens bigint, ids binary" + ", decoded binary" * and_decode
    )
    return (
        blocks.filter("slots IS NOT NULL")
        .drop("words")
        .groupBy("block")
        .cogroup(encoded.groupBy("block"))
        .applyInArrow(reassemble_block, schema)
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the packed `ids` into a binary `decoded` column.

    Each task flattens its ids and looks them up in the broadcast token-byte table, which preserves
    token order without a shuffle. Null ids decode to null, and an unknown id raises an error.
    """
    token_bytes = _broadcast_token_bytes(encoded.sparkSession, vocabulary)

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _join_token_bytes(ids, token_bytes.value)

    return encoded.withColumn("decoded", decode_ids("ids"))


def unpack_token_ids(ids: Column | str) -> Column:
    """Unpack binary token ids into an array of bigints."""
    big_endian = regexp_replace(F.hex(ids), "(..)(..)(..)(..)", "$4$3$2$1")
    hex_ids = regexp_extract_all(big_endian, lit(".{8}"), 0)
    return transform(hex_ids, lambda hex_id: conv(hex_id, 16, 10).cast("bigint"))


def _pretokenize_blocks(
    batches: Iterable[pa.RecordBatch], pattern: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    split = regex.compile(pattern).findall
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, docs in enumerate(
        slice_batches(batches, "text", block_bytes), first_block_id
    ):
        word_index = defaultdict(count().__next__)
        texts = (
            text.as_buffer().to_pybytes().decode(errors="replace")
            for text in docs["text"]
        )
        indexed_docs = [
            np.fromiter(map(word_index.__getitem__, split(text)), np.uint32)
            for text in texts
        ]

        # Sort by hash so that each hash range's words, and later their token ids, are contiguous.
        words = pa.array(list(word_index), pa.string()).cast(pa.binary())
        order = np.argsort(_hash_words(words), kind="stable")
        inverse_order = np.argsort(order).astype("<u4")
        yield pa.record_batch(
            {
                "block": np.full(len(docs) + 1, block_id),
                "doc_id": pa.concat_arrays([docs["doc_id"], pa.nulls(1, pa.int64())]),
                "slots": [
                    *(inverse_order[indices].tobytes() for indices in indexed_docs),
                    None,
                ],
                "words": [*[None] * len(docs), _pack(words.take(order))],
            }
        )


def _partition_words_by_hash(
    batches: Iterable[pa.RecordBatch], n_ranges: int
) -> Iterator[pa.RecordBatch]:
    """Split each block's words into one shard per hash range."""
    for batch in batches:
        for block_id, packed in zip(batch["block"].to_pylist(), batch["words"]):
            words = _unpack(packed)
            hash_ranges = _hash_words(words) * n_ranges >> 32
            starts = find_run_starts(hash_ranges)
            shards = [
                _pack(words[start:end])
                for start, end in pairwise([*starts, len(words)])
            ]
            yield pa.record_batch(
                {
                    "block": np.full(len(starts), block_id),
                    "hash_range": hash_ranges[starts],
                    "packed": pa.array(shards, pa.binary()),
                }
            )


def _encode_distinct_words(
    batches: Iterable[pa.RecordBatch], shared: Broadcast[Vocabulary]
) -> Iterator[pa.RecordBatch]:
    """Replace the words in each shard with their token ids."""
    encode_word, current_range, cache = shared.value.encode_word, None, {}
    for batch in slice_batches(batches, "packed"):
        encoded = []
        for hash_range, packed in zip(batch["hash_range"].to_pylist(), batch["packed"]):
            if hash_range != current_range:
                current_range, cache = hash_range, {}
            words = _unpack(packed).to_numpy(zero_copy_only=False)
            for word in set(words).difference(cache):
                ids = encode_word(word)
                cache[word] = pack(f"<{len(ids)}I", *ids)
            encoded.append(
                _pack(pa.array([cache[word] for word in words], pa.binary()))
            )
        yield batch.drop_columns("packed").append_column(
            "packed", pa.array(encoded, pa.binary())
        )


def _reassemble_documents(docs: pa.Table, encoded_shards: pa.Table) -> pa.Table:
    sorted_shards = map(_unpack, encoded_shards.sort_by("hash_range")["packed"])
    word_ids = pa.concat_arrays([pa.array([], pa.binary()), *sorted_shards]).cast(
        pa.large_binary()
    )
    batches = slice_batches(docs.to_batches(), "slots")
    ids = pa.chunked_array(
        [_look_up(batch["slots"], word_ids) for batch in batches], pa.binary()
    )
    n_tokens = pc.divide(pc.binary_length(ids).cast(pa.int64()), ID_BYTES)
    return pa.table({"doc_id": docs["doc_id"], "n_tokens": n_tokens, "ids": ids})


def _broadcast_token_bytes(
    spark: SparkSession, vocabulary: Vocabulary
) -> Broadcast[pa.Array]:
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    table = pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
    )
    return spark.sparkContext.broadcast(table)


def _join_token_bytes(ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    batches = slice_batches([pa.record_batch({"ids": ids.fill_null(b"")})], "ids")
    decoded = pa.concat_arrays(
        [_look_up(batch["ids"], token_bytes) for batch in batches]
    )
    return pc.if_else(ids.is_valid(), decoded, None) if ids.null_count else decoded


def _look_up(keys: pa.Array, table: pa.Array) -> pa.Array:
    """Look up each packed 32-bit key in `table` and concatenate the results for each row."""
    data, key_offsets = flatten_to_bytes(keys)
    entries = table.take(data.view("<u4"))
    if entries.null_count or (key_offsets % ID_BYTES).any():
        raise ValueError("These ids don't belong to the vocabulary.")
    values, value_offsets = flatten_to_bytes(entries)
    return to_binary_array(values, value_offsets[key_offsets // ID_BYTES])


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh32_intdigest, words.to_numpy(zero_copy_only=False)), np.int64
    )


def _pack(values: pa.Array) -> bytes:
    data, offsets = flatten_to_bytes(values)
    header = np.concatenate([[len(values)], np.diff(offsets)]).astype("<u4")
    return zstandard.compress(header.tobytes() + data.tobytes())


def _unpack(packed: pa.BinaryScalar) -> pa.Array:
    data = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
    header_size = ID_BYTES * (1 + int(data[:ID_BYTES].view("<u4")[0]))
    return to_binary_array(
        data[header_size:], lengths_to_offsets(data[ID_BYTES:header_size].view("<u4"))
    )
