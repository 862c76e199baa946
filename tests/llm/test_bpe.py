import hashlib
import random
import struct
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carefold.llm import bpe
from carefold.llm.queries import token_round_trip
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_prose


@settings(database=None, deadline=None)
@given(st.text("aaeenstéß日本", min_size=1, max_size=60))
def test_encode_word_matches_tiktoken(vocabulary, library_encode, word):
    assert vocabulary.encode_word(word.encode()) == library_encode(word)


def test_token_ids_match_tiktoken_and_round_trip(docs_of, vocabulary, library_encode):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x1c\x85 　'.é٣²😀語",
        "  ",
        "'s",
        "'LL",
        "the",
        "12",
        "<|endoftext|>",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ] + EDGE_CASE_ROWS
    encoded_df = bpe.encode(docs_of(rows), vocabulary, block_bytes=2000)
    result = (
        bpe.decode(encoded_df, vocabulary)
        .withColumn("ids", bpe.unpack_token_ids("ids"))
        .collect()
    )
    assert Counter(
        (row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in result
    ) == Counter(
        (doc_id, tuple(library_encode(text or "")), (text or "").encode())
        for doc_id, text, *_ in rows
    )
    assert all(row.n_tokens == len(row.ids) for row in result)


def test_round_trip_digests_match_for_long_texts_and_words(
    spark, folder_of, library_encode
):
    def build_expected_row(doc_id, text):
        ids = library_encode(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    rows = [
        (1, generate_prose(1, 250_000)),
        (2, generate_prose(2, 10_000).replace(" ", "") + "a" * 50_000),
        (3, ""),
    ]
    assert collect_multiset(token_round_trip(spark, folder_of(rows))) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_positions_are_never_shuffled(spark, docs_of, vocabulary, capsys):
    bpe.decode(bpe.encode(docs_of(EDGE_CASE_ROWS), vocabulary), vocabulary).explain(
        "formatted"
    )
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    ]
    assert len(shuffles) == 2 and not any("slots" in node for node in shuffles)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_null_ids_decode_to_null_and_unknown_ids_raise(spark, vocabulary):
    ids_df = spark.sql(
        "SELECT * FROM VALUES (NULL), (X''), (X'00000000') AS t(ids)"
    ).coalesce(1)
    assert collect_multiset(
        bpe.decode(ids_df, vocabulary), "string(decoded)"
    ) == Counter([(None,), ("",), ("!",)])
    with pytest.raises(Exception, match="out of bounds"):
        bpe.decode(spark.sql("SELECT X'FFFFFF00' AS ids"), vocabulary).collect()
