"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = (
    *(
        "document",
        "words",
        "lines",
        "spans",
        "failures",
        "kept",
        "n_words",
        "n_tokens",
        "ordinal",
    ),
    *(
        "digest",
        "node",
        "leaf",
        "domain",
        "epoch",
        "copy",
        "block",
        "ids",
        "score",
        "odd.name",
    ),
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "one"),
    (9005, "no break space \x1c\x85 İK ÉCOLE 😀😀 é \x00 nul"),
    (9006, "the same row twice over"),
    (9006, "the same row twice over"),
    (9007, "one id with this text"),
    (9007, "and that id with another"),
    (None, "a text without an id"),
    (None, None, None, None),
]


def generate_prose(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words that pass the quality rules."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aebocidumn")
    words = (
        f"s{rng.randrange(vocab_size)}".translate(digit_to_letter)
        for _ in range(n_words)
    )
    return " ".join(word + "." * (index % 12 == 11) for index, word in enumerate(words))


def write_documents(data_dir, rows: Iterable[Sequence], parts: int = 3) -> str:
    """Write (`doc_id`, `text`[, `lang`[, `source`]]) rows to the `documents` table.

    Each name in `CONFLICTING_COLUMNS` is added as an extra column.
    """
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in padded_rows], SCHEMA
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return write_table(data_dir, "documents", table, parts)


def write_table(data_dir, name: str, table: pa.Table, parts: int = 3) -> str:
    (data_dir / f"{name}.parquet").mkdir(parents=True)
    for part in range(parts):
        row_indices = pa.array(range(part, len(table), parts), pa.int64())
        pq.write_table(
            table.take(row_indices), data_dir / f"{name}.parquet" / f"{part}.parquet"
        )
    return str(data_dir)


def collect_multiset(df, *columns: str) -> Counter:
    """Collect the selected columns of a small DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.selectExpr(*columns or "*").collect()))


def min_reachable_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null id in each row's connected component.

    Edges are pairs of row indices.
    """
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min((ids[r] for r in component if ids[r] is not None), default=None)
        for component in components
    ]
