"""Join hints that prevent broadcasting tables that grow with the data.

Spark estimates a Parquet table's size from its compressed files, but its hash table can be ten or
more times larger. A job with concurrent steps would build dozens of these in one process.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# With two id columns, this many rows produce a hash table of about 8 MB.
BROADCAST_ROWS = 130_000


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so neither side is broadcast without an explicit broadcast hint."""
    return rows.hint("merge")


def broadcast_if_small(ids: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join for an id table if `n_rows` is small enough, else a shuffle join."""
    return broadcast(ids) if n_rows <= BROADCAST_ROWS else hint_shuffle_join(ids)
