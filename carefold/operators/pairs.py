"""Row pair generation from known index ranges, distributed evenly across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carefold.session import shuffle_partitions
from carefold.sources.scratch import materialize

# Each item's matches are distributed across tasks in chunks of this size.
RUN_LENGTH = 4096


def pair_with_following_rows(numbered: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair each `item` with the same-key items whose position is in its range (`place`, `reach`].

    `place` is 1-based within a key. Returns the keys, `earlier` and `later`. Matches are joined on
    key and position, which avoids a self-join on the key alone and spreads a key across tasks.
    """
    numbered = materialize(numbered.select(*keys, "place", "reach", "item"))
    earlier_items = (
        numbered.filter("reach > place")
        .selectExpr("*", f"explode(sequence(place + 1, reach, {RUN_LENGTH})) AS run")
        .repartition(shuffle_partitions(numbered.sparkSession), *keys, "place", "run")
        .selectExpr(
            *keys,
            "item AS earlier",
            f"explode(sequence(run, least(run + {RUN_LENGTH - 1}, reach))) AS place",
        )
    )
    # Spark's size estimate for `earlier_items` ignores `explode`; the hint prevents broadcasting it.
    later_items = numbered.selectExpr(*keys, "place", "item AS later").hint("merge")
    return earlier_items.join(later_items, [*keys, "place"]).drop("place")
