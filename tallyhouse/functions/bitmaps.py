"""Exact distinct counts of integer ids, using bitmaps of 64 consecutive ids per row.

``count_distinct`` shuffles one row per id. Grouping by ``id_bucket`` and aggregating with ``id_bitmap``
shuffles one row per bucket instead: never more, and up to 64 times fewer when ids are sequential.
``count_ids`` then sums the counts across buckets.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    lit,
    shiftright,
)


def id_bucket(ids: Column) -> Column:
    """Return the bucket number of each id. A bucket covers 64 consecutive ids."""
    return shiftright(ids, 6)


def id_bitmap(ids: Column) -> Column:
    """Aggregate one bucket's non-null ids into a bigint bitmap, or null if there are none."""
    return bit_or(
        call_function(
            "shiftleft", lit(1).cast("bigint"), ids.bitwiseAND(63).cast("int")
        )
    )


def count_ids(bitmap: Column | str) -> Column:
    """Count ids by summing the set bits in the bitmaps of distinct buckets."""
    return coalesce(F.sum(bit_count(bitmap)), lit(0))
