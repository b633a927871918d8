"""Which keys differ between two tables, without comparing all their rows.

Both tables are summed up per range of keys: the number of rows and the sum of their hashes. Equal
ranges give equal sums in any order of rows, and are left out. The ranges that differ are split
into smaller ones and compared again; only the rows of the last ones that differ are looked at one
by one. Sums are partly made before each shuffle, so what is shuffled is a few numbers per range.

Small ranges may be many. Every task then keeps those of its part in a hash table and lets the rows
pass by, instead of sorting them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys in one range, level by level.
RANGE_SIZES = (1 << 18, 1 << 8)

#: 1 for rows of the expected table, -1 for those of the actual one.
SIDE = "_side"


def _range_of(key: str, size: int) -> Column:
    return F.floor(F.coalesce(F.col(key), F.lit(0)) / size)


def differing_rows(expected: DataFrame, actual: DataFrame, key: str, columns: Sequence[str],
                   range_sizes: Sequence[int] = RANGE_SIZES) -> DataFrame:
    """The rows of both tables in the smallest ranges of whole-number keys that differ.

    They have ``key``, ``columns`` and ``_side``. Keys held equally by both may be among them,
    differing ones never miss. NULL is a key.
    """
    both = expected.select(key, *columns, F.lit(1).alias(SIDE)).unionByName(
        actual.select(key, *columns, F.lit(-1).alias(SIDE)))
    digest = F.xxhash64(key, *columns).cast("decimal(38,0)") * F.col(SIDE)
    rows = both
    for level, size in enumerate(range_sizes):
        differing = (rows.groupBy(_range_of(key, size).alias("_range"))
                     .agg(F.sum(SIDE).alias("rows"), F.sum(digest).alias("digest"))
                     .where("rows <> 0 OR digest <> 0"))
        if level:
            differing = differing.hint("shuffle_hash")
        rows = (both.withColumn("_range", _range_of(key, size))
                .join(differing, "_range", "left_semi").drop("_range"))
    return rows
