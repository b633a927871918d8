"""Strict casts used when a Silver model fixes the raw types.

ANSI mode stays on, so junk text or an integer overflow fails the job instead of turning
silently into NULL. Fractional doubles are rounded half to even (612.5 gives 612, 613.5
gives 614) before the integer cast, and numeric text half away from zero ('12.5' gives
13), which is how SQL engines cast the two; a plain Spark cast would truncate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def to_int(col: Column | str, source_type: T.DataType | None = None) -> Column:
    """Integer cast; doubles and decimals are rounded half to even first, numeric text
    half away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(source_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("int")
    if isinstance(source_type, T.StringType):
        return F.round(F.trim(c).cast("decimal(38,10)"), 0).cast("int")
    return F.bround(c, 0).cast("int")


def to_double(col: Column | str) -> Column:
    """Double cast; numeric text is trimmed first."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")
