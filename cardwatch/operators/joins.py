"""Join helpers: size-checked broadcast of small sides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side that is shipped whole to every task, in rows and in bytes. Larger ones are joined with
# a shuffle instead (adaptive execution still splits skewed partitions there).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 * 1024 * 1024


def bounded_count(df: DataFrame, cap: int) -> int:
    """Row count of ``df``, exact up to ``cap``; any larger count is reported as ``cap + 1``."""
    return df.limit(cap + 1).count()


def _row_bytes(schema: T.StructType) -> Column:
    """Roughly what a row takes in memory: a word for each column, and the content of texts and lists."""
    size = F.lit(16 + 16 * len(schema))
    for f in schema:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(f.name), F.lit(0))
        elif isinstance(f.dataType, T.ArrayType):
            size = size + F.greatest(F.coalesce(F.size(f.name), F.lit(0)), F.lit(0)) * 16
    return size.cast("long")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when it is checked to be within ``max_rows`` and ``max_bytes``.

    The check runs one bounded job. A side that is larger keeps no hint, so the planner uses a
    shuffle join for it instead of shipping an unbounded table to every executor.
    """
    size = df.limit(max_rows + 1).select(_row_bytes(df.schema).alias("bytes")).agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    return F.broadcast(df) if size[0] <= max_rows and size[1] <= max_bytes else df
