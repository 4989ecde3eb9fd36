"""Join-side sizing: broadcast a side only after measuring it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes of its measured text, that is shipped to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def bounded_broadcast(df: DataFrame, size_expr: Column | None = None,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured size is within ``max_bytes``, else ``df``.

    The size is the sum of ``size_expr`` over the rows (default: the length of
    every string column plus 16 bytes per row), computed by one aggregate, so
    the decision rests on the data and not on a guess.  Above the bound the
    side is returned as is and Spark plans a shuffle join, with adaptive
    execution splitting skewed partitions.
    """
    if size_expr is None:
        parts = [F.coalesce(F.length(F.col(f.name)), F.lit(0))
                 for f in df.schema.fields if f.dataType.simpleString() == "string"]
        size_expr = F.lit(16)
        for p in parts:
            size_expr = size_expr + p
    total = df.agg(F.sum(size_expr).alias("n")).first()["n"] or 0
    return F.broadcast(df) if total <= max_bytes else df
