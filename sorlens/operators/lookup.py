"""Small dimension tables: size-checked broadcast and key checks.

The taxonomy, the audience figures and the anomaly rules are small fixed
tables. They are broadcast to the executors only after their size has been
checked; a table over the bound is joined by the planner's normal strategy
instead (shuffle join, or a runtime broadcast chosen by adaptive execution).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension table is broadcast.
BROADCAST_MAX_ROWS = 100_000


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows; reads at most ``bound + 1``."""
    return df.limit(bound + 1).count() <= bound


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it is proven to hold at most ``max_rows`` rows."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def require_unique(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Return ``df`` unchanged, or fail when a key value occurs more than once."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in repeated)
        raise ValueError(f"{what} repeats keys {list(keys)}: {shown}")
    return df


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key of a table whose same-key rows are copies of each other."""
    return df.dropDuplicates(list(keys))
