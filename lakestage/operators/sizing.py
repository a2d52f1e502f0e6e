"""Size checks before a broadcast.

A side is broadcast only after its row count has been measured and found
within a bound; otherwise it is returned unchanged and Spark plans a shuffled
join (with adaptive execution free to convert it at run time). The bound is
``spark.lakestage.broadcastRows`` when the session sets it, else
``DEFAULT_BROADCAST_ROWS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables broadcast to every task stay below this many rows.
DEFAULT_BROADCAST_ROWS = 1_000_000
BROADCAST_ROWS_SETTING = "spark.lakestage.broadcastRows"


def broadcast_rows(df: DataFrame) -> int:
    """The session's broadcast bound in rows."""
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (the session's bound by default); counts at most one more."""
    bound = broadcast_rows(df) if max_rows is None else max_rows
    return df.limit(bound + 1).count() <= bound


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it is small (see ``is_small``), else ``df`` itself."""
    return F.broadcast(df) if is_small(df, max_rows) else df
