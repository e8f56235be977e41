"""Join helpers.

Only two joins in the study touch tap-scale data: keeping the latest file of each batch,
and attaching each zone's area. Both meet a side that is small by nature (one row per
batch; one row per zone) but is an input, so its size is checked before it is
broadcast. Past the limit the join is left to a shuffle, where adaptive execution splits
the partition of a hot zone (``spark.sql.adaptive.skewJoin.enabled``) instead of giving it
to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.sources import snapshots


def has_at_most(df: DataFrame, limit_rows: int) -> bool:
    """True when ``df`` has at most ``limit_rows`` rows."""
    return df.count() <= limit_rows


def broadcast_if_small(df: DataFrame, limit_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``limit_rows`` rows, else as is.

    The side is stored before it is counted, so the check and the broadcast compute it
    once. It is not cached: Spark would serve a cached side to later jobs on the same
    path, which would then miss files delivered since."""
    df = snapshots.store(df, snapshots.table_path(df.sparkSession, "join_sides"))
    return F.broadcast(df) if has_at_most(df, limit_rows) else df
