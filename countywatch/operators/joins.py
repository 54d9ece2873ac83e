"""Join helpers: size-checked broadcasts and lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywatch.session import checkpoint_root

# A broadcast copy goes to every executor; 2 M short rows stay well under the
# default 8 GB broadcast limit and far under executor memory.
MAX_BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for small frames that several later steps reuse (a dimension, a
    lookup): they are computed once, survive executor loss, and can then be
    counted cheaply to decide on a broadcast.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Counting runs a job, so pass a materialized or stored frame. Past the
    bound the frame is returned unmarked and Spark plans a shuffle join, with
    adaptive execution splitting skewed partitions.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
