"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many bytes are shipped whole to every task.
BROADCAST_BYTES = 64 * 2 ** 20

# A value takes at most about this many times the bytes of its JSON text in memory.
MEMORY_PER_TEXT = 4


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when all its rows together are proven small.

    The check is one aggregate over ``df``, so it is meant for lookup lists that are
    cheap to produce (word lists, per-data-set models). A larger side is returned
    unhinted: the join then shuffles, and adaptive execution splits frequent keys.
    Aggregates derived from big tables are left to adaptive execution instead, so
    that their lineage is not computed once more just for the check.
    """
    text = F.octet_length(F.to_json(F.struct("*")))
    size = df.agg(F.sum(text.cast("long"))).first()[0] or 0
    return F.broadcast(df) if size * MEMORY_PER_TEXT <= max_bytes else df
