"""Join helpers: broadcast a lookup side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side broadcast to every task. Catalogue aliases, the postal
# gazetteer, dimensions and run windows stay far below it; anything larger
# falls back to a shuffled join.
BROADCAST_ROW_LIMIT = 2_000_000

# Narrow rows that a task can hold in a hash table: some tens of megabytes.
HASHED_ROWS_PER_TASK = 400_000
# Fewer rows than this are left to Spark, which may broadcast them.
HASHED_ROWS_FROM = 100_000


def fits_broadcast(frame: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``frame`` has at most ``limit`` rows.

    Counts at most ``limit + 1`` rows, so the check stays cheap even when the
    side is unexpectedly large.
    """
    return frame.limit(limit + 1).count() <= limit


def lookup_join(left: DataFrame, lookup: DataFrame, on, how: str = "left",
                limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``left`` with a lookup table, broadcasting it when it is small.

    Beyond the limit the join is an ordinary shuffled join, which adaptive
    execution may still turn into a broadcast at run time.
    """
    side = F.broadcast(lookup) if fits_broadcast(lookup, limit) else lookup
    return left.join(side, on, how)


def hashed(frame: DataFrame, rows: int, tasks: int | None = None) -> DataFrame:
    """``frame`` as a join side that is hashed, so that the other, wide side need not be sorted.

    Sorting wide rows spills them to disk. ``rows`` is the most rows ``frame`` can have, and its keys must
    be (nearly) unique. Where a task would have to hold too many, Spark sorts both sides as usual.
    ``tasks`` is how many the join is dealt out to, if not as many as the session says.
    """
    tasks = tasks or int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fits = HASHED_ROWS_FROM < rows <= HASHED_ROWS_PER_TASK * tasks
    return frame.hint("shuffle_hash") if fits else frame
