"""Sessionization: split each user's events into visits at gaps longer than a limit.

A plain window over each user would put a heavy user's whole history in one
task. Here events are first cut into fixed time chunks per user (one hour by
default); sessions are numbered inside each (user, chunk) in parallel, and the
chunk boundaries are then stitched with a window over one summary row per
(user, chunk). A session that crosses boundaries keeps the start time of its
first event, which identifies it within the user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def assign_sessions(events: DataFrame, user: str = "user_id", t: str = "t",
                    gap_seconds: int = 1800, chunk_seconds: int = 3600) -> DataFrame:
    """Add ``session_start`` (epoch seconds) to each event.

    ``t`` is the event time in epoch seconds. A new session starts where the
    gap to the user's previous event exceeds ``gap_seconds``; equal times share
    a session.
    """
    e = events.withColumn("_chunk", F.floor(F.col(t) / F.lit(chunk_seconds)))
    w_local = Window.partitionBy(user, "_chunk").orderBy(t)
    starts = F.when(F.lag(t).over(w_local).isNull()
                    | (F.col(t) - F.lag(t).over(w_local) > F.lit(gap_seconds)), F.col(t))
    e = e.withColumn("_local_start", F.last(starts, ignorenulls=True).over(
        w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    chunks = e.groupBy(user, "_chunk").agg(
        F.min(t).alias("_first"), F.max(t).alias("_last"),
        F.max("_local_start").alias("_last_start"))
    w_chunks = Window.partitionBy(user).orderBy("_chunk")
    prev_last = F.lag("_last").over(w_chunks)
    chunks = chunks.withColumn("_cont", prev_last.isNotNull() & (F.col("_first") - prev_last <= F.lit(gap_seconds)))
    single = F.col("_last_start") == F.col("_first")
    # The start of the session holding a chunk's last event: fixed by the chunk
    # itself unless the chunk is one session that continues the previous chunk.
    own = F.when(~(single & F.col("_cont")), F.when(single, F.col("_first")).otherwise(F.col("_last_start")))
    chunks = chunks.withColumn("_resolved_last", F.last(own, ignorenulls=True).over(
        w_chunks.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chunks = chunks.withColumn("_resolved_first", F.when(
        F.col("_cont"), F.lag("_resolved_last").over(w_chunks)).otherwise(F.col("_first")))

    j = e.join(chunks.select(user, "_chunk", "_first", "_resolved_first"), [user, "_chunk"])
    start = F.when(F.col("_local_start") == F.col("_first"), F.col("_resolved_first")).otherwise(F.col("_local_start"))
    return j.withColumn("session_start", start).drop("_chunk", "_local_start", "_first", "_resolved_first")
