"""As-of joins: each row takes the other table's latest row of its key that isn't later than itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendalake.operators.spread import deal_out

#: Hours of a key's history that one group of rows holds.
CHUNK_HOURS = 24


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, found: str = "found",
               chunk_hours: int = CHUNK_HOURS) -> DataFrame:
    """``left`` with the struct ``found``: the row of ``right`` valid at ``left_time``, or null.

    A key's history is cut into chunks of time. Within a chunk the last row is carried
    forward by a window; what holds at a chunk's start is carried from chunk to chunk, as
    one row each. So a key with a great many rows is spread over as many groups as it has
    days. Among ``right`` rows of one time the greatest counts, compared column by column
    in the order of ``right``, nulls lowest. Rows without key or time find nothing.
    """
    chunk = lambda time: F.floor(F.unix_micros(time) / (chunk_hours * 3_600_000_000))
    known = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    states = known.select(F.col(key).alias("_key"), F.col(right_time).alias("_time"), F.struct(*right.columns).alias("_row"))
    states = states.withColumn("_chunk", chunk("_time"))
    asks = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_time"), F.struct(*left.columns).alias("_ask"))
    asks = asks.withColumn("_chunk", chunk("_time"))
    usable = F.col("_key").isNotNull() & F.col("_time").isNotNull()

    # One row per key and chunk: its last state, then the last state before it.
    last = states.groupBy("_key", "_chunk").agg(F.max(F.struct("_time", "_row"))["_row"].alias("_last"))
    starts = last.unionByName(asks.where(usable).select("_key", "_chunk").distinct(), allowMissingColumns=True)
    starts = starts.groupBy("_key", "_chunk").agg(F.first("_last", ignorenulls=True).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("_key", "_chunk", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))

    so_far = Window.partitionBy("_key", "_chunk").orderBy("_time", F.col("_ask").isNotNull(), "_row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = states.unionByName(asks.where(usable), allowMissingColumns=True)
    both = deal_out(both, "_key", "_chunk").withColumn("_within", F.last("_row", ignorenulls=True).over(so_far)).where(F.col("_ask").isNotNull())
    answered = both.join(starts, ["_key", "_chunk"], "left").select("_ask.*", F.coalesce("_within", "_before").alias(found))
    return answered.unionByName(asks.where(~usable).select("_ask.*"), allowMissingColumns=True)


def latest_first(time: str, columns: list[str]) -> Column:
    """Aggregate: the row with the earliest ``time``; among several the greatest, nulls lowest."""
    return F.max(F.struct((-F.unix_micros(time)).alias("_earliest"), *columns))
