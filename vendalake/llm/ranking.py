"""Gapless numbers within groups of any size, in built-in functions."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


def number_within(frame: DataFrame, groups: list[str], order: list[str], name: str, rows: int) -> DataFrame:
    """Number the rows of each group from 0 in column ``name``.

    Rows are numbered within hash buckets of about ``ROWS_PER_BUCKET`` and shifted by
    the sizes of the group's earlier buckets, so no task sorts a whole group. ``rows``
    is the size of the frame. The frame is read twice: pass a stored one, or a cheap plan.
    """
    bucket = F.pmod(F.xxhash64(*order), F.lit(ceil(rows / ROWS_PER_BUCKET) or 1))
    frame = frame.withColumn("_bucket", bucket)
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = frame.groupBy(*groups, "_bucket").count()
    sizes = sizes.select(*groups, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy(*order)).cast("bigint") - 1
    return (frame.withColumn(name, number).join(sizes, [*groups, "_bucket"])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_bucket", "_before"))
