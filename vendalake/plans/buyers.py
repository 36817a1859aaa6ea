"""Distinct buyers of any period and of two categories at once, from stored daily summaries.

A summary is a theta sketch of the customers who bought in a category on a day. Sketches
of days add up to those of weeks, months and years, and two of them can be intersected,
so no question reads the orders again. With 8,192 entries a sketch is off by about one
percent of all customers in question, and by five percent practically never.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.operators.cdc import VALID_OPS, latest_per_key
from vendalake.plans.mart import placed_orders
from vendalake.plans.monitoring import utc_date
from vendalake.plans.pipeline import Zones, run_zones
from vendalake.sources.landing import Landing, table_columns
from vendalake.sources.tables import read_table, write_table

#: Base-2 logarithm of a sketch's entries.
SKETCH_BITS = 13
PERIODS = ("week", "month", "year")


def daily_buyers(orders: DataFrame, products: DataFrame) -> DataFrame:
    """(day, category, buyers): a sketch per UTC day and category; the arguments are landing tables."""
    current = latest_per_key(products.select(*table_columns("products")).where(F.col("op").isin(*VALID_OPS)))
    categories = current.where("op <> 'D' and category is not null").select(F.col("id").alias("product_id"), "category")
    dated = placed_orders(orders).where("placed_at is not null and customer_id is not null")
    return (dated.select(utc_date("placed_at").alias("day"), "product_id", "customer_id").join(categories, "product_id")
            .groupBy("day", "category").agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")))


def buyers_by_period(days: DataFrame) -> DataFrame:
    """Buyers of every two categories, and of each alone, by week, month and year."""
    starts = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in PERIODS]))
    periods = days.select(starts.alias("p"), "category", "buyers").groupBy("p.period", "p.period_start", "category").agg(
        F.theta_union_agg("buyers", SKETCH_BITS).alias("buyers")).checkpoint()
    a, b = (periods.withColumnsRenamed({"category": f"category_{side}", "buyers": side}) for side in "ab")
    pairs = a.join(b, ["period", "period_start"]).where("category_a <= category_b")
    both = F.when(F.col("category_a") == F.col("category_b"), F.col("a")).otherwise(F.theta_intersection("a", "b"))
    return pairs.select("period", "period_start", "category_a", "category_b",
                        F.theta_sketch_estimate(both).cast("double").alias("approx_customers"))


def run_distinct_buyers_by_period(spark: SparkSession, data_dir: str, zones: Zones | None = None) -> DataFrame:
    """Store the daily summaries, then answer all periods from them."""
    landing, zones = Landing(spark, data_dir), zones or run_zones(spark, "buyers")
    write_table(daily_buyers(landing.table("orders"), landing.table("products")), zones.report("daily_buyers"))
    return buyers_by_period(read_table(spark, zones.report("daily_buyers")))
