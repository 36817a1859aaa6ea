"""Orders at the price that was valid when they were placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.operators.asof import as_of_join, latest_first
from vendalake.operators.cdc import VALID_OPS
from vendalake.operators.spread import deal_out
from vendalake.sources.landing import Landing, is_snapshot, table_columns


def orders_as_placed(log: DataFrame) -> DataFrame:
    """The first insert of each order that the full load doesn't have, with the columns it was placed with."""
    columns = ["file_name", *table_columns("orders")]
    placed = F.when((F.col("op") == "I") & F.col("change_ts").isNotNull(), F.struct(*columns))
    rows = log.select("id", is_snapshot().alias("loaded"), placed.alias("row")).where("loaded or row is not null")
    rows = rows.select("id", "loaded", "row.change_ts", "row")
    first = deal_out(rows, "id").groupBy("id").agg(F.max("loaded").alias("loaded"), latest_first("change_ts", ["row"]).alias("first"))
    return first.where("not loaded").select(
        F.col("id").alias("order_id"), F.col("first.row.change_ts").alias("placed_at"),
        *[F.col(f"first.row.{name}").alias(name) for name in ("product_id", "quantity", "total")])


def price_at_time(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders of ``orders_as_placed`` with the list price of that moment and the difference to what was charged.

    ``products`` are landed product rows. A product that was deleted by then, or not yet known, has no price.
    """
    prices = products.where(F.col("op").isin(*VALID_OPS)).withColumn("product_id", F.col("id"))
    priced = as_of_join(orders, prices, "product_id", "placed_at", "change_ts", "valid")
    priced = priced.withColumn("unit_price", F.when(F.col("valid.op") != "D", F.col("valid.price"))).drop("valid")
    priced = priced.withColumn("expected_total", (F.col("unit_price") * F.col("quantity")).cast("decimal(21,2)"))
    return priced.withColumn("difference", (F.col("total") - F.col("expected_total")).cast("decimal(22,2)"))


def run_price_orders_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order placed during the year, priced as of its time, to tell discounts from later price changes."""
    landing = Landing(spark, data_dir)
    products = landing.table("products").select("file_name", *table_columns("products"))
    return price_at_time(orders_as_placed(landing.table("orders")), products)


PRICE_ORDERS_AT_TIME_SQL = """
WITH o AS (
  SELECT * FROM order_landing WHERE op = 'I' AND change_ts IS NOT NULL
    AND id NOT IN (SELECT id FROM order_landing WHERE split_part(file_name, '/', -1) LIKE 'LOAD%')
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY change_ts, file_name DESC, customer_id DESC NULLS LAST,
    product_id DESC NULLS LAST, quantity DESC NULLS LAST, total DESC NULLS LAST, status DESC NULLS LAST, setor DESC NULLS LAST) = 1),
p AS (
  SELECT id, change_ts, op, price FROM product_landing WHERE op IN ('I', 'U', 'D') AND change_ts IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id, change_ts ORDER BY file_name DESC, op DESC, name DESC NULLS LAST,
    category DESC NULLS LAST, price DESC NULLS LAST, estoque_id DESC NULLS LAST) = 1),
v AS (
  SELECT o.id AS order_id, o.change_ts AS placed_at, o.product_id, o.quantity, o.total,
         CASE WHEN p.op <> 'D' THEN p.price END AS unit_price
  FROM o ASOF LEFT JOIN p ON o.product_id = p.id AND o.change_ts >= p.change_ts)
SELECT *, unit_price * quantity AS expected_total, total - unit_price * quantity AS difference FROM v
"""
