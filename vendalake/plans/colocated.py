"""Orders and customers stored by customer, so that joining them moves neither."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.session import new_run_folder
from vendalake.sources.landing import Landing

#: Buckets of a stored table. A reader's tasks are as many, so choose them for the table's full size.
BUCKETS = 64


def store_by_key(rows: DataFrame, key: str, name: str, buckets: int = BUCKETS) -> DataFrame:
    """Store rows in the catalog table ``name``, dealt out and sorted by ``key``; replaces what it held.

    The rows go to a new folder. That of the replaced table stays until the storage's own rules remove it.
    """
    spark = rows.sparkSession
    (rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).mode("overwrite")
     .option("path", new_run_folder(spark, name)).saveAsTable(name))
    return spark.table(name)


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders joined to their customers, by a merge of the stored buckets."""
    known = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name")).hint("merge")
    return orders.withColumnRenamed("id", "order_id").join(known, "customer_id").select(
        "order_id", "customer_id", "customer_name", "product_id", "quantity", "total", "status")


def run_orders_stored_by_customer(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Store the loaded orders and customers by customer and join the stored tables."""
    landing, prefix = Landing(spark, data_dir), prefix or f"run_{uuid.uuid4().hex[:8]}_"
    orders = store_by_key(landing.snapshot("orders"), "customer_id", f"{prefix}orders_by_customer")
    customers = store_by_key(landing.snapshot("customers"), "id", f"{prefix}customers_by_id")
    return orders_with_customers(orders, customers)


ORDERS_STORED_BY_CUSTOMER_SQL = """
SELECT o.id AS order_id, o.customer_id, c.name AS customer_name, o.product_id, o.quantity, o.total, o.status
FROM order_landing o JOIN customer_landing c ON o.customer_id = c.id
WHERE split_part(o.file_name, '/', -1) LIKE 'LOAD%' AND split_part(c.file_name, '/', -1) LIKE 'LOAD%'
"""
