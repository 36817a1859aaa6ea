"""Sales reports over the processed orders, customers and products.

The five project reports group orders by customer *name* or product
*category*, exactly as stored, after an inner join on the foreign key.

Plan shape, chosen for skewed facts: orders are first aggregated by their
foreign key (``customer_id`` / ``product_id``). The partial aggregate runs
map-side, so a hot key (a reseller holding a tenth of all orders) is collapsed
before any shuffle. The much smaller per-key aggregate is then joined to the
dimension and regrouped by name or category. Summing per-key partial sums gives
exactly the sum over joined rows, including when a dimension key repeats (each
copy joins, as it would row by row) and when every total is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendalake.operators.spread import deal_out

MONEY = "decimal(20,2)"


def _ranked(df: DataFrame, measure: str, group: str) -> DataFrame:
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(group).asc_nulls_last())


def orders_per_key(orders: DataFrame, fk: str) -> DataFrame:
    """Per foreign key: order count, non-null total count, total and quantity sums."""
    return (orders.where(F.col(fk).isNotNull())
            .groupBy(fk)
            .agg(F.count("id").alias("n_ids"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.sum("total").alias("sum_total"),
                 F.count("total").alias("n_total"),
                 F.sum("quantity").alias("sum_quantity"),
                 F.count("quantity").alias("n_quantity")))


def _join_dimension(orders: DataFrame, dim: DataFrame, fk: str, attr: str,
                    per_key: DataFrame | None = None) -> DataFrame:
    per_key = per_key if per_key is not None else orders_per_key(orders, fk)
    d = dim.select(F.col("id").alias(fk), F.col(attr))
    return per_key.join(d, fk, "inner")


def _sum_money(c: str) -> Column:
    return F.sum(c).cast(MONEY)


def sales_by_customer(orders: DataFrame, customers: DataFrame, per_key: DataFrame | None = None) -> DataFrame:
    """Total sales per customer name (namesakes combined, null names one group)."""
    j = _join_dimension(orders, customers, "customer_id", "name", per_key)
    out = j.groupBy("name").agg(_sum_money("sum_total").alias("total_sales"))
    return _ranked(out, "total_sales", "name")


def sales_by_category(orders: DataFrame, products: DataFrame, per_key: DataFrame | None = None) -> DataFrame:
    """Total sales per product category, as stored."""
    j = _join_dimension(orders, products, "product_id", "category", per_key)
    out = j.groupBy("category").agg(_sum_money("sum_total").alias("total_sales"))
    return _ranked(out, "total_sales", "category")


def orders_by_customer(orders: DataFrame, customers: DataFrame, per_key: DataFrame | None = None) -> DataFrame:
    """Number of orders (non-null order ids) per customer name."""
    j = _join_dimension(orders, customers, "customer_id", "name", per_key)
    out = j.groupBy("name").agg(F.sum("n_ids").cast("bigint").alias("num_orders"))
    return _ranked(out, "num_orders", "name")


def avg_order_by_customer(orders: DataFrame, customers: DataFrame, per_key: DataFrame | None = None) -> DataFrame:
    """Mean of the non-null order totals per customer name, as a double."""
    j = _join_dimension(orders, customers, "customer_id", "name", per_key)
    n = F.sum("n_total")
    avg = F.when(n > 0, F.sum("sum_total").cast("double") / n)
    out = j.groupBy("name").agg(avg.alias("avg_order_total"))
    return _ranked(out, "avg_order_total", "name")


def quantity_by_category(orders: DataFrame, products: DataFrame, per_key: DataFrame | None = None) -> DataFrame:
    """Units sold per product category; zeros count, null if every quantity is null."""
    j = _join_dimension(orders, products, "product_id", "category", per_key)
    out = j.groupBy("category").agg(F.sum("sum_quantity").cast("bigint").alias("total_quantity"))
    return _ranked(out, "total_quantity", "category")


# The five reports: name -> (function, dimension table, group column, measure column).
# Each takes (orders, dimension, per_key); per_key is the orders aggregate by the
# dimension's foreign key, which callers may compute once and share.
PROJECT_REPORTS = {
    "sales_by_customer": (sales_by_customer, "customers", "name", "total_sales"),
    "sales_by_category": (sales_by_category, "products", "category", "total_sales"),
    "orders_by_customer": (orders_by_customer, "customers", "name", "num_orders"),
    "avg_order_by_customer": (avg_order_by_customer, "customers", "name", "avg_order_total"),
    "quantity_by_category": (quantity_by_category, "products", "category", "total_quantity"),
}


def stacked_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Stack report frames as (report, group_value, measure double)."""
    parts = []
    for name, df in reports.items():
        _, _, group, measure = PROJECT_REPORTS[name]
        parts.append(df.select(F.lit(name).alias("report"),
                               F.col(group).cast("string").alias("group_value"),
                               F.col(measure).cast("double").alias("measure")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REPORT_KEYS = {"customers": "customer_id", "products": "product_id"}


# --- further sales reports -------------------------------------------------

def customer_order_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per distinct customer id: order count, spend, mean total and units (0 orders allowed)."""
    per_key = orders_per_key(orders, "customer_id")
    ids = customers.select(F.col("id").alias("customer_id")).where(F.col("customer_id").isNotNull()).distinct()
    j = ids.join(per_key, "customer_id", "left")
    return j.select(
        "customer_id",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_orders"),
        F.col("sum_total").cast(MONEY).alias("total_spent"),
        F.when(F.col("n_total") > 0, F.col("sum_total").cast("double") / F.col("n_total")).alias("avg_order_total"),
        F.col("sum_quantity").cast("bigint").alias("total_quantity"))


def customers_without_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct customer ids no order refers to, with their snapshot row count."""
    ordered = orders.select(F.col("customer_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    c = customers.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    return c.join(ordered, "id", "left_anti")


def products_without_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct product ids no order bought, with their (smallest) stored category."""
    bought = orders.select(F.col("product_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    p = products.groupBy("id").agg(F.min("category").alias("category"))
    return p.join(bought, "id", "left_anti")


def top_customers_per_category(orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-spending customers of each (non-null) category.

    Orders are aggregated per (product, customer) first, then joined to the
    catalog, then per (category, customer). Few rows share such a pair, so they
    are dealt out by it rather than summed up before the shuffle. The top-k
    window then sees one row per category and customer, and Spark applies the
    rank limit before the shuffle as well as after it.
    """
    o = orders.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    o = deal_out(o.select("product_id", "customer_id", "total"), "product_id", "customer_id")
    per_pc = o.groupBy("product_id", "customer_id").agg(F.sum("total").alias("s"))
    p = products.where(F.col("category").isNotNull()).select(F.col("id").alias("product_id"), "category")
    rev = (deal_out(per_pc.join(p, "product_id").select("category", "customer_id", "s"), "category", "customer_id")
           .groupBy("category", "customer_id").agg(F.sum("s").cast(MONEY).alias("revenue")))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("customer_id").asc())
    ranked = rev.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int"), "customer_id", "revenue")


def product_sales_ranking(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per (product, category), dense-ranked within the category."""
    per_p = (orders.where(F.col("product_id").isNotNull()).groupBy("product_id")
             .agg(F.sum("total").cast(MONEY).alias("revenue"), F.sum("quantity").cast("bigint").alias("units")))
    pairs = products.select(F.col("id").alias("product_id"), "category").distinct()
    j = per_p.join(pairs, "product_id")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last())
    return j.select("product_id", "category", "revenue", "units",
                    F.dense_rank().over(w).cast("int").alias("rank_in_category"))


def category_sales_share(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue and its share of all revenue."""
    j = _join_dimension(orders, products, "product_id", "category")
    rev = j.groupBy("category").agg(_sum_money("sum_total").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.try_divide(F.col("revenue").cast("double"), total.cast("double"))  # null if nothing was sold
    return rev.select("category", "revenue", F.coalesce(share, F.lit(0.0)).alias("share"))


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Orders, revenue and units per stored status spelling (no join, orphans count)."""
    return orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("total").cast(MONEY).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"))


def sales_rollup_category_status(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and order counts by (category, status), per category, and overall."""
    per = (orders.where(F.col("product_id").isNotNull())
           .groupBy("product_id", "status")
           .agg(F.sum("total").alias("s"), F.count(F.lit(1)).alias("n")))
    p = products.select(F.col("id").alias("product_id"), "category")
    j = per.join(p, "product_id")
    r = j.rollup("category", "status").agg(
        F.sum("s").cast(MONEY).alias("revenue"), F.sum("n").cast("bigint").alias("n_orders"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "category_status")
             .when(F.col("gid") == 1, "category").otherwise("all"))
    return r.select(level.alias("level"), "category", "status", "revenue", "n_orders")


# --- jobs over a landing folder (snapshot rows are the processed tables) ----

def _snap(spark, data_dir: str, *tables: str):
    from vendalake.sources.landing import Landing
    landing = Landing(spark, data_dir)
    return [landing.snapshot(t) for t in tables]


def run_sales_by_customer(spark, data_dir: str) -> DataFrame:
    """Total sales per customer name over the snapshot orders, highest first."""
    return sales_by_customer(*_snap(spark, data_dir, "orders", "customers"))


def run_sales_by_category(spark, data_dir: str) -> DataFrame:
    """Total sales per product category over the snapshot orders, highest first."""
    return sales_by_category(*_snap(spark, data_dir, "orders", "products"))


def run_orders_by_customer(spark, data_dir: str) -> DataFrame:
    """Number of orders per customer name, most first."""
    return orders_by_customer(*_snap(spark, data_dir, "orders", "customers"))


def run_avg_order_by_customer(spark, data_dir: str) -> DataFrame:
    """Mean order total per customer name, highest first."""
    return avg_order_by_customer(*_snap(spark, data_dir, "orders", "customers"))


def run_quantity_by_category(spark, data_dir: str) -> DataFrame:
    """Units sold per product category, most first."""
    return quantity_by_category(*_snap(spark, data_dir, "orders", "products"))


def run_customer_order_summary(spark, data_dir: str) -> DataFrame:
    """Orders, spend, mean total and units per customer id, including customers without orders."""
    return customer_order_summary(*_snap(spark, data_dir, "orders", "customers"))


def run_customers_without_orders(spark, data_dir: str) -> DataFrame:
    """Customer ids that no order refers to."""
    return customers_without_orders(*_snap(spark, data_dir, "orders", "customers"))


def run_products_without_sales(spark, data_dir: str) -> DataFrame:
    """Catalog products that no order bought."""
    return products_without_sales(*_snap(spark, data_dir, "orders", "products"))


def run_top_customers_per_category(spark, data_dir: str) -> DataFrame:
    """The ten highest-spending customers of each category."""
    return top_customers_per_category(*_snap(spark, data_dir, "orders", "products"))


def run_product_sales_ranking(spark, data_dir: str) -> DataFrame:
    """Products ranked by revenue within their category, with units sold."""
    return product_sales_ranking(*_snap(spark, data_dir, "orders", "products"))


def run_category_sales_share(spark, data_dir: str) -> DataFrame:
    """Each category's revenue and share of all revenue."""
    return category_sales_share(*_snap(spark, data_dir, "orders", "products"))


def run_order_status_summary(spark, data_dir: str) -> DataFrame:
    """Orders, units and revenue per stored status spelling."""
    return order_status_summary(*_snap(spark, data_dir, "orders"))


def run_sales_rollup_category_status(spark, data_dir: str) -> DataFrame:
    """Revenue and orders by category and status, with category subtotals and a total."""
    return sales_rollup_category_status(*_snap(spark, data_dir, "orders", "products"))


# --- reference SQL (DuckDB dialect) over the landing tables ------------------
# Each statement states what the matching report returns; tests compare them.

SNAPSHOT_ORDERS_SQL = ("(SELECT * FROM order_landing "
                       "WHERE regexp_extract(file_name, '[^/]*$') LIKE 'LOAD%')")
SNAPSHOT_CUSTOMERS_SQL = ("(SELECT * FROM customer_landing "
                          "WHERE regexp_extract(file_name, '[^/]*$') LIKE 'LOAD%')")
SNAPSHOT_PRODUCTS_SQL = ("(SELECT * FROM product_landing "
                         "WHERE regexp_extract(file_name, '[^/]*$') LIKE 'LOAD%')")

SALES_BY_CUSTOMER_SQL = f"""
SELECT c.name, CAST(SUM(o.total) AS DECIMAL(20,2)) AS total_sales
FROM {SNAPSHOT_ORDERS_SQL} o JOIN {SNAPSHOT_CUSTOMERS_SQL} c ON o.customer_id = c.id
GROUP BY c.name ORDER BY total_sales DESC NULLS LAST, c.name NULLS LAST
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT p.category, CAST(SUM(o.total) AS DECIMAL(20,2)) AS total_sales
FROM {SNAPSHOT_ORDERS_SQL} o JOIN {SNAPSHOT_PRODUCTS_SQL} p ON o.product_id = p.id
GROUP BY p.category ORDER BY total_sales DESC NULLS LAST, p.category NULLS LAST
"""

ORDERS_BY_CUSTOMER_SQL = f"""
SELECT c.name, CAST(COUNT(o.id) AS BIGINT) AS num_orders
FROM {SNAPSHOT_ORDERS_SQL} o JOIN {SNAPSHOT_CUSTOMERS_SQL} c ON o.customer_id = c.id
GROUP BY c.name ORDER BY num_orders DESC, c.name NULLS LAST
"""

AVG_ORDER_BY_CUSTOMER_SQL = f"""
SELECT c.name, CAST(SUM(o.total) AS DOUBLE) / COUNT(o.total) AS avg_order_total
FROM {SNAPSHOT_ORDERS_SQL} o JOIN {SNAPSHOT_CUSTOMERS_SQL} c ON o.customer_id = c.id
GROUP BY c.name ORDER BY avg_order_total DESC NULLS LAST, c.name NULLS LAST
"""

QUANTITY_BY_CATEGORY_SQL = f"""
SELECT p.category, CAST(SUM(o.quantity) AS BIGINT) AS total_quantity
FROM {SNAPSHOT_ORDERS_SQL} o JOIN {SNAPSHOT_PRODUCTS_SQL} p ON o.product_id = p.id
GROUP BY p.category ORDER BY total_quantity DESC NULLS LAST, p.category NULLS LAST
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH ids AS (SELECT DISTINCT id FROM {SNAPSHOT_CUSTOMERS_SQL} WHERE id IS NOT NULL)
SELECT ids.id AS customer_id, CAST(COUNT(o.customer_id) AS BIGINT) AS n_orders,
       CAST(SUM(o.total) AS DECIMAL(20,2)) AS total_spent,
       CAST(SUM(o.total) AS DOUBLE) / NULLIF(COUNT(o.total), 0) AS avg_order_total,
       CAST(SUM(o.quantity) AS BIGINT) AS total_quantity
FROM ids LEFT JOIN {SNAPSHOT_ORDERS_SQL} o ON o.customer_id = ids.id
GROUP BY ids.id
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = f"""
SELECT c.id, CAST(COUNT(*) AS BIGINT) AS n_rows FROM {SNAPSHOT_CUSTOMERS_SQL} c
WHERE NOT EXISTS (SELECT 1 FROM {SNAPSHOT_ORDERS_SQL} o WHERE o.customer_id = c.id)
GROUP BY c.id
"""

PRODUCTS_WITHOUT_SALES_SQL = f"""
SELECT p.id, MIN(p.category) AS category FROM {SNAPSHOT_PRODUCTS_SQL} p
WHERE NOT EXISTS (SELECT 1 FROM {SNAPSHOT_ORDERS_SQL} o WHERE o.product_id = p.id)
GROUP BY p.id
"""

TOP_CUSTOMERS_PER_CATEGORY_SQL = f"""
WITH rev AS (
  SELECT p.category, o.customer_id, CAST(SUM(o.total) AS DECIMAL(20,2)) AS revenue
  FROM {SNAPSHOT_ORDERS_SQL} o JOIN {SNAPSHOT_PRODUCTS_SQL} p ON o.product_id = p.id
  WHERE o.customer_id IS NOT NULL AND p.category IS NOT NULL
  GROUP BY p.category, o.customer_id),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category
                               ORDER BY revenue DESC NULLS LAST, customer_id) AS rnk
  FROM rev)
SELECT category, CAST(rnk AS INTEGER) AS rank, customer_id, revenue FROM ranked WHERE rnk <= 10
"""

PRODUCT_SALES_RANKING_SQL = f"""
WITH per AS (
  SELECT product_id, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue,
         CAST(SUM(quantity) AS BIGINT) AS units
  FROM {SNAPSHOT_ORDERS_SQL} o WHERE product_id IS NOT NULL GROUP BY product_id),
pairs AS (SELECT DISTINCT id, category FROM {SNAPSHOT_PRODUCTS_SQL})
SELECT per.product_id, pairs.category, revenue, units,
       CAST(DENSE_RANK() OVER (PARTITION BY pairs.category ORDER BY revenue DESC NULLS LAST)
            AS INTEGER) AS rank_in_category
FROM per JOIN pairs ON per.product_id = pairs.id
"""

CATEGORY_SALES_SHARE_SQL = f"""
WITH rev AS (
  SELECT p.category, CAST(SUM(o.total) AS DECIMAL(20,2)) AS revenue
  FROM {SNAPSHOT_ORDERS_SQL} o JOIN {SNAPSHOT_PRODUCTS_SQL} p ON o.product_id = p.id
  GROUP BY p.category)
SELECT category, revenue,
       COALESCE(CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE), 0.0) AS share
FROM rev
"""

ORDER_STATUS_SUMMARY_SQL = f"""
SELECT status, CAST(COUNT(*) AS BIGINT) AS n_orders, CAST(SUM(total) AS DECIMAL(20,2)) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM {SNAPSHOT_ORDERS_SQL} o GROUP BY status
"""

SALES_ROLLUP_CATEGORY_STATUS_SQL = f"""
SELECT CASE GROUPING(p.category, o.status) WHEN 0 THEN 'category_status'
            WHEN 1 THEN 'category' ELSE 'all' END AS level,
       p.category, o.status, CAST(SUM(o.total) AS DECIMAL(20,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS n_orders
FROM {SNAPSHOT_ORDERS_SQL} o JOIN {SNAPSHOT_PRODUCTS_SQL} p ON o.product_id = p.id
GROUP BY ROLLUP (p.category, o.status)
"""
