"""Customer and product analytics: sketches, identity clusters, RFM, segments, models."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.functions.text import normalized_email
from vendalake.operators.cdc import VALID_OPS, latest_per_key
from vendalake.operators.graph import connected_components
from vendalake.operators.learn import (kmeans_fixed_point, propensity_scores, recommend,
                                       session_features, standardize)
from vendalake.plans.app_events import events_for_analysis, session_events
from vendalake.sources.landing import Landing, table_columns
from vendalake.streaming.jobs import ORDERS_CDC_STREAM_SQL as _CURRENT_ORDERS_SQL

QUANTILES = [0.5, 0.9, 0.99]


def _orders_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = Landing(spark, data_dir)
    p = landing.snapshot("products").select(F.col("id").alias("product_id"), "category")
    return landing.snapshot("orders").join(p, "product_id")


def total_quantiles(joined: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles of non-null totals per category (mergeable sketches, one pass)."""
    qs = F.percentile_approx(F.col("total").cast("double"), QUANTILES, accuracy)
    per = joined.where(F.col("total").isNotNull()).groupBy("category").agg(qs.alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("_q").alias("v"))
    return per.select("category", F.explode(pairs).alias("_p")).select(
        "category", F.col("_p.q").alias("q"), F.col("_p.v").alias("approx_total"))


def run_approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order total per category."""
    return total_quantiles(_orders_with_category(spark, data_dir))


def run_approx_distinct_customers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buyers and exact order counts per category."""
    joined = _orders_with_category(spark, data_dir).where(F.col("customer_id").isNotNull())
    return joined.groupBy("category").agg(
        F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).alias("n_orders"))


def heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Products drawing at least ``share`` of all events that name a product, in one pass.

    A frequent-items sketch of fixed size is kept per task and merged. Its counts are too
    high by at most 4 % of the threshold, so products that come that close may be returned too.
    """
    found = F.expr(f"approx_top_k(product_id, {math.ceil(1.1 / share)}, {math.ceil(100 / share)})")
    sketch = events.where(F.col("product_id").isNotNull()).agg(found.alias("found"), F.count(F.lit(1)).alias("total"))
    return sketch.select(F.inline("found"), "total").where(F.col("count") >= F.lit(share) * F.col("total")).select(
        F.col("item").alias("product_id"), F.col("count").cast("double").alias("approx_events"))


def run_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products drawing at least one percent of the events that name a product."""
    return heavy_hitters(events_for_analysis(spark, data_dir))


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Ids linked by any shared (normalised) e-mail, transitively; clusters of two or more."""
    edges = customers.select("id", normalized_email("email").alias("value"))
    comp = connected_components(edges, "id", "value")
    return comp.where(F.col("size") >= 2).select("id", F.col("component").alias("cluster_id"),
                                                 F.col("size").alias("cluster_size"))


def run_customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids linked, transitively, by e-mail addresses they have shared."""
    return identity_clusters(Landing(spark, data_dir).table("customers"))


def current_rows(log: DataFrame) -> DataFrame:
    """Each key's newest valid change (null time lowest), unless it is a delete."""
    latest = latest_per_key(log.where(F.col("op").isin(*VALID_OPS)))
    return latest.where(F.col("op") != "D")


def rfm(orders: DataFrame, reference: dt.datetime) -> DataFrame:
    ref_us = int(reference.timestamp() * 1_000_000)
    per = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("change_ts").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.sum("total").cast("decimal(20,2)").alias("monetary"))
    recency = (F.lit(ref_us) - F.unix_micros("_last")).cast("double") / F.lit(86_400_000_000.0)
    return per.select("customer_id", recency.alias("recency_days"), "frequency", "monetary")


REFERENCE_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def run_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer from the current orders."""
    orders = current_rows(Landing(spark, data_dir).table("orders").select(*table_columns("orders")))
    return rfm(orders, REFERENCE_TIME)


def run_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four customer segments from standardised RFM features (k-means fixed point)."""
    r = run_customer_rfm(spark, data_dir).where(F.col("recency_days").isNotNull() & F.col("monetary").isNotNull())
    feats = r.select("customer_id", "recency_days",
                     F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
                     F.log1p(F.col("monetary").cast("double")).alias("log_monetary"))
    cols = ["recency_days", "log_frequency", "log_monetary"]
    seg = kmeans_fixed_point(standardize(feats, cols), cols, k=4)
    return seg.select("customer_id", "segment")


def _catalog_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    catalog = Landing(spark, data_dir).table("products").select("id").where(F.col("id").isNotNull()).distinct()
    ev = (events_for_analysis(spark, data_dir).where(F.col("user_id").isNotNull())
          .join(catalog.select(F.col("id").alias("product_id")), "product_id", "left_semi"))
    return ev, catalog


def run_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unbought catalog products per app user, by own interest then popularity."""
    ev, catalog = _catalog_events(spark, data_dir)
    return recommend(ev, catalog)


PROPENSITY_CUTOFF = dt.datetime(2023, 11, 1, tzinfo=dt.timezone.utc)


def run_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase probability for later visits, from a model trained on earlier ones."""
    tagged = session_events(events_for_analysis(spark, data_dir))
    feats = session_features(tagged)
    cut = int(PROPENSITY_CUTOFF.timestamp())
    scored = propensity_scores(feats, F.col("session_start") < F.lit(cut))
    return scored.select("user_id", F.timestamp_seconds("session_start").alias("session_start"),
                         "label", "p_purchase")


# --- reference SQL (DuckDB dialect) -------------------------------------------------

CUSTOMER_RFM_SQL = f"""
SELECT customer_id,
       (epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00') - epoch_us(MAX(change_ts))) / 86400000000.0 AS recency_days,
       COUNT(*) AS frequency, CAST(SUM(total) AS DECIMAL(20,2)) AS monetary
FROM ({_CURRENT_ORDERS_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
