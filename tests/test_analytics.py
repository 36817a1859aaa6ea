"""Approximate and learned results, checked against exact or held-out references."""

import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vendalake.operators.learn import recommend
from vendalake.plans import analytics as A
from vendalake.plans.app_events import events_for_analysis
from vendalake.sources.landing import Landing


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_quantiles_within_one_percent(spark, mid_dir):
    joined = A._orders_with_category(spark, mid_dir).where(F.col("total").isNotNull())
    approx = {(r["category"], r["q"]): r["approx_total"] for r in A.total_quantiles(joined).collect()}
    totals = {}
    for r in joined.select("category", "total").collect():
        totals.setdefault(r["category"], []).append(float(r["total"]))
    for (cat, q), v in approx.items():
        xs = sorted(totals[cat])
        exact = xs[max(math.ceil(q * len(xs)), 1) - 1]
        assert abs(v - exact) <= 0.01 * abs(exact)


def test_distinct_customers_within_five_percent(spark, mid_dir):
    got = {r["category"]: r["approx_customers"] for r in A.run_approx_distinct_customers_by_category(spark, mid_dir).collect()}
    joined = A._orders_with_category(spark, mid_dir).where(F.col("customer_id").isNotNull())
    exact = {r["category"]: r["n"] for r in joined.groupBy("category").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_hitters_bounds(spark, mid_dir):
    ev = events_for_analysis(spark, mid_dir).where(F.col("product_id").isNotNull())
    counts = {r["product_id"]: r["count"] for r in ev.groupBy("product_id").count().collect()}
    n = sum(counts.values())
    got = {r["product_id"]: r["approx_events"] for r in A.heavy_hitters(ev).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(v - counts[p]) <= 0.1 * counts[p] for p, v in got.items())


def test_segments_are_a_fixed_point(spark, mid_dir):
    seg = A.run_customer_segments(spark, mid_dir)
    r = A.run_customer_rfm(spark, mid_dir).where(F.col("recency_days").isNotNull() & F.col("monetary").isNotNull())
    feats = r.select("customer_id", "recency_days", F.log1p(F.col("frequency").cast("double")).alias("f"),
                     F.log1p(F.col("monetary").cast("double")).alias("m"))
    stats = feats.agg(*[F.mean(c).alias("mu_" + c) for c in ("recency_days", "f", "m")],
                      *[F.stddev_pop(c).alias("sd_" + c) for c in ("recency_days", "f", "m")]).first()
    rows = feats.join(seg, "customer_id").collect()
    pts = {x["customer_id"]: ([(x[c] - stats["mu_" + c]) / stats["sd_" + c] for c in ("recency_days", "f", "m")],
                              x["segment"]) for x in rows}
    assert {s for _, s in pts.values()} == {0, 1, 2, 3}
    centres = {}
    for v, s in pts.values():
        centres.setdefault(s, []).append(v)
    centres = {s: [sum(c) / len(vs) for c in zip(*vs)] for s, vs in centres.items()}
    for v, s in pts.values():
        d = {k: sum((a - b) ** 2 for a, b in zip(v, c)) for k, c in centres.items()}
        assert d[s] <= min(d.values()) + 1e-9


def test_recommendations_beat_popularity_on_held_out_purchase(spark, mid_dir):
    ev, catalog = A._catalog_events(spark, mid_dir)
    ev = ev.withColumn("_i", F.monotonically_increasing_id())
    buys = ev.where(F.col("action") == "purchase")
    w = Window.partitionBy("user_id").orderBy(F.col("t").desc_nulls_last(), F.col("_i").desc())
    held = buys.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("user_id", "product_id", "_i")
    train = ev.join(held.select("_i"), "_i", "left_anti").drop("_i")
    recs = recommend(train, catalog)
    hits = recs.join(held, ["user_id", "product_id"]).count()
    top = [r["product_id"] for r in train.where(F.col("action") == "purchase").groupBy("product_id").count()
           .orderBy(F.desc("count"), "product_id").limit(10).collect()]
    baseline = held.where(F.col("product_id").isin(top)).count()
    assert hits >= baseline
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.count_distinct("product_id").alias("d"))
    assert per_user.where("n > 10 OR n != d").count() == 0


def test_propensity_auc(spark, mid_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scored = A.run_purchase_propensity(spark, mid_dir)
    assert scored.where(F.col("session_start") < F.lit("2023-11-01").cast("timestamp")).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_purchase", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.75


def test_identity_clusters_use_history(spark, small_dir):
    out = A.run_customer_identity_clusters(spark, small_dir)
    assert out.where(F.col("cluster_size") < 2).count() == 0
    assert out.where(F.col("cluster_id") > F.col("id")).count() == 0
    customers = Landing(spark, small_dir).table("customers")
    assert out.join(customers.select("id").distinct(), "id", "left_anti").count() == 0


def test_approx_daily_users_within_five_percent(spark, mid_dir):
    from vendalake.plans import app_events as E
    ev = events_for_analysis(spark, mid_dir)
    approx = E.daily_activity(ev, approximate=True)
    exact = E.daily_activity(ev).withColumnRenamed("n_events", "exact_events")
    j = approx.join(exact, "event_date", "full_outer")
    assert j.count() == exact.count()
    bad = j.where(F.col("approx_users").isNull() | F.col("n_users").isNull()
                  | (F.col("n_events") != F.col("exact_events"))
                  | ((F.col("n_users") == 0) & (F.col("approx_users") != 0))
                  | (F.abs(F.col("approx_users") - F.col("n_users")) > 0.05 * F.col("n_users")))
    assert bad.count() == 0


def test_heavy_hitters_among_many_rare_products(spark):
    """Far more products than the sketch holds; only two reach one percent."""
    rare = F.col("id") + 10
    events = spark.range(400_000).select(F.when(F.col("id") % 50 == 0, 1).when(F.col("id") % 80 == 1, 2)
                                         .when(F.col("id") % 200 == 3, 3).when(F.col("id") % 9 == 4, None).otherwise(rare).alias("product_id"))
    exact = {row.product_id: row["count"] for row in events.where("product_id < 10").groupBy("product_id").count().collect()}
    found = {row.product_id: row.approx_events for row in A.heavy_hitters(events).collect()}
    assert set(found) == {1, 2} and all(abs(found[key] - exact[key]) <= 0.04 * exact[key] for key in found)
    assert A.heavy_hitters(events.limit(0)).collect() == []
