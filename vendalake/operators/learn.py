"""Learning operators: k-means segments, product recommendations, purchase propensity.

Training runs on Spark MLlib or plain DataFrame aggregates; only model
parameters (a few centres or coefficients) ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each column shifted to mean 0 and scaled to (population) standard deviation 1."""
    stats = df.agg(*[F.mean(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        sd = stats[f"s_{c}"] or 1.0
        out.append(((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(sd if sd > 0 else 1.0)).alias(c))
    return df.select(*[x for x in df.columns if x not in cols], *out)


def _nearest(features: list[str], centres: list[list[float]]) -> Column:
    dists = [sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(features)) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    pick = None
    for k in range(len(dists) - 1, -1, -1):
        pick = F.when(dists[k] == best, F.lit(k)) if pick is None else F.when(dists[k] == best, F.lit(k)).otherwise(pick)
    return pick


def kmeans_fixed_point(df: DataFrame, features: list[str], k: int = 4, seed: int = 7) -> DataFrame:
    """Assign ``segment`` (0..k-1) so that every row is nearest to its own segment's mean.

    MLlib runs k-means|| and Lloyd iterations until its centres stop moving;
    our own rounds then confirm (or reach) the fixed point. Each round is one
    grouped aggregate over the (checkpointed) rows that computes, for the
    assignment to the current centres, the new means and how many rows changed
    segment since the previous centres. Only k centres travel to the driver.
    Means come from fixed-point sums, which do not depend on the order of tasks,
    so the rounds settle and need no limit.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    rows = df.checkpoint()
    vec = VectorAssembler(inputCols=features, outputCol="_features").transform(rows)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="_features").fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    previous = None
    while True:
        seg = _nearest(features, centres)
        moved = (seg != _nearest(features, previous)).cast("long") if previous else F.lit(1)
        stats = rows.groupBy(seg.alias("_s")).agg(
            *[(F.sum(F.col(f).cast("decimal(28,12)")).cast("double") / F.count(f)).alias(f) for f in features], F.sum(moved).alias("_moved")).collect()
        if previous is not None and sum(r["_moved"] for r in stats) == 0:
            break
        by_seg = {r["_s"]: [r[f] for f in features] for r in stats}
        previous, centres = centres, [by_seg.get(i, centres[i]) for i in range(len(centres))]
    return rows.withColumn("segment", _nearest(features, centres).cast("int"))


# --- recommendations ---------------------------------------------------------------

INTEREST_WEIGHTS = {"view_page": 1.0, "click_link": 1.0, "add_to_cart": 4.0, "remove_from_cart": -1.0,
                    "checkout": 4.0}


def recommend(events: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Top-k unbought catalog products per user: own interest first, then popularity.

    ``events`` has user_id, product_id, action (catalog products only). A
    product's score is the user's own interest in it (weighted views, clicks,
    cart and checkout events) plus its popularity in [0, 1) (purchase share).
    Candidates are the products the user touched plus, for each user, the
    first k + b most popular products, b being the number of products the user
    bought, which always holds the best k unbought popular ones. No user is
    paired with the whole catalog.
    """
    a = F.col("action")
    bought = events.where(a == "purchase").select("user_id", "product_id").distinct()
    w = F.lit(0.0)
    for action, weight in INTEREST_WEIGHTS.items():
        w = F.when(a == action, F.lit(weight)).otherwise(w)
    interest = (events.where(a != "purchase").groupBy("user_id", "product_id")
                .agg(F.sum(w).alias("interest")))
    pop = (catalog.select(F.col("id").alias("product_id")).distinct()
           .join(events.where(a == "purchase").groupBy("product_id").agg(F.count(F.lit(1)).alias("n")),
                 "product_id", "left").fillna(0, ["n"]))
    total = pop.agg(F.sum("n")).first()[0] or 0
    pop = pop.withColumn("popularity", F.col("n") / F.lit(float(total + 1)))
    ranked_pop = pop.withColumn("pop_rank", F.row_number().over(
        Window.orderBy(F.col("n").desc(), F.col("product_id").asc())))
    users = events.select("user_id").distinct()
    n_bought = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("b"))
    reach = (users.join(n_bought, "user_id", "left").fillna(0, ["b"])
             .select("user_id", F.explode(F.sequence(F.lit(1), F.col("b") + F.lit(k))).alias("pop_rank")))
    popular = reach.join(ranked_pop.select("pop_rank", "product_id"), "pop_rank").select("user_id", "product_id")
    cand = (interest.select("user_id", "product_id").unionByName(popular).distinct()
            .join(bought, ["user_id", "product_id"], "left_anti")
            .join(interest, ["user_id", "product_id"], "left")
            .join(pop.select("product_id", "popularity"), "product_id"))
    score = F.greatest(F.coalesce(F.col("interest"), F.lit(0.0)), F.lit(0.0)) + F.col("popularity")
    scored = cand.withColumn("score", score)
    wr = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("product_id").asc())
    return (scored.withColumn("rank", F.row_number().over(wr)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "product_id", "score"))


# --- purchase propensity -----------------------------------------------------------

SESSION_FEATURES = ["n_events", "n_views", "n_clicks", "n_adds", "n_removes", "n_checkouts",
                    "n_products", "duration_min", "cart_value", "has_checkout", "has_add"]


def session_features(tagged: DataFrame) -> DataFrame:
    """Per session: label (any purchase) and features from its non-purchase events."""
    a = F.col("action")
    nb = tagged.where(a.isNull() | (a != "purchase"))
    value = F.when(a == "add_to_cart", F.coalesce(F.col("price") * F.col("quantity").cast("double"), F.lit(0.0)))
    feats = nb.groupBy("user_id", "session_start").agg(
        F.count(F.lit(1)).cast("double").alias("n_events"),
        F.count(F.when(a == "view_page", 1)).cast("double").alias("n_views"),
        F.count(F.when(a == "click_link", 1)).cast("double").alias("n_clicks"),
        F.count(F.when(a == "add_to_cart", 1)).cast("double").alias("n_adds"),
        F.count(F.when(a == "remove_from_cart", 1)).cast("double").alias("n_removes"),
        F.count(F.when(a == "checkout", 1)).cast("double").alias("n_checkouts"),
        F.count_distinct("product_id").cast("double").alias("n_products"),
        ((F.max("t") - F.min("t")) / F.lit(60.0)).alias("duration_min"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("cart_value"))
    feats = (feats.withColumn("has_checkout", (F.col("n_checkouts") > 0).cast("double"))
             .withColumn("has_add", (F.col("n_adds") > 0).cast("double")))
    labels = tagged.groupBy("user_id", "session_start").agg(
        F.max((a == "purchase").cast("int")).alias("label"))
    return labels.join(feats, ["user_id", "session_start"], "left").fillna(0.0, SESSION_FEATURES) \
        .withColumn("label", F.coalesce(F.col("label"), F.lit(0)).cast("int"))


def propensity_scores(features: DataFrame, train_before: Column) -> DataFrame:
    """Fit logistic regression on sessions before the cut, score the others."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array
    x = (features.withColumn("_log_value", F.log1p("cart_value"))
         .withColumn("_log_events", F.log1p("n_events")).checkpoint())
    cols = SESSION_FEATURES + ["_log_value", "_log_events"]
    train = x.where(train_before)
    score = x.where(~train_before)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="_raw"),
                            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
                            LogisticRegression(featuresCol="_x", labelCol="label", regParam=0.01,
                                               maxIter=100, probabilityCol="_prob")])
    model = pipe.fit(train.withColumn("label", F.col("label").cast("double")))
    out = model.transform(score)
    return out.select("user_id", "session_start", "label",
                      vector_to_array("_prob").getItem(1).alias("p_purchase"))
