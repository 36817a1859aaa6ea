"""Jobs over mobile-app events: ingest, flatten, serialise and analyse visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalake.operators.numbering import consecutive_ids
from vendalake.operators.sessions import assign_sessions
from vendalake.plans.pipeline import Zones, run_zones
from vendalake.sources.events import (EVENT_TYPE, FIRST_SECOND, LAST_SECOND, MILLIS_THRESHOLD, USER_TYPE,
                                      body_variant, distinct_events, event_micros, event_seconds, is_valid_event,
                                      nest_flat, parse_body, split_objects)
from vendalake.sources.landing import Landing
from vendalake.sources.objects import read_objects, write_objects
from vendalake.sources.tables import read_table, write_table

_DAY = 86400

#: What analyses read of an event, by column name.
ANALYSIS_FIELDS = {"user_id": "user.id", "state": "user.state", "t": "event.timestamp", "page": "event.page",
                   "action": "event.action", "product_id": "event.product_id", "quantity": "event.quantity", "price": "event.price"}


def ingest(raw: DataFrame, zones: Zones) -> DataFrame:
    """Write valid typed events to the processed events table and invalid ones to quarantine."""
    valid, invalid = split_objects(raw)
    write_table(invalid, zones.quarantine("app_events"))
    write_table(valid, zones.table("app_events"))
    return read_table(raw.sparkSession, zones.table("app_events"))


def run_ingest_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded event objects into the typed events table; quarantine invalid ones."""
    return ingest(Landing(spark, data_dir).events(), run_zones(spark, "ingest-events"))


def _valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = split_objects(Landing(spark, data_dir).events())
    return valid


def flatten(events: DataFrame) -> DataFrame:
    """One flat row per event: user_<field>, the event fields, and event_time."""
    user = [F.col(f"user.{f.name}").alias(f"user_{f.name}") for f in USER_TYPE.fields]
    event = [F.col(f"event.{f.name}").alias(f.name) for f in EVENT_TYPE.fields]
    out = events.select("file_name", *user, *event)
    cols = out.columns
    i = cols.index("timestamp") + 1
    return out.withColumn("event_time", F.timestamp_micros(event_micros("timestamp"))).select(
        *cols[:i], "event_time", *cols[i:])


def run_flatten_app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per valid event for SQL users, with the event time as a timestamp."""
    return flatten(_valid_events(spark, data_dir))


def nest_rows(flat: DataFrame) -> DataFrame:
    """Flat event rows as nested events. Their time becomes whole epoch seconds, whatever unit the app sent."""
    return nest_flat(flat.withColumn("timestamp", F.unix_seconds("event_time")))


def run_nest_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the flat event rows again, as the app writes them."""
    return nest_rows(run_flatten_app_events(spark, data_dir))


def to_json_lines(events: DataFrame) -> DataFrame:
    """Each event as one line of JSON text; null fields and a null user are left out."""
    return events.select("file_name", F.to_json(F.struct("user", "event")).alias("json"))


def run_event_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event serialised back to one line of JSON text."""
    return to_json_lines(_valid_events(spark, data_dir))


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_stamp(seconds: Column) -> Column:
    """``dd_MM_yyyy_HH_mm_ss`` of epoch seconds in UTC, independent of the session zone."""
    day = F.date_from_unix_date(F.floor(seconds / F.lit(_DAY)).cast("int"))
    rest = F.pmod(seconds, F.lit(_DAY))
    clock = F.concat_ws("_", _two(F.floor(rest / 3600)), _two(F.floor(F.pmod(rest, F.lit(3600)) / 60)),
                        _two(F.pmod(rest, F.lit(60))))
    date = F.concat_ws("_", _two(F.dayofmonth(day)), _two(F.month(day)), F.lpad(F.year(day).cast("string"), 4, "0"))
    return F.concat_ws("_", date, clock)


def named_events(events: DataFrame, prefix: str = "evento") -> DataFrame:
    """Events with ``event_name``: ``<prefix><n>_<dd_MM_yyyy_HH_mm_ss>.json``, numbered by time then file name."""
    keyed = events.withColumn("_us", event_micros("event.timestamp"))
    numbered = consecutive_ids(keyed, [F.col("_us").asc_nulls_last(), F.col("file_name").asc()], F.lit(0))
    seconds = (F.col("_us") - F.pmod("_us", F.lit(1_000_000))) / 1_000_000
    stamp = F.when(F.col("_us").isNull(), F.lit("unknown")).otherwise(utc_stamp(seconds.cast("bigint")))
    name = F.concat(F.lit(prefix), F.col("new_id").cast("string"), F.lit("_"), stamp, F.lit(".json"))
    return numbered.select(*events.columns, name.alias("event_name"))


def object_names(events: DataFrame, prefix: str = "evento") -> DataFrame:
    """The name under which each event is written back, by the object that it came from."""
    return (named_events(events.select("file_name", F.struct("event.timestamp").alias("event")), prefix)
            .select(F.col("file_name").alias("source_file"), "event_name"))


def run_event_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object name for writing each event back, numbered by event time then source object."""
    return object_names(_valid_events(spark, data_dir))


def write_event_objects(events: DataFrame, path: str) -> DataFrame:
    """Write each event as a JSON object of its own, named by time, and read the objects back."""
    named = named_events(events).select(F.col("event_name").alias("name"),
                                        F.to_json(F.struct("user", "event")).alias("content"))
    folder = write_objects(named, path)
    back = read_objects(named, folder).select(F.col("name").alias("object_name"), parse_body("content").alias("_p"))
    return back.select("object_name", "_p.user", "_p.event")


def run_write_event_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ingested event written to the raw zone as its own named JSON object, as read back."""
    zones = run_zones(spark, "event-objects")
    return write_event_objects(_valid_events(spark, data_dir), f"{zones.raw}/mobile/events")


# --- feed quality ------------------------------------------------------------

QUALITY_ISSUES = ["invalid", "null_user", "missing_price", "quantity_not_number", "ms_timestamp",
                  "zero_coordinates", "late_arrival", "duplicate_body"]


def _absent(v: Column, path: str) -> Column:
    got = F.try_variant_get(v, path, "variant")
    return got.isNull() | F.is_variant_null(got)


def feed_quality(raw: DataFrame) -> DataFrame:
    """Distinct objects per data-quality issue (zero counts included)."""
    objs = raw.dropDuplicates(["file_name"]).withColumn("_v", body_variant("body"))
    objs = objs.withColumn("_valid", is_valid_event("body"))
    copies = (objs.where("_valid").groupBy("body").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).select("body", F.lit(True).alias("_dup")))
    o = objs.join(copies, "body", "left").withColumn("_p", F.from_json("body", "struct<user:struct<latitude:double,longitude:double>,event:struct<timestamp:bigint>>"))
    v = F.col("_v")
    qty = F.try_variant_get(v, "$.event.quantity", "variant")
    qty_is_number = F.schema_of_variant(qty).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    ts = F.col("_p.event.timestamp")
    late_us = F.unix_micros("landed_at") - ts * F.lit(1_000_000)
    valid = F.col("_valid")
    conds = {
        "invalid": ~valid,
        "null_user": valid & _absent(v, "$.user"),
        "missing_price": valid & _absent(v, "$.event.price"),
        "quantity_not_number": valid & ~_absent(v, "$.event.quantity") & ~qty_is_number,
        "ms_timestamp": valid & (ts >= F.lit(MILLIS_THRESHOLD)),
        "zero_coordinates": valid & (F.col("_p.user.latitude") == 0) & (F.col("_p.user.longitude") == 0),
        "late_arrival": valid & (ts < F.lit(MILLIS_THRESHOLD)) & (late_us > F.lit(3_600_000_000)),
        "duplicate_body": valid & F.coalesce(F.col("_dup"), F.lit(False)),
    }
    # Rows are already one per file name, so plain counts are distinct-object counts.
    counts = o.agg(*[F.count(F.when(c, F.lit(1))).alias(k) for k, c in conds.items()])
    pairs = ", ".join(f"'{k}', `{k}`" for k in QUALITY_ISSUES)
    return counts.selectExpr(f"stack({len(QUALITY_ISSUES)}, {pairs}) AS (issue, n_objects)")


def run_event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded objects per data-quality issue, zero counts included."""
    return feed_quality(Landing(spark, data_dir).events())


# --- activity ------------------------------------------------------------------

def events_for_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid events, flattened to the columns the analyses use."""
    return distinct_events(Landing(spark, data_dir).events(), ANALYSIS_FIELDS)


def _event_date(t: Column) -> Column:
    return F.date_from_unix_date(F.floor(t / F.lit(_DAY)).cast("int"))


def daily_activity(events: DataFrame, approximate: bool = False) -> DataFrame:
    """Distinct users (exact, or HyperLogLog within about 1%) and events per UTC day."""
    users = (F.approx_count_distinct("user_id", rsd=0.01).cast("double").alias("approx_users")
             if approximate else F.count_distinct("user_id").alias("n_users"))
    seconds = event_micros("t") / 1_000_000
    out = (events.where(seconds.isNotNull()).groupBy(_event_date(seconds).alias("event_date"))
           .agg(users, F.count(F.lit(1)).alias("n_events")))
    return out


def run_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active app users and events per UTC day."""
    return daily_activity(distinct_events(Landing(spark, data_dir).events(), {"user_id": "user.id", "t": "event.timestamp"}))


def run_approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active users per UTC day (HyperLogLog), exact event counts."""
    return daily_activity(events_for_analysis(spark, data_dir), approximate=True).select(
        "event_date", "approx_users", "n_events")


def _purchase_value() -> Column:
    return F.when(F.col("price").isNotNull() & F.col("quantity").isNotNull(),
                  F.col("price") * F.col("quantity").cast("double"))


def conversion_by_product(events: DataFrame) -> DataFrame:
    a, p = F.col("action"), F.col("page")
    views = F.count(F.when((p == "product_details") & a.isin("view_page", "click_link"), 1))
    out = (events.where(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(views.alias("n_views"), F.count(F.when(a == "add_to_cart", 1)).alias("n_adds"),
                F.count(F.when(a == "purchase", 1)).alias("n_purchases")))
    return out.withColumn("conversion", F.when(F.col("n_views") > 0,
                                               F.col("n_purchases") / F.col("n_views")))


def run_product_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, cart additions, purchases and view-to-purchase conversion per product."""
    return conversion_by_product(events_for_analysis(spark, data_dir))


def revenue_by_state(events: DataFrame) -> DataFrame:
    buys = events.where(F.col("action") == "purchase")
    out = buys.groupBy("state").agg(F.sum(_purchase_value()).alias("revenue"),
                                    F.count(F.lit(1)).alias("n_purchases"),
                                    F.count_distinct("user_id").alias("n_buyers"))
    return out.orderBy(F.col("revenue").desc_nulls_last(), F.col("state").asc_nulls_last())


def run_event_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """App purchase revenue, purchases and buyers per user state, highest revenue first."""
    return revenue_by_state(events_for_analysis(spark, data_dir))


def unknown_products(events: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    ids = catalog_ids.select(F.col("id").alias("product_id")).where(F.col("product_id").isNotNull())
    out = (events.where(F.col("product_id").isNotNull()).join(ids, "product_id", "left_anti")
           .groupBy("product_id").agg(F.count(F.lit(1)).alias("n_events"),
                                      F.min(event_micros("t")).alias("_lo"), F.max(event_micros("t")).alias("_hi")))
    return out.select("product_id", "n_events", F.timestamp_micros("_lo").alias("first_seen"),
                      F.timestamp_micros("_hi").alias("last_seen"))


def run_unknown_event_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids named by app events but missing from the catalog, with first and last sightings."""
    catalog = Landing(spark, data_dir).table("products").select("id")
    return unknown_products(events_for_analysis(spark, data_dir), catalog)


# --- visits --------------------------------------------------------------------

def session_events(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Events with a user and a time, each tagged with its session_start (epoch seconds)."""
    usable = events.where(F.col("user_id").isNotNull() & event_seconds("t").isNotNull())
    return assign_sessions(usable, gap_seconds=gap_seconds)


def sessions(tagged: DataFrame) -> DataFrame:
    """One row per session: start, end, events, purchases and purchase revenue."""
    buy = F.col("action") == "purchase"
    out = tagged.groupBy("user_id", "session_start").agg(
        F.max("t").alias("_end"), F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(buy, 1)).alias("n_purchases"),
        F.sum(F.when(buy, _purchase_value())).alias("revenue"))
    return out.select("user_id", event_seconds("session_start").alias("session_start"),
                      event_seconds("_end").alias("session_end"), "n_events", "n_purchases", "revenue")


def run_event_sessions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per app user (30-minute inactivity rule) computed in one batch."""
    return sessions(session_events(events_for_analysis(spark, data_dir)))


_VISIT = ["user_id", "session_start"]


def _first_in_visit(cond: Column) -> Column:
    """First time in the event's visit at which ``cond`` holds. All of these share one shuffle and one sort."""
    return F.min(F.when(cond, F.col("t"))).over(Window.partitionBy(*_VISIT))


def funnel(tagged: DataFrame) -> DataFrame:
    """Sessions reaching visit, add_to_cart, checkout (after the first add), purchase (after that)."""
    a, t = F.col("action"), F.col("t")
    x = tagged.select(*_VISIT, "t", "action").withColumn("_add", _first_in_visit(a == "add_to_cart"))
    x = x.withColumn("_checkout", _first_in_visit((a == "checkout") & (t >= F.col("_add"))))
    x = x.withColumn("_buy", _first_in_visit((a == "purchase") & (t >= F.col("_checkout"))))
    per = x.groupBy("user_id", "session_start").agg(
        F.max(F.col("_add").isNotNull().cast("int")).alias("s2"),
        F.max(F.col("_checkout").isNotNull().cast("int")).alias("s3"),
        F.max(F.col("_buy").isNotNull().cast("int")).alias("s4"))
    totals = per.agg(F.count(F.lit(1)).alias("visit"), F.sum("s2").alias("add_to_cart"),
                     F.sum("s3").alias("checkout"), F.sum("s4").alias("purchase"))
    out = totals.selectExpr("stack(4, 1, 'visit', visit, 2, 'add_to_cart', add_to_cart, "
                            "3, 'checkout', checkout, 4, 'purchase', purchase) AS (step, step_name, n_sessions)")
    return out.select(F.col("step").cast("int"), "step_name",
                      F.coalesce(F.col("n_sessions"), F.lit(0)).cast("bigint").alias("n_sessions"))


def run_page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits reaching cart, checkout (after the first cart addition) and purchase (after that)."""
    return funnel(session_events(events_for_analysis(spark, data_dir)))


def abandoned_carts(tagged: DataFrame) -> DataFrame:
    """Sessions with a cart addition and no purchase at or after the first one."""
    add = F.col("action") == "add_to_cart"
    x = tagged.withColumn("_add", _first_in_visit(add))
    x = x.withColumn("_buy", _first_in_visit((F.col("action") == "purchase") & (F.col("t") >= F.col("_add"))))
    per = x.where(F.col("_add").isNotNull() & F.col("_buy").isNull()).groupBy("user_id", "session_start").agg(
        F.count(F.when(add, 1)).alias("n_cart_adds"),
        F.sum(F.when(add, _purchase_value())).alias("cart_value"))
    return per.select("user_id", event_seconds("session_start").alias("session_start"),
                      "n_cart_adds", "cart_value")


def run_cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with a cart addition and no purchase afterwards, with the abandoned cart value."""
    return abandoned_carts(session_events(events_for_analysis(spark, data_dir)))


def _month_index(t: Column) -> Column:
    d = _event_date(t)
    return F.year(d) * 12 + F.month(d) - 1


def cohort_retention(events: DataFrame) -> DataFrame:
    """Share of each first-activity month's users active k months later."""
    e = events.where(F.col("user_id").isNotNull() & F.col("t").isNotNull())
    active = e.select("user_id", _month_index(F.col("t")).alias("m")).distinct()
    first = active.groupBy("user_id").agg(F.min("m").alias("cohort"))
    j = active.join(first, "user_id").withColumn("month_offset", (F.col("m") - F.col("cohort")).cast("int"))
    counts = j.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("n_users"))
    size = counts.where(F.col("month_offset") == 0).select("cohort", F.col("n_users").alias("_size"))
    out = counts.join(size, "cohort")
    month = F.make_date((F.col("cohort") / 12).cast("int"), (F.pmod(F.col("cohort"), F.lit(12)) + 1).cast("int"), F.lit(1))
    return out.select(month.alias("cohort_month"), "month_offset", "n_users",
                      (F.col("n_users") / F.col("_size")).alias("retention"))


def run_monthly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-activity month's users active again k months later."""
    return cohort_retention(events_for_analysis(spark, data_dir))


# --- reference SQL (DuckDB dialect) over app_event_json ----------------------------


def _json_field(path: str, kind: str) -> str:
    """A typed JSON field: null when missing, null or of another JSON type."""
    types = {"bigint": "('BIGINT', 'UBIGINT')", "double": "('BIGINT', 'UBIGINT', 'DOUBLE')",
             "varchar": "('VARCHAR')"}[kind]
    getter = f"json_extract_string(body, '{path}')" if kind == "varchar" else \
        f"CAST(json_extract(body, '{path}') AS {kind.upper()})"
    return f"CASE WHEN json_type(body, '{path}') IN {types} THEN {getter} END"


EVENTS_SQL = f"""
SELECT {_json_field('$.user.id', 'bigint')} AS user_id, {_json_field('$.user.state', 'varchar')} AS state,
       {_json_field('$.event.timestamp', 'bigint')} AS t, {_json_field('$.event.page', 'varchar')} AS page,
       {_json_field('$.event.action', 'varchar')} AS action,
       {_json_field('$.event.product_id', 'bigint')} AS product_id,
       {_json_field('$.event.quantity', 'bigint')} AS quantity, {_json_field('$.event.price', 'double')} AS price
FROM (SELECT DISTINCT body FROM app_event_json)
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.event') = 'OBJECT'
"""

def _event_time_sql(t: str) -> str:
    """Event time of epoch seconds, or of milliseconds from 100,000,000,000 on; null outside the years 1 to 9999."""
    return (f"CASE WHEN {t} BETWEEN {FIRST_SECOND} AND {MILLIS_THRESHOLD - 1} THEN make_timestamptz({t} * 1000000) "
            f"WHEN {t} BETWEEN {MILLIS_THRESHOLD} AND {LAST_SECOND}999 THEN make_timestamptz({t} * 1000) END")


DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST({_event_time_sql('t')} AS DATE) AS event_date, COUNT(DISTINCT user_id) AS n_users, COUNT(*) AS n_events
FROM ({EVENTS_SQL}) GROUP BY 1 HAVING event_date IS NOT NULL
"""

PRODUCT_CONVERSION_RATES_SQL = f"""
SELECT product_id,
       COUNT(*) FILTER (WHERE page = 'product_details' AND action IN ('view_page', 'click_link')) AS n_views,
       COUNT(*) FILTER (WHERE action = 'add_to_cart') AS n_adds,
       COUNT(*) FILTER (WHERE action = 'purchase') AS n_purchases,
       CAST(COUNT(*) FILTER (WHERE action = 'purchase') AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE page = 'product_details' AND action IN ('view_page', 'click_link')), 0)
         AS conversion
FROM ({EVENTS_SQL}) WHERE product_id IS NOT NULL GROUP BY product_id
"""

EVENT_REVENUE_BY_STATE_SQL = f"""
SELECT state, SUM(price * quantity) AS revenue, COUNT(*) AS n_purchases, COUNT(DISTINCT user_id) AS n_buyers
FROM ({EVENTS_SQL}) WHERE action = 'purchase' GROUP BY state
"""

EVENT_SESSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND t IS NOT NULL),
g AS (SELECT *, CASE WHEN t - LAG(t) OVER (PARTITION BY user_id ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS new_s
      FROM e),
s AS (SELECT *, SUM(new_s) OVER (PARTITION BY user_id ORDER BY t, new_s DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, to_timestamp(MIN(t)) AS session_start, to_timestamp(MAX(t)) AS session_end,
       COUNT(*) AS n_events, COUNT(*) FILTER (WHERE action = 'purchase') AS n_purchases,
       SUM(price * quantity) FILTER (WHERE action = 'purchase') AS revenue
FROM s GROUP BY user_id, sid
"""

_USER_FIELDS = [("id", "bigint"), ("name", "varchar"), ("sex", "varchar"), ("address", "varchar"),
                ("ip", "varchar"), ("state", "varchar"), ("latitude", "double"), ("longitude", "double")]
_EVENT_FIELDS = [("timestamp", "bigint"), ("page", "varchar"), ("action", "varchar"), ("product_id", "bigint"),
                 ("quantity", "bigint"), ("estoque_id", "bigint"), ("price", "double"),
                 ("estoque_id_number", "bigint")]

FLATTEN_APP_EVENTS_SQL = f"""
SELECT file_name,
       {', '.join(f"{_json_field('$.user.' + n, k)} AS user_{n}" for n, k in _USER_FIELDS)},
       {_json_field('$.event.timestamp', 'bigint')} AS timestamp,
       {_event_time_sql(_json_field('$.event.timestamp', 'bigint'))} AS event_time,
       {', '.join(f"{_json_field('$.event.' + n, k)} AS {n}" for n, k in _EVENT_FIELDS[1:])}
FROM (SELECT DISTINCT file_name, body FROM app_event_json)
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.event') = 'OBJECT'
"""

UNKNOWN_EVENT_PRODUCTS_SQL = f"""
SELECT product_id, COUNT(*) AS n_events, MIN({_event_time_sql('t')}) AS first_seen, MAX({_event_time_sql('t')}) AS last_seen
FROM ({EVENTS_SQL}) WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT id FROM product_landing WHERE id IS NOT NULL)
GROUP BY product_id
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', CAST(to_timestamp(t) AS DATE)) AS m
           FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND t IS NOT NULL),
f AS (SELECT user_id, MIN(m) AS cohort FROM a GROUP BY user_id),
c AS (SELECT f.cohort, CAST(date_diff('month', f.cohort, a.m) AS INTEGER) AS month_offset, COUNT(*) AS n_users
      FROM a JOIN f USING (user_id) GROUP BY ALL)
SELECT CAST(c.cohort AS DATE) AS cohort_month, c.month_offset, c.n_users,
       c.n_users / s.n_users AS retention
FROM c JOIN c AS s ON s.cohort = c.cohort AND s.month_offset = 0
"""

_SESSION_EVENTS_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL AND t IS NOT NULL),
g AS (SELECT *, CASE WHEN t - LAG(t) OVER (PARTITION BY user_id ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS new_s
      FROM e)
SELECT *, SUM(new_s) OVER (PARTITION BY user_id ORDER BY t, new_s DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
"""

PAGE_FUNNEL_SQL = f"""
WITH s AS ({_SESSION_EVENTS_SQL}),
a AS (SELECT user_id, sid, MIN(t) FILTER (WHERE action = 'add_to_cart') AS fa FROM s GROUP BY ALL),
c AS (SELECT s.user_id, s.sid, a.fa, MIN(s.t) FILTER (WHERE s.action = 'checkout' AND s.t >= a.fa) AS fc
      FROM s JOIN a USING (user_id, sid) GROUP BY ALL),
p AS (SELECT c.user_id, c.sid, c.fa, c.fc, COUNT(*) FILTER (WHERE s.action = 'purchase' AND s.t >= c.fc) AS np
      FROM s JOIN c USING (user_id, sid) GROUP BY ALL)
SELECT * FROM (VALUES (1, 'visit'), (2, 'add_to_cart'), (3, 'checkout'), (4, 'purchase')) AS k(step, step_name)
JOIN (SELECT COUNT(*) AS n1, COUNT(fa) AS n2, COUNT(fc) AS n3, COUNT(*) FILTER (WHERE np > 0) AS n4 FROM p) ON TRUE
"""
PAGE_FUNNEL_SQL = f"""
SELECT CAST(step AS INTEGER) AS step, step_name,
       CASE step WHEN 1 THEN n1 WHEN 2 THEN n2 WHEN 3 THEN n3 ELSE n4 END AS n_sessions
FROM ({PAGE_FUNNEL_SQL})
"""

CART_ABANDONMENT_SQL = f"""
WITH s AS ({_SESSION_EVENTS_SQL}),
a AS (SELECT user_id, sid, MIN(t) AS session_start, MIN(t) FILTER (WHERE action = 'add_to_cart') AS fa
      FROM s GROUP BY ALL)
SELECT a.user_id, to_timestamp(a.session_start) AS session_start,
       COUNT(*) FILTER (WHERE s.action = 'add_to_cart') AS n_cart_adds,
       SUM(s.price * s.quantity) FILTER (WHERE s.action = 'add_to_cart') AS cart_value
FROM a JOIN s USING (user_id, sid)
WHERE a.fa IS NOT NULL
GROUP BY a.user_id, a.sid, a.session_start, a.fa
HAVING COUNT(*) FILTER (WHERE s.action = 'purchase' AND s.t >= a.fa) = 0
"""
