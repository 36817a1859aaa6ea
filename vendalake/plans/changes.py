"""Jobs over the change log: compaction, audits, history, replay and reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.operators.cdc import (deduplicate_changes, history_scd2, ignored_changes,
                                     latest_per_key, latest_ties, merge_changes, replay_batches,
                                     snapshot_diff, state_as_of)
from vendalake.operators.spread import deal_out
from vendalake.plans.pipeline import (Zones, change_filter_sql, snapshot_filter_sql, latest_change_sql,
                                      load_and_merge, preview, run_zones, strict_merge_sql, typed)
from vendalake.plans.reports import sales_by_category
from vendalake.sources.landing import (LANDING_TABLES, SOURCE_COLUMNS, Landing, is_change,
                                       is_snapshot, table_columns)
from vendalake.sources.tables import read_progress, read_table, record_progress, write_table

CUSTOMER_IMAGE = ["op", "name", "email", "sexo"]


def run_latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer id's latest change, the compaction that feeds every merge."""
    return latest_per_key(Landing(spark, data_dir).changes("customers"))


def run_ignored_changes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest customer changes the strict merge drops, with the reason."""
    landing = Landing(spark, data_dir)
    return ignored_changes(landing.snapshot("customers"), landing.changes("customers", keep_file=False))


def run_change_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids whose latest changes share a commit time but differ in content."""
    return latest_ties(Landing(spark, data_dir).changes("customers"), CUSTOMER_IMAGE)


def run_dedup_change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer change rows, with the first file that holds each."""
    changes = Landing(spark, data_dir).changes("customers")
    return deduplicate_changes(changes, table_columns("customers"))


def customers_at(log: DataFrame, moment: dt.datetime) -> DataFrame:
    """The customers table as it stood at ``moment`` (UTC), from snapshot and changes."""
    return state_as_of(log, F.lit(moment).cast("timestamp"))


def run_customers_as_of(spark: SparkSession, data_dir: str,
                        moment: dt.datetime = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The customers table as it stood at a past moment, from snapshot and changes."""
    log = Landing(spark, data_dir).table("customers").select(*table_columns("customers"))
    return customers_at(log, moment)


def run_customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of customers: one row per version with its validity interval."""
    log = Landing(spark, data_dir).table("customers").select(*table_columns("customers"))
    zones = run_zones(spark, "customer-history")
    path = f"{zones.processed}/customer_history"
    write_table(history_scd2(log, ["name", "email", "sexo"]), path)
    return read_table(spark, path)


def run_product_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert, update and delete rows that turn the product snapshot into the merged table."""
    landing = Landing(spark, data_dir)
    before = landing.snapshot("products")
    after = merge_changes(before, landing.changes("products", keep_file=False))
    return snapshot_diff(before, after, SOURCE_COLUMNS["products"][1:])


# --- replay of change files one batch at a time ------------------------------

def replay_change_files(changes: DataFrame, zones: Zones, table: str) -> DataFrame:
    """Apply the change files that are new, in file-name order, each as its own strict merge batch.

    All of them are folded into the table in one pass (see ``replay_batches``) and
    one new version. The last file is recorded with that version, so a rerun
    resumes after the last file that the table has, wherever the job stopped.
    """
    spark = changes.sparkSession
    progress = zones.progress(f"replay-{table}")
    applied = read_progress(spark, progress, zones.table(table))
    done = applied.agg(F.max("last_file")).first()[0] if applied is not None else None
    pending = changes if done is None else changes.where(F.col("file_name") > F.lit(done))
    last = pending.agg(F.max("file_name").alias("last_file")).first()[0]
    if last is not None:
        record_progress(spark.createDataFrame([(last,)], "last_file string"), progress, zones.table(table))
        per_file = deal_out(latest_per_key(typed(pending), ("id", "file_name")), "id")
        write_table(replay_batches(read_table(spark, zones.table(table)), per_file, compact=False), zones.table(table))
    return read_table(spark, zones.table(table))


def run_cdc_replay_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers rebuilt by merging each change file as its own batch, in file-name order, resumably."""
    from vendalake.plans.pipeline import full_load
    landing = Landing(spark, data_dir)
    zones = run_zones(spark, "replay-customers")
    full_load(landing.snapshot("customers"), zones, "customers")
    out = replay_change_files(landing.changes("customers"), zones, "customers")
    return out.select(*table_columns("customers"))


# --- reconciliation and reports on merged tables ----------------------------

def reconcile(landing: Landing) -> DataFrame:
    """Landing counts and strict-merge row counts per source table."""
    parts = []
    for table in LANDING_TABLES:
        rows = landing.table(table)
        snap, chg = is_snapshot(), is_change()
        counts = rows.agg(
            F.count(F.when(snap, F.lit(1))).alias("snapshot_rows"),
            F.count_distinct(F.when(snap, F.col("id"))).alias("snapshot_ids"),
            F.count(F.when(chg, F.lit(1))).alias("change_rows"),
            F.count_distinct(F.when(chg, F.col("file_name"))).alias("change_files"))
        merged = merge_changes(landing.snapshot(table), landing.changes(table, keep_file=False))
        merged_rows = merged.agg(F.count(F.lit(1)).alias("merged_rows"))
        parts.append(counts.withColumn("table_name", F.lit(table))
                     .join(merged_rows.withColumn("table_name", F.lit(table)), "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "snapshot_rows", "snapshot_ids", "change_rows", "change_files",
                      "merged_rows")


def run_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing and merged row counts per source table."""
    return reconcile(Landing(spark, data_dir))


def run_current_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by category on the merged (current) orders and products, published to the curated zone."""
    zones = run_zones(spark, "current-sales")
    orders = load_and_merge(spark, data_dir, "orders", zones=zones)
    products = load_and_merge(spark, data_dir, "products", zones=zones)
    report = sales_by_category(orders, products)
    write_table(report, zones.report("current_sales_by_category"))
    published = read_table(spark, zones.report("current_sales_by_category"))
    preview(published, "current_sales_by_category")
    return published.orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_last())


# --- reference SQL (DuckDB dialect) over the landing tables ------------------------

_CUSTOMER_COLS = table_columns("customers")

LATEST_CHANGE_PER_KEY_SQL = latest_change_sql("customer_landing", ["file_name", *_CUSTOMER_COLS], change_filter_sql())

IGNORED_CHANGES_AUDIT_SQL = f"""
WITH l AS ({latest_change_sql("customer_landing", _CUSTOMER_COLS, change_filter_sql())}),
t AS (SELECT DISTINCT id FROM customer_landing WHERE {snapshot_filter_sql()} AND id IS NOT NULL)
SELECT l.id, l.op, l.change_ts,
  CASE WHEN l.op IS NULL OR l.op NOT IN ('I', 'U', 'D') THEN 'unknown_op'
       WHEN l.op = 'I' AND t.id IS NOT NULL THEN 'insert_on_present'
       WHEN l.op = 'U' AND t.id IS NULL THEN 'update_on_absent'
       WHEN l.op = 'D' AND t.id IS NULL THEN 'delete_on_absent' END AS reason
FROM l LEFT JOIN t ON l.id = t.id
WHERE (l.op IS NULL OR l.op NOT IN ('I', 'U', 'D')) OR (l.op = 'I' AND t.id IS NOT NULL)
   OR (l.op IN ('U', 'D') AND t.id IS NULL)
"""

CHANGE_TIES_SQL = f"""
WITH c AS (SELECT * FROM customer_landing WHERE {change_filter_sql()} AND change_ts IS NOT NULL),
top AS (SELECT id, MAX(change_ts) AS change_ts FROM c GROUP BY id)
SELECT c.id, c.change_ts, COUNT(DISTINCT (c.op, c.name, c.email, c.sexo)) AS n_images, COUNT(*) AS n_rows
FROM c JOIN top ON c.id = top.id AND c.change_ts = top.change_ts
GROUP BY c.id, c.change_ts HAVING COUNT(DISTINCT (c.op, c.name, c.email, c.sexo)) >= 2
"""

DEDUP_CHANGE_ROWS_SQL = f"""
SELECT op, change_ts, id, name, email, sexo, MIN(file_name) AS first_file
FROM customer_landing WHERE {change_filter_sql()} GROUP BY ALL
"""

CUSTOMERS_AS_OF_SQL = f"""
SELECT * FROM ({latest_change_sql("customer_landing", _CUSTOMER_COLS,
                                  "op IN ('I', 'U', 'D') AND change_ts IS NOT NULL "
                                  "AND change_ts <= TIMESTAMPTZ '2023-07-01 00:00:00+00'")})
WHERE op <> 'D'
"""

CUSTOMER_HISTORY_SCD2_SQL = """
WITH k AS (
  SELECT id, change_ts, op, name, email, sexo FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id, change_ts ORDER BY op DESC NULLS LAST,
           name DESC NULLS LAST, email DESC NULLS LAST, sexo DESC NULLS LAST) AS rn
    FROM customer_landing WHERE op IN ('I', 'U', 'D') AND change_ts IS NOT NULL) WHERE rn = 1),
v AS (SELECT *, LEAD(change_ts) OVER (PARTITION BY id ORDER BY change_ts) AS valid_to FROM k)
SELECT id, name, email, sexo, change_ts AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM v WHERE op IN ('I', 'U')
"""

_PRODUCT_IMAGE = "id, name, category, price, estoque_id"
PRODUCT_SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT DISTINCT {_PRODUCT_IMAGE} FROM product_landing WHERE {snapshot_filter_sql()}),
b AS (SELECT DISTINCT {_PRODUCT_IMAGE} FROM ({strict_merge_sql("product_landing", table_columns("products"))})),
diff AS (SELECT id FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
         UNION SELECT id FROM (SELECT * FROM b EXCEPT SELECT * FROM a)),
ka AS (SELECT DISTINCT id FROM a), kb AS (SELECT DISTINCT id FROM b)
SELECT 'I' AS op, b.* FROM b WHERE b.id NOT IN (SELECT id FROM ka)
UNION ALL
SELECT 'U' AS op, b.* FROM b WHERE b.id IN (SELECT id FROM ka) AND b.id IN (SELECT id FROM diff)
UNION ALL
SELECT 'D', id, NULL, NULL, NULL, NULL FROM ka WHERE id NOT IN (SELECT id FROM kb)
"""

LOAD_RECONCILIATION_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name,
  COUNT(*) FILTER (WHERE {snapshot_filter_sql()}) AS snapshot_rows,
  COUNT(DISTINCT id) FILTER (WHERE {snapshot_filter_sql()}) AS snapshot_ids,
  COUNT(*) FILTER (WHERE {change_filter_sql()}) AS change_rows,
  COUNT(DISTINCT file_name) FILTER (WHERE {change_filter_sql()}) AS change_files,
  (SELECT COUNT(*) FROM ({strict_merge_sql(landing, table_columns(t))})) AS merged_rows
FROM {landing}""" for t, landing in LANDING_TABLES.items())

CURRENT_SALES_BY_CATEGORY_SQL = f"""
WITH o AS ({strict_merge_sql("order_landing", table_columns("orders"))}),
p AS ({strict_merge_sql("product_landing", table_columns("products"))})
SELECT p.category, CAST(SUM(o.total) AS DECIMAL(20,2)) AS total_sales
FROM o JOIN p ON o.product_id = p.id GROUP BY p.category
"""
