"""Zone-to-zone jobs: full load, change staging and merge, publishing.

Zones are three root folders: raw (landed objects), processed (current tables)
and curated (published results). Tables inside them are versioned Parquet
folders (see ``vendalake.sources.tables``), so replacing a table never disturbs
a reader and a failed write leaves the previous version in place.
"""

from __future__ import annotations

import logging
import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendalake.operators.cdc import latest_per_key, merge_changes
from vendalake.session import new_run_folder
from vendalake.sources.landing import Landing, table_columns
from vendalake.sources.tables import (current_location, read_progress, read_table, record_progress, table_exists,
                                      write_table)

log = logging.getLogger(__name__)

# Declared types of the processed tables (source types plus replication columns).
TABLE_TYPES = {
    "op": T.StringType(), "change_ts": T.TimestampType(), "id": T.LongType(),
    "name": T.StringType(), "email": T.StringType(), "sexo": T.StringType(),
    "category": T.StringType(), "price": T.DecimalType(10, 2), "estoque_id": T.StringType(),
    "customer_id": T.LongType(), "product_id": T.LongType(), "quantity": T.IntegerType(),
    "total": T.DecimalType(10, 2), "status": T.StringType(), "setor": T.StringType(),
    "file_name": T.StringType(),
}


def typed(df: DataFrame) -> DataFrame:
    """Cast known columns to their declared types; other columns pass through."""
    return df.select(*[F.col(c).cast(TABLE_TYPES[c]).alias(c) if c in TABLE_TYPES else F.col(c)
                       for c in df.columns])


@dataclass(frozen=True)
class Zones:
    raw: str
    processed: str
    curated: str

    @classmethod
    def under(cls, root: str) -> "Zones":
        root = root.rstrip("/")
        return cls(f"{root}/raw", f"{root}/processed", f"{root}/curated")

    def table(self, table: str) -> str:
        return f"{self.processed}/{table}"

    def staging(self, table: str) -> str:
        return f"{self.processed}/updates/{table}"

    def quarantine(self, name: str) -> str:
        return f"{self.processed}/quarantine/{name}"

    def quality(self, name: str) -> str:
        return f"{self.processed}/quality/{name}"

    def report(self, name: str) -> str:
        return f"{self.curated}/{name}"

    def progress(self, name: str) -> str:
        return f"{self.processed}/_progress/{name}"


def run_zones(spark: SparkSession, label: str) -> Zones:
    """Fresh zones for one run, under the session's checkpoint folder."""
    return Zones.under(new_run_folder(spark, label))


def preview(df: DataFrame, label: str, n: int = 5) -> None:
    """Show a table's schema and first rows on standard error (one small job)."""
    print(f"{label}: {df.schema.simpleString()}", *map(tuple, df.limit(n).collect()), sep="\n  ", file=sys.stderr)


def full_load(snapshot: DataFrame, zones: Zones, table: str) -> DataFrame:
    """Replace a processed table by the snapshot rows, merging schemas, and read it back."""
    spark = snapshot.sparkSession
    preview(snapshot, f"raw {table}")
    write_table(typed(snapshot), zones.table(table), mode="overwrite", schema_policy="merge")
    stored = read_table(spark, zones.table(table))
    preview(stored, f"processed {table}")
    return stored


def stage_changes(changes: DataFrame, zones: Zones, table: str) -> DataFrame:
    """Overwrite the staging table with a change batch; its schema replaces the old one."""
    write_table(typed(changes), zones.staging(table), mode="overwrite", schema_policy="replace")
    return read_table(changes.sparkSession, zones.staging(table))


def apply_changes(changes: DataFrame, zones: Zones, table: str, mode: str = "strict",
                  stage: bool = True) -> DataFrame:
    """Merge a change batch into a processed table and replace it once complete."""
    spark = changes.sparkSession
    target = read_table(spark, zones.table(table))
    preview(target, f"{table} before merge")
    batch = stage_changes(changes, zones, table) if stage else changes
    # Compact once (one row per changed key) and cut the lineage: both merge
    # branches read the compacted batch.
    latest = latest_per_key(batch.drop("file_name")).checkpoint()
    merged = merge_changes(target, latest, mode=mode, compact=False)
    write_table(merged, zones.table(table), mode="overwrite", schema_policy="merge")
    result = read_table(spark, zones.table(table))
    preview(result, f"{table} after merge")
    return result


def load_and_merge(spark: SparkSession, data_dir: str, table: str, mode: str = "strict",
                   zones: Zones | None = None) -> DataFrame:
    """Full load of ``table`` if it is missing, then merge all of its change files."""
    landing = Landing(spark, data_dir)
    zones = zones or run_zones(spark, f"cdc-{table}")
    if not table_exists(spark, zones.table(table)):
        full_load(landing.snapshot(table), zones, table)
    return apply_changes(landing.changes(table), zones, table, mode=mode)


# --- jobs over a landing folder ---------------------------------------------

def _full_load_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    landing = Landing(spark, data_dir)
    zones = run_zones(spark, f"full-load-{table}")
    out = full_load(landing.snapshot(table), zones, table)
    return out.select(*table_columns(table))


def run_full_load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer snapshot into the processed customers table (schema merge)."""
    return _full_load_job(spark, data_dir, "customers")


def run_full_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product snapshot into the processed products table (schema merge)."""
    return _full_load_job(spark, data_dir, "products")


def run_full_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order snapshot into the processed orders table (schema merge)."""
    return _full_load_job(spark, data_dir, "orders")


def run_cdc_apply_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer change files into the processed customers table (strict rule)."""
    return load_and_merge(spark, data_dir, "customers").select(*table_columns("customers"))


def run_cdc_apply_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the product change files into the processed products table (strict rule)."""
    return load_and_merge(spark, data_dir, "products").select(*table_columns("products"))


def run_cdc_apply_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order change files into the processed orders table (strict rule)."""
    return load_and_merge(spark, data_dir, "orders").select(*table_columns("orders"))


def run_cdc_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer change files as a plain upsert."""
    return load_and_merge(spark, data_dir, "customers", mode="upsert").select(*table_columns("customers"))


def run_cdc_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order change files as a plain upsert."""
    return load_and_merge(spark, data_dir, "orders", mode="upsert").select(*table_columns("orders"))


def run_stage_change_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the customer change files as a table whose schema the batch replaces."""
    landing = Landing(spark, data_dir)
    zones = run_zones(spark, "stage-customers")
    staged = stage_changes(landing.changes("customers"), zones, "customers")
    return staged.select("file_name", *table_columns("customers"))


# --- schema evolution ---------------------------------------------------------

def add_columns(spark: SparkSession, path: str, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Add nullable columns to a stored table in place; existing rows read null.

    Only a zero-row file carrying the new columns is added to the current
    version, so no data file is rewritten; reads merge the file schemas.
    """
    current = read_table(spark, path)
    missing = [(n, t) for n, t in columns if n not in current.columns]
    if missing:
        schema = T.StructType(list(current.schema.fields) + [T.StructField(n, t) for n, t in missing])
        write_table(spark.createDataFrame([], schema), path, mode="append", schema_policy="merge")
    return read_table(spark, path)


def later_columns(source_columns: DataFrame, table: str) -> tuple[list[str], list[str]]:
    """(original, added later) column names of a source table, in ordinal order."""
    rows = (source_columns.where(F.col("table_name") == table).dropDuplicates(["column_name"])
            .orderBy("ordinal_position").collect())
    return ([r["column_name"] for r in rows if r["added_at"] is None],
            [r["column_name"] for r in rows if r["added_at"] is not None])


def run_add_nullable_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add later source columns to a processed orders table in place; existing rows read null."""
    landing = Landing(spark, data_dir)
    original, added = later_columns(landing.source_columns(), "orders")
    zones = run_zones(spark, "add-column")
    before = landing.snapshot("orders").select("op", "change_ts", *original)
    write_table(typed(before), zones.table("orders"))
    evolved = add_columns(spark, zones.table("orders"), [(c, T.StringType()) for c in added])
    return evolved.select("op", "change_ts", *original, *added)


def run_schema_merge_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append change rows carrying a new column to a stored table, evolving its schema."""
    landing = Landing(spark, data_dir)
    zones = run_zones(spark, "merge-write")
    path = zones.table("customers")
    write_table(landing.snapshot("customers").select("op", "change_ts", "id", "name", "email"), path)
    batch = landing.changes("customers", keep_file=False).where(F.col("sexo").isNotNull())
    write_table(typed(batch), path, mode="append", schema_policy="merge")
    return read_table(spark, path).select(*table_columns("customers"))


def run_schema_enforced_write(spark: SparkSession, data_dir: str, cutoff: str = "20230501") -> DataFrame:
    """Append change batches under an enforced schema; a batch with an unknown column is rejected."""
    from vendalake.sources.landing import object_name
    from vendalake.sources.tables import SchemaMismatchError
    landing = Landing(spark, data_dir)
    zones = run_zones(spark, "enforced-write")
    path = zones.table("orders")
    base = [c for c in table_columns("orders") if c != "setor"]
    write_table(landing.snapshot("orders").select(*base), path)
    changes = landing.changes("orders")
    early = F.substring(object_name(), 1, 8) < F.lit(cutoff)
    write_table(changes.where(early).select(*base), path, mode="append", schema_policy="enforce")
    try:
        write_table(changes.where(~early).drop("file_name"), path, mode="append", schema_policy="enforce")
    except SchemaMismatchError as err:
        log.warning("batch rejected, table unchanged: %s", err)
    else:
        raise RuntimeError("a batch with an unknown column was accepted")
    return read_table(spark, path).select(*base)


def _category_key(category) -> Column:
    """Partition value of a category. The letter in front keeps empty text apart from null."""
    return F.concat(F.lit("c"), category)


def write_by_category(products: DataFrame, path: str) -> None:
    """Store products with one partition per category, compared exactly; the category column itself stays."""
    write_table(products.withColumn("category_key", _category_key(F.col("category"))), path, partition_by=["category_key"])


def read_category(spark: SparkSession, path: str, category: str | None) -> DataFrame:
    """Products of one category; only its partition is read."""
    stored = read_table(spark, path)
    return stored.where(F.col("category_key").eqNullSafe(_category_key(F.lit(category)))).drop("category_key")


def run_write_partitioned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store products partitioned by category and register the partitions."""
    from vendalake.sources.catalog import register_tables
    zones = run_zones(spark, "partitioned-products")
    path = zones.table("products")
    write_by_category(typed(Landing(spark, data_dir).snapshot("products")), path)
    register_tables(spark, {"products": path}, "vendas", prefix="partitioned_",
                    database_location=f"{zones.processed}/_catalog/vendas.db")
    return read_table(spark, path).select(*table_columns("products"))


# --- catalog, curated zone, raw-zone landing ----------------------------------

def full_load_all(spark: SparkSession, data_dir: str, zones: Zones) -> None:
    landing = Landing(spark, data_dir)
    for table in ("customers", "products", "orders"):
        full_load(landing.snapshot(table), zones, table)


def register_processed(spark: SparkSession, zones: Zones, database: str = "vendas") -> list[str]:
    from vendalake.sources.catalog import register_tables
    paths = {t: zones.table(t) for t in ("customers", "products", "orders")}
    return register_tables(spark, paths, database, prefix="processed_",
                           database_location=f"{zones.processed}/_catalog/{database}.db")


def run_register_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the processed tables in the catalog and count the rows each name returns."""
    from vendalake.sources.catalog import registered_counts
    zones = run_zones(spark, "register")
    full_load_all(spark, data_dir, zones)
    register_processed(spark, zones)
    # Registering again replaces the entries.
    names = register_processed(spark, zones)
    return registered_counts(spark, names)


def publish_reports(orders: DataFrame, customers: DataFrame, products: DataFrame,
                    zones: Zones) -> DataFrame:
    """Write the five reports to the curated zone and return them stacked, as read back."""
    from vendalake.plans.reports import PROJECT_REPORTS, REPORT_KEYS, orders_per_key, stacked_reports
    spark = orders.sparkSession
    dims = {"customers": customers, "products": products}
    # Orders are scanned once per foreign key; the five reports share the two aggregates.
    per_key = {dim: orders_per_key(orders, fk).checkpoint() for dim, fk in REPORT_KEYS.items()}
    published = {}
    for name, (fn, dim, _, _) in PROJECT_REPORTS.items():
        write_table(fn(orders, dims[dim], per_key[dim]), zones.report(name), schema_policy="replace")
        published[name] = read_table(spark, zones.report(name))
    return stacked_reports(published)


def run_publish_curated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five reports to the curated zone and return them stacked."""
    landing = Landing(spark, data_dir)
    zones = run_zones(spark, "publish")
    return publish_reports(landing.snapshot("orders"), landing.snapshot("customers"),
                           landing.snapshot("products"), zones)


def snapshot_image(df: DataFrame, load_time) -> DataFrame:
    """A table as replication's full load lands it: op 'I' and the load time in front."""
    cols = [c for c in df.columns if c not in ("op", "change_ts", "file_name")]
    return df.select(F.lit("I").alias("op"), F.lit(load_time).cast("timestamp").alias("change_ts"), *cols)


def run_land_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the customer snapshot as CSV objects with a header, insert flag and load time."""
    import datetime as dt

    from vendalake.sources.csv import land_csv_objects, read_csv
    zones = run_zones(spark, "land-snapshot")
    rows = typed(snapshot_image(Landing(spark, data_dir).snapshot("customers"),
                                dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)))
    folder = f"{zones.raw}/public/customers"
    land_csv_objects(rows, folder)
    back = read_csv(spark, f"{folder}/LOAD*.csv", rows.schema)
    if not (rows.exceptAll(back).isEmpty() and back.exceptAll(rows).isEmpty()):
        raise ValueError(f"the objects in {folder} do not hold the rows written")
    preview(back, "landed customers")
    return back


# --- relational source ---------------------------------------------------------

EMBEDDED_DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


#: Session setting with the JDBC URL of the relational database that the jobs use.
DATABASE_SETTING = "spark.vendalake.jdbc.url"


def database_url(spark: SparkSession, url: str | None = None) -> tuple[str, str | None]:
    """JDBC URL and driver class: the given URL, the session's, or on a local master a new in-memory database.

    On a cluster each executor would open an in-memory database of its own, so there a URL is required.
    """
    import uuid
    url = url or spark.conf.get(DATABASE_SETTING, None)
    if url:
        return url, None
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {DATABASE_SETTING} to a database that all executors reach")
    return f"jdbc:derby:memory:vendalake_{uuid.uuid4().hex[:8]};create=true", EMBEDDED_DERBY


def copy_to_relational(df: DataFrame, declared: list, url: str, table: str,
                       zones: Zones, driver: str | None = None) -> DataFrame:
    """Load rows into a relational table with declared types; reject what the types cannot hold.

    Rejected rows (too long, too precise, null where not nullable) go to a
    quarantine table and are not loaded. Returns the loaded rows.
    """
    from vendalake.operators.quality import violation_checks
    from vendalake.sources.jdbc import write_jdbc
    cols = [d.name for d in declared]
    checks = violation_checks(declared, set(cols))
    bad = F.exists(F.array(*checks), lambda v: v.isNotNull()) if checks else F.lit(False)
    rows = df.select(*cols).withColumn("_rejected", bad)
    rejected = rows.where(F.col("_rejected")).drop("_rejected")
    loaded = rows.where(~F.col("_rejected")).drop("_rejected")
    write_table(rejected, zones.quarantine(f"jdbc_{table}"))
    write_jdbc(loaded, url, table, declared, driver=driver)
    return loaded


def extract_relational(spark: SparkSession, url: str, table: str, key: str, bounds: tuple[int, int],
                       num_partitions: int, driver: str | None = None) -> DataFrame:
    from vendalake.sources.jdbc import read_jdbc_ranges
    return read_jdbc_ranges(spark, url, table, key, bounds[0], bounds[1], num_partitions, driver=driver)


def run_jdbc_round_trip(spark: SparkSession, data_dir: str, num_partitions: int = 4, url: str | None = None) -> DataFrame:
    """Copy products into a relational table with declared types and extract them back by key ranges."""
    from vendalake.plans.quality import declared_columns
    from vendalake.sources.jdbc import key_bounds
    landing = Landing(spark, data_dir)
    zones = run_zones(spark, "jdbc")
    declared = declared_columns(landing.source_columns())["products"]
    url, driver = database_url(spark, url)
    products = landing.snapshot("products")
    loaded = copy_to_relational(products, declared, url, "products", zones, driver=driver)
    bounds = key_bounds(loaded, "id")
    back = extract_relational(spark, url, "products", "id", bounds, num_partitions, driver=driver)
    by_lower = {c.lower(): c for c in back.columns}
    return back.select(*[F.col(by_lower[d.name]).alias(d.name) for d in declared])


def run_source_db_extract(spark: SparkSession, data_dir: str, num_partitions: int = 4, url: str | None = None) -> DataFrame:
    """Load a database with the source tables, extract them by key range,
    and land each as a CSV full-load snapshot (op I, load time) in the raw zone."""
    import datetime as dt

    from vendalake.plans.quality import declared_columns
    from vendalake.sources.csv import land_csv_objects
    from vendalake.sources.jdbc import key_bounds
    landing = Landing(spark, data_dir)
    zones = run_zones(spark, "source-extract")
    declared = declared_columns(landing.source_columns())
    url, driver = database_url(spark, url)
    load_time = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    parts = []
    for table in ("customers", "products", "orders"):
        loaded = copy_to_relational(landing.snapshot(table), declared[table], url, table, zones,
                                    driver=driver)
        extracted = extract_relational(spark, url, table, "id", key_bounds(loaded, "id"), num_partitions,
                                       driver=driver)
        extracted = extracted.select(*[F.col(c).alias(c.lower()) for c in extracted.columns])
        folder = f"{zones.raw}/public/{table}"
        files = land_csv_objects(snapshot_image(extracted, load_time), folder)
        parts.append(spark.read.options(header=True, multiLine=True, escape='"').csv(f"{folder}/LOAD*.csv")
                     .groupBy(F.col("_metadata.file_name").alias("file_name"))
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(table).alias("table_name"), "file_name", "n_rows"))
        log.info("landed %s as %d objects", table, len(files))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- the whole refresh ------------------------------------------------------------

def merge_new_change_files(spark: SparkSession, landing: Landing, zones: Zones, table: str) -> DataFrame:
    """Merge change files not applied before (one strict batch); a stop at any point applies none twice."""
    progress = zones.progress(f"applied-{table}")
    changes = landing.changes(table)
    applied = read_progress(spark, progress, zones.table(table))
    if applied is not None:
        changes = changes.join(applied, "file_name", "left_anti")
    record_progress(changes.select("file_name").distinct(), progress, zones.table(table))
    return apply_changes(changes, zones, table)


def nightly(spark: SparkSession, data_dir: str, zones: Zones) -> DataFrame:
    """Full loads where missing, merge new change files, register, publish the five reports."""
    landing = Landing(spark, data_dir)
    for table in ("customers", "products", "orders"):
        if not table_exists(spark, zones.table(table)):
            full_load(landing.snapshot(table), zones, table)
    current = {t: merge_new_change_files(spark, landing, zones, t) for t in ("customers", "products", "orders")}
    register_processed(spark, zones)
    return publish_reports(current["orders"], current["customers"], current["products"], zones)


def run_nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refresh: full loads if missing, new change files merged, tables registered, reports published."""
    return nightly(spark, data_dir, run_zones(spark, "nightly"))


# --- reference SQL (DuckDB dialect) over the landing tables ------------------------
# Ties on the latest change are broken like ``latest_per_key``: by the remaining
# columns in table order, greatest first, nulls lowest.

def snapshot_filter_sql(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return f"regexp_extract({p}file_name, '[^/]*$') LIKE 'LOAD%'"


def change_filter_sql(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return f"regexp_matches(regexp_extract({p}file_name, '[^/]*$'), '^[0-9]')"


def latest_change_sql(landing: str, cols: list[str], where: str) -> str:
    """Each id's latest row among ``where`` rows of a landing table."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["change_ts"] + [c for c in cols if c not in ("id", "change_ts")])
    return (f"SELECT {', '.join(cols)} FROM (SELECT {', '.join(cols)}, ROW_NUMBER() OVER "
            f"(PARTITION BY id ORDER BY {order}) AS rn FROM {landing} WHERE {where}) WHERE rn = 1")


def strict_merge_sql(landing: str, cols: list[str]) -> str:
    """The strict merge of a landing table's change files into its snapshot."""
    upd = ", ".join(f"CASE WHEN l.op = 'U' THEN l.{c} ELSE t.{c} END AS {c}" if c != "id" else "t.id"
                    for c in cols)
    return f"""
WITH t AS (SELECT {', '.join(cols)} FROM {landing} WHERE {snapshot_filter_sql()}),
l AS (SELECT * FROM ({latest_change_sql(landing, cols, change_filter_sql())}) WHERE op IN ('I', 'U', 'D'))
SELECT {upd} FROM t LEFT JOIN l ON t.id = l.id WHERE l.op IS DISTINCT FROM 'D'
UNION ALL
SELECT {', '.join('l.' + c for c in cols)} FROM l
WHERE l.op = 'I' AND NOT EXISTS (SELECT 1 FROM t WHERE t.id = l.id)
"""


def upsert_merge_sql(landing: str, cols: list[str]) -> str:
    """The upsert merge of a landing table's change files into its snapshot."""
    return f"""
WITH t AS (SELECT {', '.join(cols)} FROM {landing} WHERE {snapshot_filter_sql()}),
l AS (SELECT * FROM ({latest_change_sql(landing, cols, change_filter_sql())}) WHERE op IN ('I', 'U', 'D'))
SELECT {', '.join('t.' + c for c in cols)} FROM t WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.id = t.id)
UNION ALL
SELECT {', '.join('l.' + c for c in cols)} FROM l WHERE l.op IN ('I', 'U')
"""


FULL_LOAD_CUSTOMERS_SQL = f"SELECT {', '.join(table_columns('customers'))} FROM customer_landing WHERE {snapshot_filter_sql()}"
FULL_LOAD_PRODUCTS_SQL = f"SELECT {', '.join(table_columns('products'))} FROM product_landing WHERE {snapshot_filter_sql()}"
FULL_LOAD_ORDERS_SQL = f"SELECT {', '.join(table_columns('orders'))} FROM order_landing WHERE {snapshot_filter_sql()}"
STAGE_CHANGE_BATCH_SQL = (f"SELECT file_name, {', '.join(table_columns('customers'))} FROM customer_landing "
                          f"WHERE {change_filter_sql()}")
CDC_APPLY_CUSTOMERS_SQL = strict_merge_sql("customer_landing", table_columns("customers"))
CDC_APPLY_PRODUCTS_SQL = strict_merge_sql("product_landing", table_columns("products"))
CDC_APPLY_ORDERS_SQL = strict_merge_sql("order_landing", table_columns("orders"))
CDC_UPSERT_CUSTOMERS_SQL = upsert_merge_sql("customer_landing", table_columns("customers"))
CDC_UPSERT_ORDERS_SQL = upsert_merge_sql("order_landing", table_columns("orders"))
SCHEMA_MERGE_WRITE_SQL = f"""
SELECT op, change_ts, id, name, email, NULL AS sexo FROM customer_landing WHERE {snapshot_filter_sql()}
UNION ALL
SELECT op, change_ts, id, name, email, sexo FROM customer_landing WHERE {change_filter_sql()} AND sexo IS NOT NULL
"""
SCHEMA_ENFORCED_WRITE_SQL = f"""
SELECT op, change_ts, id, customer_id, product_id, quantity, total, status FROM order_landing
WHERE {snapshot_filter_sql()}
   OR ({change_filter_sql()} AND substr(regexp_extract(file_name, '[^/]*$'), 1, 8) < '20230501')
"""
ADD_NULLABLE_COLUMN_SQL = (f"SELECT op, change_ts, id, customer_id, product_id, quantity, total, status, "
                           f"CAST(NULL AS VARCHAR) AS setor FROM order_landing WHERE {snapshot_filter_sql()}")
WRITE_PARTITIONED_PRODUCTS_SQL = FULL_LOAD_PRODUCTS_SQL
LAND_SNAPSHOT_SQL = (f"SELECT 'I' AS op, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS change_ts, id, name, email, sexo "
                     f"FROM customer_landing WHERE {snapshot_filter_sql()}")


def _stacked_reports_sql(orders: str, customers: str, products: str) -> str:
    """The five reports over the given relations, stacked as (report, group_value, measure)."""
    return f"""
WITH o AS ({orders}), c AS ({customers}), p AS ({products})
SELECT 'sales_by_customer' AS report, c.name AS group_value, CAST(SUM(o.total) AS DOUBLE) AS measure
FROM o JOIN c ON o.customer_id = c.id GROUP BY c.name
UNION ALL
SELECT 'sales_by_category', p.category, CAST(SUM(o.total) AS DOUBLE) FROM o JOIN p ON o.product_id = p.id
GROUP BY p.category
UNION ALL
SELECT 'orders_by_customer', c.name, CAST(COUNT(o.id) AS DOUBLE) FROM o JOIN c ON o.customer_id = c.id
GROUP BY c.name
UNION ALL
SELECT 'avg_order_by_customer', c.name, CAST(SUM(o.total) AS DOUBLE) / COUNT(o.total)
FROM o JOIN c ON o.customer_id = c.id GROUP BY c.name
UNION ALL
SELECT 'quantity_by_category', p.category, CAST(SUM(o.quantity) AS DOUBLE) FROM o JOIN p ON o.product_id = p.id
GROUP BY p.category
"""


PUBLISH_CURATED_REPORTS_SQL = _stacked_reports_sql(FULL_LOAD_ORDERS_SQL, FULL_LOAD_CUSTOMERS_SQL,
                                                   FULL_LOAD_PRODUCTS_SQL)
NIGHTLY_REFRESH_SQL = _stacked_reports_sql(CDC_APPLY_ORDERS_SQL, CDC_APPLY_CUSTOMERS_SQL, CDC_APPLY_PRODUCTS_SQL)
