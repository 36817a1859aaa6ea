"""Keys across loads: which insert keys have been seen before, and surrogate ids that last.

Seen keys are kept as bitmaps, one bit per key in blocks of 32,768, for each table. New
objects are checked against those alone, never against the objects that brought the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendalake.operators.numbering import consecutive_ids
from vendalake.operators.spread import deal_out
from vendalake.plans.pipeline import Zones, run_zones
from vendalake.sources.landing import LANDING_TABLES, Landing, is_snapshot, object_name
from vendalake.sources.tables import (current_location, hadoop_path, read_progress, read_table, record_progress, table_exists,
                                      write_table)


def _is_set(bitmap: str, position: str):
    """Whether a bitmap has the bit; null without a bitmap."""
    byte = F.substring(F.col(bitmap), (F.floor(F.col(position) / 8) + 1).cast("int"), F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col(position) % 8).cast("int")) == 1


def check_insert_keys(landed: DataFrame, zones: Zones) -> DataFrame:
    """Check the objects in ``landed`` (table_name, file_name, op, id) that weren't checked yet.

    Returns, for all objects checked so far, the insert keys that an object before them
    had already brought: full-load objects come first, then the others by name. Repeats
    are stored before the keys are, and an object counts as checked only with the stored
    keys that hold its own, so a run that was stopped can be repeated.
    """
    spark = landed.sparkSession
    seen_path, repeats_path, checked_path = (zones.quality(f"insert_keys{part}") for part in ("", "_repeated", "_checked"))
    new = landed.where("op = 'I' and id is not null").select("table_name", "file_name", "id")
    checked = read_progress(spark, checked_path, seen_path)
    if checked is not None:
        new = new.join(checked.select("table_name", "file_name").distinct(), ["table_name", "file_name"], "left_anti")
    in_order = Window.partitionBy("table_name", "id").orderBy(~is_snapshot(), "file_name")
    marked = deal_out(new, "table_name", "id").distinct().select(
        "*", (F.row_number().over(in_order) > 1).alias("repeated"), F.bitmap_bucket_number("id").alias("block"),
        F.bitmap_bit_position("id").alias("bit")).checkpoint()
    objects = marked.select("table_name", "file_name").distinct()
    blocks = deal_out(marked.select("table_name", "block", "bit"), "table_name", "block")
    blocks = blocks.groupBy("table_name", "block").agg(F.bitmap_construct_agg("bit").alias("keys"))
    if table_exists(spark, seen_path):
        seen = read_table(spark, seen_path)
        marked = marked.join(seen, ["table_name", "block"], "left").withColumn(
            "repeated", F.col("repeated") | F.coalesce(_is_set("keys", "bit"), F.lit(False)))
        blocks = blocks.unionByName(seen).groupBy("table_name", "block").agg(F.bitmap_or_agg("keys").alias("keys"))
    write_table(marked.where("repeated").select("table_name", "file_name", "id"), repeats_path, mode="append")
    record_progress(objects, checked_path, seen_path)
    write_table(blocks, seen_path)
    return read_table(spark, repeats_path).distinct()


def run_repeated_insert_keys(spark: SparkSession, data_dir: str, zones: Zones | None = None) -> DataFrame:
    """Check the full load, then all change files, for insert keys that an earlier object has brought."""
    landing, zones = Landing(spark, data_dir), zones or run_zones(spark, "insert-keys")
    landed = None
    for table in LANDING_TABLES:
        rows = landing.table(table).select(F.lit(table).alias("table_name"), "file_name", "op", "id")
        landed = rows if landed is None else landed.unionByName(rows)
    check_insert_keys(landed.where(is_snapshot()), zones)
    return check_insert_keys(landed.where(~is_snapshot()), zones)


REPEATED_INSERT_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, file_name, id FROM (
  SELECT DISTINCT file_name, id, split_part(file_name, '/', -1) NOT LIKE 'LOAD%' AS late FROM {landing} WHERE op = 'I')
QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY late, file_name) > 1""" for table, landing in LANDING_TABLES.items())


# --- surrogate ids ---------------------------------------------------------------

def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    """(source_id, surrogate_id, first_load) of all completed loads."""
    place, fs = hadoop_path(spark, folder)
    loads = [str(load.getPath()) for load in fs.listStatus(place)] if fs.exists(place) else []
    done = [version for load in loads if (version := current_location(spark, load))]
    schema = "source_id bigint, surrogate_id bigint, first_load string"
    return spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)


def register_keys(keys: DataFrame, load: str, folder: str) -> None:
    """Give the ``id``s that the registry lacks the next whole numbers, in ascending order.

    Each load is a table of its own, complete or not there. A load that was completed
    before is left as it is; one that was stopped gives the same numbers again.
    """
    spark = keys.sparkSession
    if table_exists(spark, f"{folder}/{load}"):
        return
    known = read_registry(spark, folder)
    last = known.agg(F.coalesce(F.max("surrogate_id"), F.lit(0))).first()[0]
    new = keys.select(F.col("id").alias("source_id")).where("id is not null").distinct().join(known, "source_id", "left_anti")
    numbered = consecutive_ids(new, ["source_id"], F.lit(last))
    write_table(numbered.select("source_id", F.col("new_id").cast("bigint").alias("surrogate_id"), F.lit(load).alias("first_load")),
                f"{folder}/{load}")


def run_customer_key_registry(spark: SparkSession, data_dir: str, zones: Zones | None = None) -> DataFrame:
    """Surrogate ids of all customers ever inserted: the full load's first, then each month's new ones."""
    zones = zones or run_zones(spark, "customer-keys")
    inserts = Landing(spark, data_dir).table("customers").where("op = 'I'").select(
        "id", F.when(is_snapshot(), "LOAD").otherwise(F.substring(object_name(), 1, 6)).alias("load"))
    inserts = inserts.distinct().checkpoint()
    folder = zones.table("customer_keys")
    months = sorted(row.load for row in inserts.where("load <> 'LOAD'").select("load").distinct().collect())
    for load in ["LOAD", *months]:
        register_keys(inserts.where(F.col("load") == load), load, folder)
    return read_registry(spark, folder)


CUSTOMER_KEY_REGISTRY_SQL = """
SELECT id AS source_id, ROW_NUMBER() OVER (ORDER BY first <> 'LOAD', first, id) AS surrogate_id, first AS first_load FROM (
  SELECT id, COALESCE(MAX(CASE WHEN name LIKE 'LOAD%' THEN 'LOAD' END), MIN(name[1:6])) AS first
  FROM (SELECT id, split_part(file_name, '/', -1) AS name FROM customer_landing WHERE op = 'I') GROUP BY id)
"""
