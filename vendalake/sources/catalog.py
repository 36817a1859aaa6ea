"""Register table folders in the session catalog under prefixed names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendalake.sources.tables import current_location, read_table


def register_tables(spark: SparkSession, paths: dict[str, str], database: str,
                    prefix: str = "", database_location: str | None = None) -> list[str]:
    """Create (or replace) external Parquet tables ``<database>.<prefix><name>``.

    Each entry points at the table's current version folder. Partitioned tables
    get their partitions recovered, so queries by name see every row.
    """
    loc = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    names = []
    for name, path in paths.items():
        full = f"`{database}`.`{prefix}{name}`"
        where = current_location(spark, path)
        if where is None:
            raise FileNotFoundError(f"no committed table at {path}")
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.catalog.createTable(f"{database}.{prefix}{name}", path=where, source="parquet")
        if _is_partitioned(spark, full):
            spark.catalog.recoverPartitions(f"{database}.{prefix}{name}")
        elif (schema := read_table(spark, path).schema) != spark.table(full).schema:
            # Files written before a column was added lack it; the catalog must not take one of those as the model.
            spark.sql(f"DROP TABLE {full}")
            spark.catalog.createTable(f"{database}.{prefix}{name}", path=where, source="parquet", schema=schema)
        names.append(f"{database}.{prefix}{name}")
    return names


def _is_partitioned(spark: SparkSession, full: str) -> bool:
    rows = spark.sql(f"DESCRIBE TABLE {full}").collect()
    return any(r[0] == "# Partition Information" for r in rows)


def registered_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows a query through each registered name returns: (database, table_name, row_count)."""
    parts = []
    for full in names:
        db, table = full.split(".", 1)
        parts.append(spark.table(full).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(db).alias("database"), F.lit(table).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
