"""The raw landing zone: replicated source tables and mobile-app event objects.

Each source table (customers, products, orders) lands as one row per CSV line,
tagged with the object it came from (``file_name``). Objects whose last name
segment starts with ``LOAD`` hold the one-time full load (the snapshot);
objects whose last segment starts with a digit are change files, named
``yyyymmdd-hhmmss`` plus three digits, so names sort in capture order.

Landing tables are read as Parquet from a data folder: ``<dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Source table -> landing table name.
LANDING_TABLES = {
    "customers": "customer_landing",
    "products": "product_landing",
    "orders": "order_landing",
}

# Columns of each source table, in source order; ``id`` is the primary key.
SOURCE_COLUMNS = {
    "customers": ["id", "name", "email", "sexo"],
    "products": ["id", "name", "category", "price", "estoque_id"],
    "orders": ["id", "customer_id", "product_id", "quantity", "total", "status", "setor"],
}

# Replication adds the change type and the commit time in front.
CDC_COLUMNS = ["op", "change_ts"]
KEY = "id"


def table_columns(table: str) -> list[str]:
    """Processed-table columns: change type, commit time, then the source columns."""
    return CDC_COLUMNS + SOURCE_COLUMNS[table]


def read_parquet_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_landing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """All landed rows of a source table (snapshot and change rows)."""
    return read_parquet_table(spark, data_dir, LANDING_TABLES[table])


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded mobile-event objects: file_name, landed_at, body."""
    return read_parquet_table(spark, data_dir, "app_event_json")


def read_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared schema of the source tables, one row per column."""
    return read_parquet_table(spark, data_dir, "source_columns")


def object_name(file_col: str | Column = "file_name") -> Column:
    """Last path segment of an object name."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    return F.substring_index(c, "/", -1)


def is_snapshot(file_col: str | Column = "file_name") -> Column:
    """True for rows of a full-load object (last segment starts with LOAD)."""
    return object_name(file_col).startswith("LOAD")


def is_change(file_col: str | Column = "file_name") -> Column:
    """True for rows of a change file (last segment starts with a digit)."""
    return object_name(file_col).rlike("^[0-9]")


def snapshot_rows(landing: DataFrame, table: str | None = None) -> DataFrame:
    """Snapshot rows, projected to the processed-table columns when ``table`` is given."""
    rows = landing.where(is_snapshot())
    return rows.select(*table_columns(table)) if table else rows


def change_rows(landing: DataFrame, keep_file: bool = True) -> DataFrame:
    """Change-file rows; ``file_name`` is kept unless ``keep_file`` is False."""
    rows = landing.where(is_change())
    return rows if keep_file else rows.drop("file_name")


class Landing:
    """Lazy handles on the landing tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, table: str) -> DataFrame:
        return read_landing(self.spark, self.data_dir, table)

    def snapshot(self, table: str) -> DataFrame:
        return snapshot_rows(self.table(table), table)

    def changes(self, table: str, keep_file: bool = True) -> DataFrame:
        cols = (["file_name"] if keep_file else []) + table_columns(table)
        return change_rows(self.table(table)).select(*cols)

    def events(self) -> DataFrame:
        return read_events(self.spark, self.data_dir)

    def source_columns(self) -> DataFrame:
        return read_source_columns(self.spark, self.data_dir)
