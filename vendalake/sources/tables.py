"""Processed and curated tables stored as Parquet folders, addressed by path.

Parquet has no transaction log, and overwriting a folder that a job is still
reading destroys it. A table path therefore holds numbered version folders
(``v00000001``, ``v00000002``, ...). A write produces a complete new version
beside the current one; Spark's job commit marks it with ``_SUCCESS`` only when
every task has finished. Readers take the newest version that carries the
marker, so a failed write leaves the previous version readable, and a plan that
is still reading an older version is never disturbed. Old versions are kept for
rollback; removing them is left to the storage retention policy.

Appends add files to the current version in place, like a plain Parquet folder.

Schema policies for writes (checked before any file is written):

* ``merge``: new columns are added; stored columns the frame lacks stay in the
  schema and read null. A column whose type changes is an error.
* ``enforce``: the frame may not carry a column the table lacks, nor change a
  column's type; missing columns read null.
* ``replace``: the frame's schema replaces the stored one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{8})$")


class SchemaMismatchError(ValueError):
    """A frame does not fit a stored table's schema under the chosen policy."""


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Spark's JVM sees them."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers of a table, ascending."""
    p, fs = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        if not status.isDirectory():
            continue
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def _all_version_numbers(spark: SparkSession, path: str) -> list[int]:
    p, fs = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m:
            out.append(int(m.group(1)))
    return out


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v{version:08d}"


def next_version(spark: SparkSession, path: str) -> int:
    """The version that the next overwrite makes; numbers of failed writes are not used again."""
    return max(_all_version_numbers(spark, path), default=0) + 1


def record_progress(applied: DataFrame, path: str, table_path: str) -> None:
    """Note what the next version of a table will have applied, before that version is written.

    Rows count only once their version is committed (``read_progress``), so a stop
    between the two writes leaves the old progress with the old table.
    """
    spark = applied.sparkSession
    rows = applied.withColumn("version", F.lit(next_version(spark, table_path)))
    earlier = read_progress(spark, path, table_path)
    write_table(rows if earlier is None else earlier.unionByName(rows), path)


def read_progress(spark: SparkSession, path: str, table_path: str) -> DataFrame | None:
    """What the committed versions of a table have applied, or None if nothing was recorded."""
    if not table_exists(spark, path):
        return None
    return read_table(spark, path).where(F.col("version").isin(_versions(spark, table_path)))


def current_location(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version, or None when the table does not exist."""
    versions = _versions(spark, path)
    return version_path(path, versions[-1]) if versions else None


def table_exists(spark: SparkSession, path: str) -> bool:
    return current_location(spark, path) is not None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table, with the schemas of all its files merged."""
    loc = current_location(spark, path)
    if loc is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.option("mergeSchema", "true").parquet(loc)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all committed versions of a table, where each version holds rows of its own."""
    return spark.read.option("mergeSchema", "true").parquet(*[version_path(path, v) for v in _versions(spark, path)])


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    return read_table(spark, path).schema if table_exists(spark, path) else None


def _type_conflicts(stored: StructType, incoming: StructType) -> list[str]:
    have = {f.name: f.dataType for f in stored.fields}
    return [f"{f.name}: {have[f.name].simpleString()} -> {f.dataType.simpleString()}"
            for f in incoming.fields if f.name in have and have[f.name] != f.dataType]


def conform_to_policy(df: DataFrame, stored: StructType | None, policy: str) -> DataFrame:
    """Align a frame to a stored schema under a policy, or raise SchemaMismatchError."""
    if policy not in ("merge", "enforce", "replace"):
        raise ValueError(f"unknown schema policy {policy!r}")
    if stored is None or policy == "replace":
        return df
    conflicts = _type_conflicts(stored, df.schema)
    if conflicts:
        raise SchemaMismatchError("incompatible column types: " + ", ".join(conflicts))
    stored_names = [f.name for f in stored.fields]
    extra = [c for c in df.columns if c not in stored_names]
    if policy == "enforce" and extra:
        raise SchemaMismatchError("columns not in the table schema: " + ", ".join(extra))
    cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in stored.fields]
    return df.select(*cols, *extra)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", schema_policy: str = "merge",
                partition_by: list[str] | None = None) -> str:
    """Write a frame as a new version (overwrite) or into the current one (append).

    Returns the folder written. The schema is checked before anything is written.
    """
    spark = df.sparkSession
    current = current_location(spark, path)
    stored = read_table(spark, path).schema if current else None
    aligned = conform_to_policy(df, stored, schema_policy)
    writer_cols = partition_by or []
    if mode == "append" and current is not None:
        target = current
    elif mode in ("overwrite", "append"):
        target = version_path(path, next_version(spark, path))
    else:
        raise ValueError(f"unknown write mode {mode!r}")
    writer = aligned.write.mode("append" if target == current else "errorifexists")
    if writer_cols:
        writer = writer.partitionBy(*writer_cols)
    writer.parquet(target)
    return target


def publish_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write a frame as the next version of a table, as Parquet, ORC, JSON or CSV, and read it back.

    Earlier versions stay readable until the new one is complete. Text formats carry no
    types, so they are read with the frame's schema.
    """
    from vendalake.sources.csv import CSV_OPTIONS, read_csv, write_csv
    spark = df.sparkSession
    target = version_path(path, next_version(spark, path))
    if file_format == "csv":
        write_csv(df, target)
        return read_csv(spark, target, df.schema)
    options = {"timestampFormat": CSV_OPTIONS["timestampFormat"]} if file_format == "json" else {}
    if file_format not in ("parquet", "orc", "json"):
        raise ValueError(f"unknown file format {file_format!r}")
    df.write.format(file_format).options(**options).mode("errorifexists").save(target)
    return spark.read.schema(df.schema).format(file_format).options(**options).load(target)
