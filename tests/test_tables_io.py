"""Versioned tables, schema policies, partitioned writes, CSV landing and JDBC."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from vendalake.sources.tables import SchemaMismatchError, current_location, read_table, write_table


def test_overwrite_keeps_old_version_readable(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.range(3), path)
    old = read_table(spark, path)
    write_table(spark.range(10), path)
    assert old.count() == 3 and read_table(spark, path).count() == 10


def test_failed_write_leaves_table(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.range(3), path)
    failing = spark.range(5).selectExpr("id", "assert_true(id < 3) AS checked")
    with pytest.raises(Exception):
        write_table(failing, path, schema_policy="replace")
    assert read_table(spark, path).count() == 3


def test_merge_policy_keeps_and_adds_columns(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.createDataFrame([(1, "a")], "id long, old string"), path)
    write_table(spark.createDataFrame([(2, "b")], "id long, new string"), path)
    back = read_table(spark, path)
    assert set(back.columns) == {"id", "old", "new"}
    assert [tuple(r) for r in back.select("id", "old", "new").collect()] == [(2, None, "b")]
    with pytest.raises(SchemaMismatchError):
        write_table(spark.createDataFrame([("x",)], "id string"), path)


def test_enforce_rejects_unknown_column(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.createDataFrame([(1,)], "id long"), path)
    with pytest.raises(SchemaMismatchError):
        write_table(spark.createDataFrame([(2, "x")], "id long, extra string"), path, mode="append",
                    schema_policy="enforce")
    assert read_table(spark, path).count() == 1


def test_partitioned_write_prunes_and_round_trips(spark, scratch):
    # Made-up categories: accented, padded and case variants, and a null.
    cats = ["Eletrônicos", " Eletrônicos ", "eletronicos", None, "Celulares"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cats)], "id long, category string")
    path = f"{scratch}/p"
    write_table(df, path, partition_by=["category"])
    back = spark.read.schema(df.schema).parquet(current_location(spark, path))
    assert sorted(tuple(r) for r in back.select("id", "category").collect()) == \
        sorted((i, c) for i, c in enumerate(cats))
    one = back.where(F.col("category") == " Eletrônicos ")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "category" in plan.split("PartitionFilters: [", 1)[1].split("]")[0]
    assert [r["id"] for r in one.collect()] == [1]
