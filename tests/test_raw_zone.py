"""End to end through raw-zone objects: CSV snapshots and change files, JSON events."""

from pyspark.sql import functions as F
from vendalake.plans.app_events import flatten
from vendalake.plans.reports import sales_by_category
from vendalake.sources.events import nest_flat, read_json_objects, split_objects, write_json_objects
from vendalake.sources.landing import Landing


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_json_objects_and_nesting_round_trip(spark, small_dir, scratch):
    valid, _ = split_objects(Landing(spark, small_dir).events())
    write_json_objects(valid, f"{scratch}/mobile")
    back = read_json_objects(spark, f"{scratch}/mobile")
    assert rows(back) == rows(valid.select("user", "event"))
    assert rows(nest_flat(flatten(valid))) == rows(valid.select("file_name", "user", "event"))


def test_hot_key_third_of_rows(spark):
    # Made-up orders where one customer holds a third of the rows, some totals null.
    n = 3000
    orders = spark.range(n).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97 + 2).alias("customer_id"),
        (F.col("id") % 5).cast("long").alias("product_id"), F.lit(1).cast("int").alias("quantity"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 50).cast("decimal(10,2)").alias("total"))
    customers = spark.range(1, 100).select(F.col("id"), (F.col("id") % 7).cast("string").alias("name"))
    from vendalake.plans.reports import sales_by_customer
    got = dict((r[0], r[1]) for r in sales_by_customer(orders, customers).collect())
    want = {}
    c_name = {r["id"]: r["name"] for r in customers.collect()}
    for r in orders.collect():
        if r["customer_id"] in c_name and r["total"] is not None:
            want[c_name[r["customer_id"]]] = want.get(c_name[r["customer_id"]], 0) + r["total"]
    assert got == want
