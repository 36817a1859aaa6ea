"""The sales mart and what is computed from it, on small made-up landing rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from vendalake.sources.tables import publish_table

ORDERS = ("file_name string, op string, change_ts timestamp, id long, customer_id long, product_id long, quantity int, "
          "total decimal(10,2), status string, setor string")
PRODUCTS = "file_name string, op string, change_ts timestamp, id long, name string, category string, price decimal(10,2), estoque_id string"


def order(file, op, month, key, total="10.00", status="new", product=1, customer=1, day=1):
    when = dt.datetime(2023, month, day, tzinfo=dt.timezone.utc) if month else None
    return (file, op, when, key, customer, product, 1, None if total is None else Decimal(total), status, None)


def largest_task(wide):
    """The most rows that one of the 8 tasks of the last join holds."""
    return max(Counter(r.task for r in wide.select(F.spark_partition_id().alias("task"), "customer_name", "product_name").collect()).values())


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([("LOAD1.csv", "I", dt.datetime(2023, 1, 1), 1, "p", "c", Decimal("1.00"), None)], PRODUCTS)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_published_tables_read_back_alike(spark, scratch, file_format):
    """Made-up text that file formats tend to change."""
    texts = ["", None, ' "a", b ', "x\r\ny\n", "\\", "\\\"", "José ", "null", "#1", ","]
    rows = [(i, t, Decimal("1.10"), dt.datetime(2023, 1, 1, 1, 2, 3, 456789)) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*rows, (None, None, None, None)], "id long, t string, d decimal(10,2), at timestamp")
    for _ in range(2):
        back = publish_table(frame, f"{scratch}/t", file_format)
    assert back.schema == frame.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, frame.collect()))
