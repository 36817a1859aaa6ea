"""Prices carried forward to the time of an order, against a search through all prices."""

import datetime as dt
import random

import pytest

from tests.helpers import duckdb_rows, same_rows
from vendalake.operators.asof import as_of_join
from vendalake.plans import pricing

START = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("chunk_hours", [24, 1, 10_000])
def test_as_of_join_equals_brute_force(spark, chunk_hours):
    rng = random.Random(1)
    moment = lambda: rng.choice([None] + [START + dt.timedelta(minutes=rng.randrange(0, 20_000, 30)) for _ in range(30)])
    key = lambda: rng.choice([None, 2, 3] + [1] * 10)  # one key holds most rows
    states = [(key(), moment(), rng.choice([None, "a", "b", "c"]), rng.randrange(5)) for _ in range(400)]
    asks = [(i, key(), moment(), "kept") for i in range(300)]
    left = spark.createDataFrame(asks, "n int, k int, at timestamp, note string").repartition(3)
    right = spark.createDataFrame(states, "k int, since timestamp, note string, price int").repartition(3)
    found = as_of_join(left, right, "k", "at", "since", chunk_hours=chunk_hours).collect()
    assert len(found) == len(asks)
    order = lambda s: (s[1], s[0], s[2] is not None, s[2] or "", s[3])
    for row in found:
        _, k, at, _ = asks[row.n]
        valid = [s for s in states if s[1] and s[0] == k and k is not None and at and s[1] <= at]
        expected = max(valid, key=order) if valid else None
        assert (row.found and (row.found.note, row.found.price)) == (expected and expected[2:])
        assert row.note == "kept"


def test_orders_at_the_price_of_their_time(spark, data_root, small_dir):
    found = [tuple(r) for r in pricing.run_price_orders_at_time(spark, small_dir).collect()]
    same, why = same_rows(found, duckdb_rows(small_dir, pricing.PRICE_ORDERS_AT_TIME_SQL)[1])
    assert same, why
    assert any(row[-1] for row in found)


def test_orders_are_priced_over_all_partitions(spark, small_dir):
    plan = pricing.run_price_orders_at_time(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    by_key = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert any("(id#" in line for line in by_key) and any("_chunk#" in line for line in by_key)
