"""Insert keys and surrogate ids over several loads, with stops and repeats between them."""

from tests.helpers import duckdb_rows, same_rows
from vendalake.plans import colocated, keys
from vendalake.plans.pipeline import Zones
from vendalake.sources.landing import Landing
from vendalake.sources.tables import read_table


def tuples(frame):
    return sorted(tuple(row) for row in frame.collect())


def test_repeated_keys_do_not_depend_on_how_objects_are_grouped(spark, scratch):
    rows = [("customers", f"p/{name}.csv", op, id) for name, ids in {
        "LOAD1": [1, 2, -5, 0, 40_000], "LOAD2": [2, 7], "20230101-1": [7, 8, 8, 1 << 40], "20230102-1": [9, -5, 40_001], "20230103-1": [1 << 40, 40_001],
    }.items() for id in ids for op in ("I", "i")] + [("orders", "p/LOAD1.csv", "I", 7), ("orders", "p/LOAD1.csv", "U", 1), ("orders", "p/LOAD2.csv", "I", None)]
    landed = spark.createDataFrame(rows, "table_name string, file_name string, op string, id bigint")
    expected = sorted([("customers", "p/LOAD2.csv", 2), ("customers", "p/20230101-1.csv", 7), ("customers", "p/20230102-1.csv", -5),
                       ("customers", "p/20230103-1.csv", 1 << 40), ("customers", "p/20230103-1.csv", 40_001)])
    assert tuples(keys.check_insert_keys(landed, Zones.under(f"{scratch}/once"))) == expected
    zones = Zones.under(f"{scratch}/steps")
    for names in ("LOAD1", "LOAD1", "LOAD2", "20230101", "20230101|20230102|20230103", "."):
        found = keys.check_insert_keys(landed.where(f"file_name rlike '{names}'"), zones)
    assert tuples(found) == expected


def test_repeated_keys_and_registry_equal_sql(spark, small_dir):
    for job, sql in ((keys.run_repeated_insert_keys, keys.REPEATED_INSERT_KEYS_SQL),
                     (keys.run_customer_key_registry, keys.CUSTOMER_KEY_REGISTRY_SQL)):
        same, why = same_rows([tuple(r) for r in job(spark, small_dir).collect()], duckdb_rows(small_dir, sql)[1])
        assert same, why


def test_surrogate_ids_last(spark, scratch):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "id bigint")
    folder = f"{scratch}/registry"
    assert keys.read_registry(spark, folder).count() == 0
    keys.register_keys(ids(30, 10, None, 10), "LOAD", folder)
    keys.register_keys(ids(20, 30, 5), "202301", folder)
    before = tuples(keys.read_registry(spark, folder))
    assert before == [(5, 3, "202301"), (10, 1, "LOAD"), (20, 4, "202301"), (30, 2, "LOAD")]
    keys.register_keys(ids(1, 2, 3), "202301", folder)  # a completed load is left as it is
    keys.register_keys(ids(10), "202302", folder)
    keys.register_keys(ids(1, 10), "202303", folder)
    assert tuples(keys.read_registry(spark, folder)) == [(1, 5, "202303"), *before]


def test_stored_tables_join_without_an_exchange(spark, small_dir):
    landing, names = Landing(spark, small_dir), ("test_orders_by_customer", "test_customers_by_id")
    for _ in range(2):  # the second time replaces the first
        orders = colocated.store_by_key(landing.snapshot("orders"), "customer_id", names[0], buckets=4)
        customers = colocated.store_by_key(landing.snapshot("customers"), "id", names[1], buckets=4)
    assert orders.count() == landing.snapshot("orders").count() and customers.count() == landing.snapshot("customers").count()
    joined = colocated.orders_with_customers(orders, customers)
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    same, why = same_rows([tuple(r) for r in joined.collect()], duckdb_rows(small_dir, colocated.ORDERS_STORED_BY_CUSTOMER_SQL)[1])
    assert same, why
    for name in names:
        spark.sql(f"DROP TABLE {name}")


def test_keys_are_checked_over_all_partitions(spark, scratch):
    rows = [("orders", f"p/{name}.csv", "I", i) for name in ("LOAD1", "20230101-1") for i in range(200)]
    zones = Zones.under(scratch)
    found = keys.check_insert_keys(spark.createDataFrame(rows, "table_name string, file_name string, op string, id bigint"), zones)
    assert found.count() == 200
    stored = read_table(spark, zones.quality("insert_keys_repeated")).select("_metadata.file_path").distinct().count()
    assert stored == int(spark.conf.get("spark.sql.shuffle.partitions"))
