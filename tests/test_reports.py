"""The sales reports: hand-made cases with namesakes, orphans and null measures, and SQL."""

import decimal

import pytest

from tests.helpers import duckdb_rows, same_rows
from vendalake.plans import reports as R

D = decimal.Decimal

CUSTOMERS = [(1, "Ana Souza"), (2, "Bruno Lima"), (3, "Ana Souza"), (4, "Caio Araújo"), (5, "Dora Reis")]
PRODUCTS = [(1, "Eletrônicos"), (2, "Informática"), (3, "Celulares"), (4, "Acessórios")]
ORDERS = [(1, 1, 1, 2, D("200.00"), "Concluído"), (2, 3, 2, 1, D("50.50"), "Pendente"),
          (3, 2, 3, 1, D("999.99"), "Em andamento"), (4, 1, 2, 4, D("202.00"), "Concluído"),
          (5, 99, 1, 1, D("100.00"), "Pendente"), (6, 5, 3, None, None, "Pendente")]


@pytest.fixture
def tables(spark):
    c = spark.createDataFrame(CUSTOMERS, "id long, name string")
    p = spark.createDataFrame(PRODUCTS, "id long, category string")
    o = spark.createDataFrame(ORDERS, "id long, customer_id long, product_id long, quantity int, "
                                      "total decimal(10,2), status string")
    return o, c, p


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_by_customer_orders_and_nulls(tables):
    o, c, _ = tables
    assert rows(R.sales_by_customer(o, c)) == [("Bruno Lima", D("999.99")), ("Ana Souza", D("452.50")),
                                               ("Dora Reis", None)]


def test_sales_by_category(tables):
    o, _, p = tables
    assert rows(R.sales_by_category(o, p)) == [("Celulares", D("999.99")), ("Eletrônicos", D("300.00")),
                                               ("Informática", D("252.50"))]


def test_orders_and_average_by_customer(tables):
    o, c, _ = tables
    assert rows(R.orders_by_customer(o, c)) == [("Ana Souza", 3), ("Bruno Lima", 1), ("Dora Reis", 1)]
    avg = rows(R.avg_order_by_customer(o, c))
    assert [a for a, _ in avg] == ["Bruno Lima", "Ana Souza", "Dora Reis"]
    assert avg[1][1] == pytest.approx(452.5 / 3) and avg[2][1] is None


def test_quantity_by_category(tables):
    o, _, p = tables
    assert rows(R.quantity_by_category(o, p)) == [("Informática", 5), ("Eletrônicos", 3), ("Celulares", 1)]


def test_repeated_dimension_key_joins_twice(spark, tables):
    o, c, _ = tables
    doubled = c.unionByName(spark.createDataFrame([(2, "Bruno Lima")], "id long, name string"))
    assert dict(rows(R.sales_by_customer(o, doubled)))["Bruno Lima"] == D("1999.98")


def test_rollup_levels(tables):
    o, _, p = tables
    out = rows(R.sales_rollup_category_status(o, p))
    levels = {r[0] for r in out}
    assert levels == {"category_status", "category", "all"}
    assert [r for r in out if r[0] == "all"] == [("all", None, None, D("1552.49"), 6)]


SNAPSHOT_REPORTS = {
    "sales_by_customer": (R.run_sales_by_customer, R.SALES_BY_CUSTOMER_SQL),
    "sales_by_category": (R.run_sales_by_category, R.SALES_BY_CATEGORY_SQL),
    "orders_by_customer": (R.run_orders_by_customer, R.ORDERS_BY_CUSTOMER_SQL),
    "avg_order_by_customer": (R.run_avg_order_by_customer, R.AVG_ORDER_BY_CUSTOMER_SQL),
    "quantity_by_category": (R.run_quantity_by_category, R.QUANTITY_BY_CATEGORY_SQL),
    "customer_order_summary": (R.run_customer_order_summary, R.CUSTOMER_ORDER_SUMMARY_SQL),
    "top_customers_per_category": (R.run_top_customers_per_category, R.TOP_CUSTOMERS_PER_CATEGORY_SQL),
    "product_sales_ranking": (R.run_product_sales_ranking, R.PRODUCT_SALES_RANKING_SQL),
    "category_sales_share": (R.run_category_sales_share, R.CATEGORY_SALES_SHARE_SQL),
    "sales_rollup_category_status": (R.run_sales_rollup_category_status, R.SALES_ROLLUP_CATEGORY_STATUS_SQL),
}


@pytest.mark.parametrize("name", sorted(SNAPSHOT_REPORTS))
def test_report_matches_sql(spark, small_dir, name):
    fn, sql = SNAPSHOT_REPORTS[name]
    got = rows(fn(spark, small_dir))
    _, want = duckdb_rows(small_dir, sql)
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_ranked_reports_keep_sql_order(spark, small_dir):
    got = rows(R.run_sales_by_customer(spark, small_dir))
    _, want = duckdb_rows(small_dir, R.SALES_BY_CUSTOMER_SQL)
    assert [g[0] for g in got] == [w[0] for w in want]


def test_plan_aggregates_before_the_join(spark, small_dir):
    plan = R.run_sales_by_customer(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan
    assert plan.count("HashAggregate") >= 4
