"""Physical plans of the main queries: the shapes that keep them cheap at scale."""

import pytest

from vendalake.operators.cdc import latest_per_key, merge_changes
from vendalake.plans import reports as R
from vendalake.plans.app_events import events_for_analysis, session_events, sessions
from vendalake.sources.landing import Landing


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def landing(spark, small_dir):
    return Landing(spark, small_dir)


def test_no_python_or_cartesian_in_headline_plans(spark, small_dir, landing):
    frames = [R.sales_by_customer(landing.snapshot("orders"), landing.snapshot("customers")),
              merge_changes(landing.snapshot("orders"), landing.changes("orders", keep_file=False)),
              sessions(session_events(events_for_analysis(spark, small_dir)))]
    for df in frames:
        p = plan(df)
        assert "CartesianProduct" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_reports_aggregate_before_the_join(landing):
    p = plan(R.sales_by_category(landing.snapshot("orders"), landing.snapshot("products")))
    join_at = p.index("Join")
    assert "partial_sum" in p[join_at:], "orders are pre-aggregated by key below the join"


def test_scan_reads_only_needed_columns(landing):
    p = plan(R.quantity_by_category(landing.snapshot("orders"), landing.snapshot("products")))
    assert "ReadSchema: struct<file_name:string,product_id:bigint,quantity:int>" in p


def test_merge_streams_target_past_small_change_set(landing):
    latest = latest_per_key(landing.changes("orders", keep_file=False))
    p = plan(merge_changes(landing.snapshot("orders"), latest, compact=False))
    assert "BroadcastHashJoin" in p and "LeftOuter" in p and "LeftSemi" in p


def test_top_k_limits_before_the_shuffle(landing):
    p = plan(R.top_customers_per_category(landing.snapshot("orders"), landing.snapshot("products")))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_top_customers_are_summed_up_over_all_partitions(landing):
    p = plan(R.top_customers_per_category(landing.snapshot("orders"), landing.snapshot("products")))
    assert p.count("REPARTITION_BY_NUM") == 2
