"""Physical plans: no Cartesian products or Python in the models, filters pushed into scans, output order."""

import pytest

from paylens import jobs

MODELS = ["clean_transactions", "enriched_transactions", "monthly_summary", "executive_summary",
          "corridor_performance", "client_performance", "segment_monthly_revenue", "revenue_rollup",
          "duplicate_payment_suspects", "fx_rate_anomalies", "feed_batch_audit", "heavy_hitter_clients"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MODELS)
def test_plan_has_no_cartesian_product_or_python(spark, small, name):
    plan = _plan(getattr(jobs, f"_{name}", getattr(jobs, name))(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


@pytest.mark.parametrize("name", ["clean_transactions", "monthly_summary", "corridor_performance", "enriched_transactions"])
def test_status_filter_reaches_the_payments_scan(spark, small, name):
    text = getattr(jobs, f"_{name}", getattr(jobs, name))(spark, small)._jdf.queryExecution().toString()
    assert "EqualTo(status,completed)" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = jobs.payment_status_rates(spark, small)._jdf.queryExecution().toString()
    schema = text[text.index("ReadSchema: struct<"):].split(">")[0]
    assert "receive_amount" not in schema and "fx_rate_applied" not in schema and "status" in schema


def test_monthly_status_table_comes_in_month_order(spark, odd):
    rows = jobs.monthly_status_table(spark, odd).collect()
    keys = [(r.month_start is None, r.month_start) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0))


def test_top_clients_come_in_position_order(spark, odd):
    rows = jobs.top_clients(spark, odd).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    revenue = [r.total_revenue for r in rows]
    assert revenue == sorted(revenue, reverse=True)
