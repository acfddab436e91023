"""Physical plans of the main reports: no Cartesian products, no row-at-a-time Python, filters pushed down."""

import pytest

from storeledger.jobs import quality as quality_jobs
from storeledger.jobs import reports, warehouse


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "shop_revenue": warehouse.shop_revenue_report,
    "sales_star": warehouse.sales_star,
    "retention": reports.rep_customer_retention_report,
    "retention_by_shop": reports.retention_by_shop,
    "customer_lifetime_summary": reports.customer_lifetime_summary,
    "revenue_by_country": reports.revenue_by_country,
    "shop_monthly_kpis": reports.shop_monthly_kpis,
    "latest_order_status": reports.latest_order_status,
    "dedupe_order_positions": reports.dedupe_order_positions,
    "top_products_by_net_revenue": reports.top_products_by_net_revenue,
    "base_product_revenue": reports.base_product_revenue,
    "quality_checks": quality_jobs.check_relationships,
    "signed_sales_ledger": reports.signed_sales_ledger,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, small, name):
    text = plan_text(JOBS[name](spark, small))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # every window is partitioned by a key
    for line in text.splitlines():
        if "Window [" in line:
            assert "], [" in line.split("Window [", 1)[1], line


def test_filters_reach_the_scan(spark, small, capsys):
    reports.customer_orders(spark, small).explain("formatted")
    formatted = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,st-100000001)]" in formatted
    assert "ReadSchema: struct<order_id:bigint" in formatted and "total_amount" not in formatted.split("ReadSchema:")[1]
