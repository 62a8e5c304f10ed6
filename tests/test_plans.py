"""Physical plan shapes that matter at scale."""

import pytest

from cellarbook.plans import runs

PLAN_JOBS = [
    "erp_clean", "liaison_clean", "web_clean", "products_merged", "revenue_by_product",
    "total_revenue", "top_revenue", "premium_wines", "kpi_summary", "cleaning_rejects",
    "web_posts_per_sku", "duplicate_key_report", "unmatched_erp_products", "dangling_links",
    "revenue_by_stock_status", "approx_distinct_skus", "approx_price_quantiles",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_single_partition_window_and_no_python(spark, small_dir, name):
    df = getattr(runs, name)(spark, small_dir)
    plan = _plan(df)
    windows = [line for line in plan.splitlines() if "Window [" in line and "WindowGroupLimit" not in line]
    unpartitioned = [w for w in windows if "], [], [" in w]
    # An unpartitioned window is only allowed over the k rows a top-k limit kept.
    assert not unpartitioned or "TakeOrderedAndProject" in plan
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_dedup_reduces_before_the_shuffle(spark, small_dir):
    from cellarbook.operators import clean
    from cellarbook.sources.extracts import read_extracts

    plan = clean.web_clean(read_extracts(spark, small_dir).web)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_prunes_columns_and_pushes_key_filter(spark, small_dir):
    from cellarbook.operators import clean
    from cellarbook.sources.extracts import read_extracts

    df = clean.erp_clean(read_extracts(spark, small_dir).erp).select("product_id", "price")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product_id)]" in plan
    assert "stock_status" not in plan.split("ReadSchema:")[1].split("\n")[0]
