"""Each job equals the DuckDB statement of what it returns."""

import os

import pytest

from cellarbook.plans import expected_sales_sql, expected_sql, runs
from tests.compare import assert_same_rows, duckdb_result

CASES = {
    "erp_clean": (runs.erp_clean, expected_sql.ERP_CLEAN),
    "liaison_clean": (runs.liaison_clean, expected_sql.LIAISON_CLEAN),
    "web_without_missing_sku": (runs.web_without_missing_sku, expected_sql.WEB_WITHOUT_MISSING_SKU),
    "web_clean": (runs.web_clean, expected_sql.WEB_CLEAN),
    "erp_link_join": (runs.erp_link_join, expected_sql.ERP_LINK_JOIN),
    "products_merged": (runs.products_merged, expected_sql.PRODUCTS_MERGED),
    "revenue_by_product": (runs.revenue_by_product, expected_sql.REVENUE_BY_PRODUCT),
    "total_revenue": (runs.total_revenue, expected_sql.TOTAL_REVENUE),
    "top_revenue": (runs.top_revenue, expected_sql.TOP_REVENUE),
    "price_stats": (runs.price_stats, expected_sql.PRICE_STATS),
    "price_zscores": (runs.price_zscores, expected_sql.PRICE_ZSCORES),
    "premium_wines": (runs.premium_wines, expected_sql.PREMIUM_WINES),
    "ordinary_wines": (runs.ordinary_wines, expected_sql.ORDINARY_WINES),
    "top_premium": (runs.top_premium, expected_sql.TOP_PREMIUM),
    "kpi_summary": (runs.kpi_summary, expected_sql.KPI_SUMMARY),
    "revenue_by_stock_status": (runs.revenue_by_stock_status, expected_sql.REVENUE_BY_STOCK_STATUS),
    "revenue_by_segment": (runs.revenue_by_segment, expected_sql.REVENUE_BY_SEGMENT),
    "premium_threshold_sweep": (runs.premium_threshold_sweep, expected_sql.PREMIUM_THRESHOLD_SWEEP),
    "revenue_pareto": (runs.revenue_pareto, expected_sql.REVENUE_PARETO),
    "export_order": (runs.export_order, expected_sql.EXPORT_ORDER),
    "web_posts_per_sku": (runs.web_posts_per_sku, expected_sql.WEB_POSTS_PER_SKU),
    "key_distinct_counts": (runs.key_distinct_counts, expected_sql.KEY_DISTINCT_COUNTS),
    "duplicate_key_report": (runs.duplicate_key_report, expected_sql.DUPLICATE_KEY_REPORT),
    "cleaning_rejects": (runs.cleaning_rejects, expected_sql.CLEANING_REJECTS),
    "unmatched_erp_products": (runs.unmatched_erp_products, expected_sql.UNMATCHED_ERP_PRODUCTS),
    "unmatched_web_skus": (runs.unmatched_web_skus, expected_sql.UNMATCHED_WEB_SKUS),
    "dangling_links": (runs.dangling_links, expected_sql.DANGLING_LINKS),
    "shared_sku_products": (runs.shared_sku_products, expected_sql.SHARED_SKU_PRODUCTS),
    "attachment_only_matches": (runs.attachment_only_matches, expected_sql.ATTACHMENT_ONLY_MATCHES),
    "normalize_key": (runs.normalize_key, expected_sql.NORMALIZE_KEY),
    "attachment_root_post": (runs.attachment_root_post, expected_sql.ATTACHMENT_ROOT_POST),
    "key_repair_candidates": (runs.key_repair_candidates, expected_sql.KEY_REPAIR_CANDIDATES),
    "inspect_sources": (runs.inspect_sources, expected_sql.INSPECT_SOURCES),
    "stage_row_counts": (runs.stage_row_counts, expected_sql.STAGE_ROW_COUNTS),
    "check_unique": (runs.check_unique, expected_sql.CHECK_UNIQUE),
    "check_non_empty": (runs.check_non_empty, expected_sql.CHECK_NON_EMPTY),
    "check_variance": (runs.check_variance, expected_sql.CHECK_VARIANCE),
    "stock_value_by_status": (runs.stock_value_by_status, expected_sql.STOCK_VALUE_BY_STATUS),
    "price_band_report": (runs.price_band_report, expected_sql.PRICE_BAND_REPORT),
    "table_scan": (runs.table_scan, expected_sales_sql.TABLE_SCAN),
    "revenue_by_month": (runs.revenue_by_month, expected_sales_sql.REVENUE_BY_MONTH),
    "sales_counter_gaps": (runs.sales_counter_gaps, expected_sales_sql.SALES_COUNTER_GAPS),
    "reconcile_sales": (runs.reconcile_sales, expected_sales_sql.SALES_OUTCOMES),
    "stock_coverage": (runs.stock_coverage, expected_sales_sql.STOCK_COVERAGE),
    "shop_status_conflicts": (runs.shop_status_conflicts, expected_sales_sql.SHOP_STATUS_CONFLICTS),
    "bought_together": (runs.bought_together, expected_sales_sql.BOUGHT_TOGETHER),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql))
