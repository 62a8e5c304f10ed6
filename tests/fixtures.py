"""Small hand-built extracts with odd rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cellarbook import schemas

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def erp(spark: SparkSession, rows) -> DataFrame:
    """rows: (product_id, price[, stock_status]) -> ERP extract rows."""
    out = []
    for i, r in enumerate(rows):
        pid, price = r[0], r[1]
        status = r[2] if len(r) > 2 else "instock"
        out.append((pid, 1, price, 5, status, "erp_a.xlsx", i + 2))
    return spark.createDataFrame(out, schemas.RAW_ERP)


def links(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(
        [(pid, key, "liaison_a.xlsx", i + 2) for i, (pid, key) in enumerate(rows)], schemas.RAW_LINKS
    )


def web(spark: SparkSession, rows) -> DataFrame:
    """rows: (post_id, sku, post_type, post_modified, total_sales[, title])."""
    out = []
    for i, r in enumerate(rows):
        post_id, sku, ptype, modified, sales = r[:5]
        title = r[5] if len(r) > 5 else f"Wine {post_id}"
        values = {
            "post_id": post_id, "sku": sku, "virtual": 0, "downloadable": 0, "rating_count": 0,
            "average_rating": 0.0, "total_sales": sales, "tax_status": "taxable", "tax_class": "",
            "post_author": 1, "post_date": T0, "post_date_gmt": T0, "post_content": "",
            "post_title": title, "post_excerpt": "", "post_status": "publish", "comment_status": "open",
            "ping_status": "closed", "post_password": "", "post_name": f"wine-{post_id}",
            "post_modified": modified, "post_modified_gmt": modified, "post_content_filtered": "",
            "post_parent": 0, "guid": f"https://shop.example/?p={post_id}", "menu_order": 0,
            "post_type": ptype, "post_mime_type": "", "comment_count": 0,
            "source_file": "web_a.xlsx", "source_row": i + 2,
        }
        out.append(tuple(values[f] for f in schemas.RAW_WEB.fieldNames()))
    return spark.createDataFrame(out, schemas.RAW_WEB)


def catalogue(spark: SparkSession, prices, shared_sku: bool = False):
    """ERP, link and web extracts of products 1..n with the given prices,
    each sold once under its own SKU (or all under one SKU)."""
    n = len(prices)
    e = erp(spark, [(i + 1, p) for i, p in enumerate(prices)])
    ln = links(spark, [(i + 1, "S1" if shared_sku else f"S{i + 1}") for i in range(n)])
    w = web(spark, [(100 + i, f"S{i + 1}", "product", T0, 1) for i in range(n)])
    return e, ln, w
