"""Joins of the clean tables.

Both joins are plain equi-joins that Catalyst plans as sort-merge joins, or
as broadcast joins when AQE measures one side under the broadcast threshold
at run time.  The inner joins get ``isnotnull`` filters inferred on their
keys, so the links without a web key never reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook import schemas


def erp_link_join(erp: DataFrame, links: DataFrame) -> DataFrame:
    """ERP products that have a link, with the link's web key (may be NULL)."""
    return erp.join(links, "product_id", "inner").select(
        "product_id", "id_web", "onsale_web", "price", "stock_quantity", "stock_status"
    )


def bridge_join(erp: DataFrame, links: DataFrame, web: DataFrame) -> DataFrame:
    """ERP products joined through the link table to their best web post.

    The web key compares as exact text: case, inner spaces and leading zeros
    matter.  Links with a NULL key or an unknown SKU drop out, and two
    products on one SKU give two rows.
    """
    web_cols = web.select(
        "clean_sku", "total_sales", "post_title", "post_name", "post_type", "post_date",
        "post_modified",
    )
    linked = erp.join(links.where(F.col("id_web").isNotNull()), "product_id", "inner")
    merged = linked.join(web_cols, linked["id_web"] == web_cols["clean_sku"], "inner")
    return merged.select(
        "product_id",
        "id_web",
        F.col("clean_sku").alias("sku"),
        "onsale_web",
        "price",
        "stock_quantity",
        "stock_status",
        "total_sales",
        "post_title",
        "post_name",
        "post_type",
        "post_date",
        "post_modified",
    ).select(*schemas.PRODUCTS_MERGED_COLUMNS)


def split_null_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows with a non-NULL key and rows with a NULL key.

    Outer joins keep NULL-keyed rows of the preserved side, and those rows all
    hash to one shuffle partition; splitting them off first keeps that
    partition from growing with the data.
    """
    return df.where(F.col(key).isNotNull()), df.where(F.col(key).isNull())


def hot_keys(df: DataFrame, key: str, share: float = 0.001) -> list:
    """Key values carried by more than ``share`` of the non-NULL rows.

    At most ``1 / share`` values can qualify, so the returned list has a size
    bound that does not grow with the data.  The counting aggregate is
    partial per task before its shuffle.
    """
    keyed = df.where(F.col(key).isNotNull())
    total = keyed.count()
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > F.lit(total * share))
    return [r[0] for r in hot.select(key).collect()]


def lookup_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, share: float = 0.001
) -> DataFrame:
    """Inner join of ``left`` to ``right`` whose ``right_key`` is unique.

    Left rows whose key is hot (more than ``share`` of the rows) join a
    broadcast of just the matching right rows - at most ``1 / share`` of
    them, one per hot key - so no single task receives a hot key's rows.  The
    other rows take an ordinary shuffle join.
    """
    hot = hot_keys(left, left_key, share)
    if not hot:
        return left.join(right, left[left_key] == right[right_key], "inner")
    is_hot = F.col(left_key).isin(hot)
    hot_right = right.where(F.col(right_key).isin(hot))
    hot_part = left.where(is_hot).join(F.broadcast(hot_right), left[left_key] == hot_right[right_key], "inner")
    cold_left = left.where(~is_hot)
    cold_part = cold_left.join(right, cold_left[left_key] == right[right_key], "inner")
    return hot_part.unionByName(cold_part)
