"""Revenue per product and in total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.money import exact_cents_sum, round_half_away


def revenue_by_product(merged: DataFrame) -> DataFrame:
    """Price times units sold, rounded to cents per row (halves away from
    zero after scaling by 100).  NULL when either operand is NULL; zero and
    negative values are kept."""
    return merged.select(
        "product_id",
        "sku",
        "post_title",
        "price",
        "total_sales",
        round_half_away(F.col("price") * F.col("total_sales")).alias("revenue"),
    )


def total_revenue(revenue: DataFrame) -> DataFrame:
    """One row: the exact sum of the already rounded revenues, in euros.

    The sum is taken in whole cents, so it does not depend on the order or
    the partitioning of the rows.  NULL when no revenue is non-NULL.
    """
    return revenue.agg(exact_cents_sum("revenue").alias("total_revenue"))
