"""Price statistics, z-scores and the premium / ordinary split.

The statistics are one global aggregate (partial sums per task, one tiny
final merge).  Scores use the collected mean and deviation as literals, so
scoring is a narrow projection with no join and no unpartitioned window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook import schemas
from cellarbook.functions.casts import nan_to_null

PREMIUM_THRESHOLD = 2.0


# Exact accumulator for order-independent sums: each price is first taken as
# its share of the way from the lowest to the highest price and rounded once
# to 18 decimal places (a deterministic step).  Decimal addition is exact, so
# the sums do not depend on how rows are partitioned, and small differences
# count as much as large ones.
EXACT = "decimal(38,18)"


def price_stats(df: DataFrame, column: str = "price") -> DataFrame:
    """One row: products, priced, price_mean, price_sd (population), price_min,
    price_max.  NaN counts as missing.  Statistics are NULL when nothing is
    priced.

    Two passes (the range, then exact sums over it), so the figures - and
    every score derived from them - are identical whatever the partitioning.
    """
    st = collect_price_stats(df, column)
    return df.sparkSession.createDataFrame(
        [(st.products, st.priced, st.mean, st.sd, st.min, st.max)],
        "products bigint, priced bigint, price_mean double, price_sd double, price_min double, price_max double",
    )


@dataclass(frozen=True)
class PriceStats:
    products: int
    priced: int
    mean: float | None
    sd: float | None
    min: float | None
    max: float | None

    @property
    def constant(self) -> bool:
        """Non-NULL prices exist and are all equal (tested on the values,
        since a computed deviation of equal values can be a tiny positive)."""
        return self.priced > 0 and self.min == self.max


def first_pass_metrics(column: str = "price") -> list[Column]:
    """The aggregates of the first statistics pass, usable as ``observe``
    metrics of another action: products, priced, min, max."""
    p = nan_to_null(F.col(column))
    return [
        F.count(F.lit(1)).alias("products"),
        F.count(p).alias("priced"),
        F.min(p).alias("price_min"),
        F.max(p).alias("price_max"),
    ]


def finish_price_stats(df: DataFrame, first: dict, column: str = "price") -> PriceStats:
    """Complete the statistics from the first-pass figures with one pass for
    the exact sums of the scaled prices and of their squares."""
    priced, low, high = first["priced"], first["price_min"], first["price_max"]
    mean, sd = low, None if low is None else 0.0
    if priced and low < high:
        share = (nan_to_null(F.col(column)) - F.lit(low)) / F.lit(high - low)
        sums = df.agg(F.sum(share.cast(EXACT)).alias("one"), F.sum((share * share).cast(EXACT)).alias("two")).first()
        one, two = Fraction(sums["one"]), Fraction(sums["two"])
        mean = low + (high - low) * float(one / priced)
        sd = (high - low) * math.sqrt(max(Fraction(0), two / priced - (one / priced) ** 2))
    return PriceStats(first["products"], priced, mean, sd, low, high)


def collect_price_stats(df: DataFrame, column: str = "price") -> PriceStats:
    """The statistics of ``price_stats`` on the driver (one row)."""
    first = df.agg(*first_pass_metrics(column)).first().asDict()
    return finish_price_stats(df, first, column)


def zscore(column: str, stats: PriceStats) -> Column:
    """(x - mean) / population sd, unrounded; NULL for a missing value or when
    nothing is priced."""
    x = nan_to_null(F.col(column))
    if stats.priced == 0 or stats.sd is None or stats.sd == 0.0:
        return F.lit(None).cast("double")
    return (x - F.lit(stats.mean)) / F.lit(stats.sd)


def threshold_flag(score: Column, threshold: float = PREMIUM_THRESHOLD) -> Column:
    """True when the score is strictly above ``threshold``; a NULL score is
    false, so every row lands in exactly one segment."""
    return F.coalesce(score > F.lit(threshold), F.lit(False))


def score_products(merged: DataFrame, stats: PriceStats, threshold: float = PREMIUM_THRESHOLD) -> DataFrame:
    """The nine segment columns for every merged row."""
    z = zscore("price", stats)
    return merged.select(
        "product_id",
        "sku",
        "post_title",
        "price",
        "total_sales",
        "stock_quantity",
        "stock_status",
        z.alias("price_zscore"),
    ).withColumn("is_premium", threshold_flag(F.col("price_zscore"), threshold)).select(
        *schemas.SEGMENT_COLUMNS
    )


def segment_split(scored: DataFrame, flag: str = "is_premium") -> tuple[DataFrame, DataFrame]:
    """Flagged and unflagged rows; each row lands in exactly one part."""
    return scored.where(F.col(flag)), scored.where(~F.col(flag))


def validate_for_scoring(stats: PriceStats) -> None:
    """Refuse to score an empty table or prices that are all equal."""
    if stats.products == 0:
        raise ValueError("products_merged is empty: refusing to segment")
    if stats.constant:
        raise ValueError("all non-NULL prices are equal: the z-score is undefined")
