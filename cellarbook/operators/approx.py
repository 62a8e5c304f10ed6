"""Approximate answers for sizing and monitoring at scale.

All three avoid a shuffle of every distinct value: HyperLogLog++ sketches
for distinct counts, Greenwald-Khanna summaries for quantiles, and a
frequent-items sketch followed by exact counts of its few candidates for
heavy keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def approx_distinct(frames: Sequence[tuple[str, str, DataFrame, Column]], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per (table, column); ``rsd`` is the
    relative standard deviation of the HyperLogLog++ sketch."""
    parts = [
        df.select(key.alias("_k")).agg(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.approx_count_distinct("_k", rsd).cast("long").alias("estimate"),
        )
        for table, column, df, key in frames
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float] = QUANTILE_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """One row per probability p with a value of ``column`` whose rank is
    within ``1 / accuracy`` of p (NULL and NaN skipped).  No rows when the
    column has no value."""
    x = F.when(~F.isnan(F.col(column)), F.col(column))
    probs = [float(p) for p in probabilities]
    agg = df.select(x.alias("_x")).agg(
        F.count("_x").alias("_n"),
        F.percentile_approx("_x", F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q"),
    )
    return (
        agg.where(F.col("_n") > 0)
        .select(F.posexplode("_q").alias("_i", "price_quantile"))
        .select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"), "price_quantile")
    )


def frequent_keys(df: DataFrame, key: str, min_share: float = 0.01, floor_share: float = 0.005) -> DataFrame:
    """Keys carried by a large share of the non-NULL rows.

    Every key above ``min_share`` is reported and none below ``floor_share``.
    A frequent-items sketch with support ``floor_share`` proposes at most
    ``1 / floor_share`` candidates (no key above the support is missed); the
    candidates are then counted exactly in one pass with a broadcast filter,
    and reported when their share is at least the midpoint of the two bounds.
    """
    keyed = df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull())
    candidates = keyed.stat.freqItems(["_k"], support=floor_share).first()[0] or []
    cut = (min_share + floor_share) / 2
    total = keyed.count()
    if not candidates or total == 0:
        counted = keyed.limit(0).groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    else:
        counted = keyed.where(F.col("_k").isin(list(candidates))).groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    n = F.lit(max(total, 1))
    return counted.where(F.col("_n") >= n * F.lit(cut)).select(
        F.col("_k").alias(key),
        F.col("_n").alias("estimated_posts"),
        (F.col("_n") / n).alias("share"),
    )
