"""Profiles of the raw extracts: missing values, key counts, posts per SKU
and repeated ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarbook.functions.casts import nan_to_null
from cellarbook.functions.keys import normalize_key


def _missing(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def source_profile(df: DataFrame, source: str) -> DataFrame:
    """One row per column: source, column_name, position (1-based),
    row_count and null_count (NULL, or NaN for doubles).  Blank strings are
    not missing.  One pass over the table."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_missing(f)).alias(f"_n{i}") for i, f in enumerate(fields)
    ]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"{i + 1}, '{f.name}', `_n{i}`" for i, f in enumerate(fields))
    return wide.selectExpr(
        f"stack({len(fields)}, {pairs}) as (position, column_name, null_count)", "_rows"
    ).select(
        F.lit(source).alias("source"),
        "column_name",
        F.col("position").cast("int").alias("position"),
        F.col("_rows").alias("row_count"),
        F.col("null_count").cast("long").alias("null_count"),
    )


def key_distinct_counts(frames: Sequence[tuple[str, str, DataFrame, Column]]) -> DataFrame:
    """Rows, non-NULL rows and exact distinct non-NULL values of each key.

    ``frames`` holds (table_name, column_name, table, key expression).
    """
    parts = []
    for table, column, df, key in frames:
        parts.append(
            df.select(key.alias("_k")).agg(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count("_k").alias("non_null"),
                F.count_distinct("_k").alias("distinct_values"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def web_posts_per_sku(raw_web: DataFrame) -> DataFrame:
    """Post counts per normalised SKU by post type.  The aggregation is
    partial per task first, so a hot placeholder SKU is pre-counted before
    the shuffle."""
    keyed = raw_web.select(
        normalize_key("sku").alias("sku"), "post_type", "post_id", "post_modified"
    ).where(F.col("sku").isNotNull())
    t = F.col("post_type")
    return keyed.groupBy("sku").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(t == "product").alias("product_posts"),
        F.count_if(t == "attachment").alias("attachment_posts"),
        F.count_if(t.isNull() | ~t.isin("product", "attachment")).alias("other_posts"),
        F.count_distinct("post_id").alias("distinct_posts"),
        F.max("post_modified").alias("latest_modified"),
    )


def duplicate_keys(df: DataFrame, source: str, key: str, data_columns: Sequence[str]) -> DataFrame:
    """Keys on two or more rows with their copies and distinct versions of
    the data columns (NaN counted as NULL, NULL equal to NULL)."""
    cols = []
    for f in df.schema.fields:
        if f.name in data_columns:
            c = F.col(f.name)
            cols.append((nan_to_null(c) if isinstance(f.dataType, T.DoubleType) else c).alias(f.name))
    version = F.struct(*cols)
    grouped = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(version).alias("versions"))
        .where(F.col("copies") >= 2)
    )
    return grouped.select(
        F.lit(source).alias("source"),
        F.col(key).alias("product_id"),
        "copies",
        "versions",
        (F.col("versions") > 1).alias("conflicting"),
    )
