"""Typing, key cleaning and deduplication of the raw extracts.

Every deduplication keeps one whole row per key with ``row_number() = 1``
over a window ordered by a total order.  Spark plans this as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so a hot
key (such as a placeholder SKU carried by a tenth of all posts) is reduced
to one row per map task before anything moves across the network.  Web posts
are too wide to sort them all: the columns that decide are ranked alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarbook import schemas
from cellarbook.functions.casts import strict_cast
from cellarbook.functions.keys import normalize_key, priority_rank



def newest_line_first() -> list[Column]:
    """Greatest (source_file, source_row) first: the newest sheet row."""
    return [F.col("source_file").desc(), F.col("source_row").desc()]


def earliest_line_first() -> list[Column]:
    """Smallest (source_file, source_row) first: the earliest export line."""
    return [F.col("source_file").asc(), F.col("source_row").asc()]


def typed_projection(df: DataFrame, schema: T.StructType, keep_nan: bool = False) -> DataFrame:
    """Select the fields of ``schema`` from ``df``, each strictly cast.

    A missing column raises at analysis time; a value outside its target type
    fails the job instead of wrapping or becoming NULL.  Text passes through
    unchanged and NaN doubles become NULL, or stay NaN with ``keep_nan``.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in source:
            raise ValueError(f"missing column {field.name!r}; have {sorted(source)}")
        if keep_nan and isinstance(field.dataType, T.DoubleType):
            cols.append(F.col(field.name).cast("double").alias(field.name))
            continue
        cols.append(
            strict_cast(F.col(field.name), source[field.name], field.dataType, field.name).alias(
                field.name
            )
        )
    return df.select(*cols)


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not NULL."""
    return df.where(F.col(key).isNotNull())


def with_normalized_key(df: DataFrame, raw: str, out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) the normalised form of the text key ``raw``."""
    return df.withColumn(out or raw, normalize_key(raw))


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Normalise the text key in place and drop rows where it is NULL
    (NULL, empty, or made only of space separators)."""
    return with_normalized_key(df, key).where(F.col(key).isNotNull())


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first by ``order`` (a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_first_whole(df: DataFrame, keys: Sequence[str], order: Sequence[Column], by: Sequence[str]) -> DataFrame:
    """``keep_first`` for wide rows, of which only the first ones are sorted.

    ``by`` names the columns that ``order`` looks at.  These and the keys are
    ranked alone; the whole rows then pass by a hash table of the lines that
    come first.  Copies of a line are in one partition by then.
    """
    line = F.struct(*keys, *by).alias("_line")
    firsts = keep_first(df.select(*keys, *by), keys, order).select(line).hint("shuffle_hash")
    found = df.select("*", line).join(firsts, "_line")
    return keep_first(found, ["_line"], order).select(*df.columns)


def erp_clean(raw_erp: DataFrame) -> DataFrame:
    """Typed ERP products, one row per non-NULL product_id.

    Among rows of one id the newest sheet row (greatest source_file, then
    source_row) survives whole; copies that agree give that row.  Price, stock
    and web flag are neither corrected nor filtered.
    """
    typed = typed_projection(
        drop_null_keys(raw_erp, "product_id"),
        T.StructType(schemas.ERP_CLEAN.fields + schemas.LINEAGE),
    )
    best = keep_first(typed, ["product_id"], newest_line_first())
    return best.select(*schemas.ERP_CLEAN.fieldNames())


def liaison_clean(raw_links: DataFrame) -> DataFrame:
    """One link per non-NULL product_id with a normalised web key.

    The newest sheet row survives, even when its key is NULL; links without a
    web key stay until the join drops them.
    """
    typed = typed_projection(
        drop_null_keys(raw_links, "product_id"),
        T.StructType(schemas.LIAISON_CLEAN.fields + schemas.LINEAGE),
    ).withColumn("id_web", normalize_key("id_web"))
    best = keep_first(typed, ["product_id"], newest_line_first())
    return best.select(*schemas.LIAISON_CLEAN.fieldNames())


def web_typed(raw_web: DataFrame) -> DataFrame:
    """The raw web export cast to the clean column types, row for row."""
    return typed_projection(raw_web, schemas.TYPED_WEB)


def web_without_missing_sku(raw_web: DataFrame) -> DataFrame:
    """Web posts whose normalised SKU is not NULL, every column kept and
    ``sku`` replaced by its normalised value.  Repeated lines stay."""
    return drop_blank_keys(raw_web, "sku")


def best_post_order() -> list[Column]:
    """Survivor order among the posts of one SKU: product posts first, then
    latest modification (NULL oldest), then the earliest export line."""
    return [
        priority_rank("post_type").asc(),
        F.col("post_modified").desc_nulls_last(),
        *earliest_line_first(),
    ]


def web_clean(raw_web: DataFrame) -> DataFrame:
    """The best typed post per normalised SKU, key renamed ``clean_sku``.

    A SKU with only attachments keeps its best attachment.  post_id and the
    lineage columns are not output.
    """
    keyed = web_typed(raw_web.withColumn("sku", normalize_key("sku"))).where(
        F.col("sku").isNotNull()
    )
    best = keep_first_whole(keyed, ["sku"], best_post_order(), ["post_type", "post_modified", "source_file", "source_row"])
    return best.withColumnRenamed("sku", "clean_sku").select(*schemas.WEB_CLEAN.fieldNames())
