"""Where rows go missing: rejected raw rows and join leftovers.

Rows that did not survive a deduplication are found by anti-joining the
survivors' lineage (source_file, source_row) rather than by numbering every
row of a key, so a key carried by a large share of the rows never has to be
sorted whole inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.keys import normalize_key
from cellarbook.operators.clean import best_post_order, keep_first, newest_line_first
from cellarbook.operators.joins import split_null_keys

LINEAGE = ["source_file", "source_row"]
REJECT_COLUMNS = ["source", "source_file", "source_row", "key_value", "reason"]


def _rejects(keyed: DataFrame, source: str, order, blank_reason: str) -> DataFrame:
    """``keyed`` has columns _key, lineage and the order columns."""
    present, missing = split_null_keys(keyed, "_key")
    survivors = keep_first(present, ["_key"], order).select(*LINEAGE)
    dupes = present.join(survivors, LINEAGE, "left_anti")
    return (
        missing.select(F.lit(source).alias("source"), *LINEAGE, F.lit(None).cast("string").alias("key_value"), F.lit(blank_reason).alias("reason"))
        .unionByName(
            dupes.select(F.lit(source).alias("source"), *LINEAGE, F.col("_key").cast("string").alias("key_value"), F.lit("duplicate").alias("reason"))
        )
    )


def cleaning_rejects(raw_erp: DataFrame, raw_links: DataFrame, raw_web: DataFrame) -> DataFrame:
    """Every raw row that erp_clean, liaison_clean or web_clean leaves out,
    with its reason: null_key, blank_key or duplicate."""
    erp = raw_erp.select(F.col("product_id").alias("_key"), *LINEAGE)
    links = raw_links.select(F.col("product_id").alias("_key"), *LINEAGE)
    web = raw_web.select(normalize_key("sku").alias("_key"), "post_type", "post_modified", *LINEAGE)
    return (
        _rejects(erp, "erp_products", newest_line_first(), "null_key")
        .unionByName(_rejects(links, "sku_links", newest_line_first(), "null_key"))
        .unionByName(_rejects(web, "web_posts", best_post_order(), "blank_key"))
        .select(*REJECT_COLUMNS)
    )


def unmatched_erp_products(erp: DataFrame, links: DataFrame, web: DataFrame) -> DataFrame:
    """Clean ERP products absent from the merged catalogue, with the reason:
    no_link, no_web_key or unknown_sku."""
    linked = erp.select("product_id", "price").join(
        links.select("product_id", "id_web", F.lit(True).alias("_linked")), "product_id", "left"
    )
    keyed, unkeyed = split_null_keys(linked, "id_web")
    skus = web.select(F.col("clean_sku").alias("id_web"))
    unknown = keyed.join(skus, "id_web", "left_anti").withColumn("reason", F.lit("unknown_sku"))
    no_key = unkeyed.withColumn(
        "reason", F.when(F.col("_linked"), F.lit("no_web_key")).otherwise(F.lit("no_link"))
    )
    return unknown.unionByName(no_key).select("product_id", "price", "id_web", "reason")


def unmatched_web_skus(links: DataFrame, web: DataFrame) -> DataFrame:
    """Clean web SKUs that no link names, with their survivor's details."""
    named = links.where(F.col("id_web").isNotNull()).select(F.col("id_web").alias("clean_sku")).distinct()
    return web.join(named, "clean_sku", "left_anti").select(
        F.col("clean_sku").alias("sku"), "post_type", "post_title", "total_sales"
    )


def dangling_links(erp: DataFrame, links: DataFrame, web: DataFrame) -> DataFrame:
    """Links with a web key that miss the ERP, the web shop, or both."""
    keyed = links.where(F.col("id_web").isNotNull())
    ids = erp.select("product_id", F.lit(True).alias("in_erp"))
    skus = web.select(F.col("clean_sku").alias("id_web"), F.lit(True).alias("sku_found"))
    flagged = keyed.join(ids, "product_id", "left").join(skus, "id_web", "left").select(
        "product_id",
        "id_web",
        F.coalesce("in_erp", F.lit(False)).alias("in_erp"),
        F.coalesce("sku_found", F.lit(False)).alias("sku_found"),
    )
    return flagged.where(~(F.col("in_erp") & F.col("sku_found")))


def shared_sku_products(merged: DataFrame) -> DataFrame:
    """Merged rows whose SKU is on two or more merged rows."""
    shared = merged.groupBy("sku").agg(F.count(F.lit(1)).alias("products")).where(F.col("products") >= 2)
    return merged.join(shared, "sku").select("sku", "product_id", "products", "total_sales", "price")


def attachment_only_matches(merged: DataFrame) -> DataFrame:
    """Merged rows whose web record is not a product post (NULL included)."""
    return merged.where(~F.col("post_type").eqNullSafe("product")).select(
        "product_id", "sku", "post_type", "post_title", "total_sales", "post_modified"
    )


def canonical_key(c):
    """A loose form of a web key used only to propose repairs: lower case,
    a trailing decimal '.0' dropped, and leading zeros of a numeric key
    dropped (keeping one digit)."""
    lowered = F.lower(F.col(c) if isinstance(c, str) else c)
    no_fraction = F.regexp_replace(lowered, r"^([0-9]+)\.0+$", "$1")
    return F.regexp_replace(no_fraction, r"^0+([0-9])", "$1")


def key_repair_candidates(erp: DataFrame, links: DataFrame, web: DataFrame) -> DataFrame:
    """For ERP products whose link key matches no web SKU exactly, the web SKUs
    that match it once case, a '.0' suffix and leading zeros are ignored.

    The exact join stays the rule; this only lists the repairs a data steward
    could make in the link sheet.
    """
    keyed = erp.select("product_id").join(links.where(F.col("id_web").isNotNull()), "product_id")
    skus = web.select("clean_sku")
    unknown = keyed.join(skus, keyed["id_web"] == skus["clean_sku"], "left_anti")
    loose_links = unknown.withColumn("_canon", canonical_key("id_web"))
    loose_web = skus.withColumn("_canon", canonical_key("clean_sku"))
    return loose_links.join(loose_web, "_canon").select(
        "product_id", "id_web", F.col("clean_sku").alias("candidate_sku"), F.col("_canon").alias("canonical_key")
    )
