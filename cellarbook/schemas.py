"""Declared schemas of the raw extracts and of the clean tables."""

from __future__ import annotations

from pyspark.sql import types as T

LONG, INT, DOUBLE, STRING, TS = (
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.StringType(),
    T.TimestampNTZType(),
)

LINEAGE = [T.StructField("source_file", STRING), T.StructField("source_row", LONG)]


def _struct(pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in pairs])


# Raw ERP product sheet, one row per sheet row.
RAW_ERP = _struct(
    [
        ("product_id", LONG),
        ("onsale_web", LONG),
        ("price", DOUBLE),
        ("stock_quantity", LONG),
        ("stock_status", STRING),
        ("source_file", STRING),
        ("source_row", LONG),
    ]
)

# Raw product-to-SKU link sheet.
RAW_LINKS = _struct(
    [("product_id", LONG), ("id_web", STRING), ("source_file", STRING), ("source_row", LONG)]
)

# Raw order lines of the web shop.
RAW_SALES = _struct(
    [
        ("order_id", LONG),
        ("order_line", LONG),
        ("sku", STRING),
        ("ordered_at", TS),
        ("quantity", LONG),
        ("source_file", STRING),
        ("source_row", LONG),
    ]
)

# The 28 web-shop columns in export order (without post_id and lineage).
WEB_COLUMNS = [
    "sku", "virtual", "downloadable", "rating_count", "average_rating", "total_sales",
    "tax_status", "tax_class", "post_author", "post_date", "post_date_gmt", "post_content",
    "post_title", "post_excerpt", "post_status", "comment_status", "ping_status",
    "post_password", "post_name", "post_modified", "post_modified_gmt",
    "post_content_filtered", "post_parent", "guid", "menu_order", "post_type",
    "post_mime_type", "comment_count",
]

_RAW_WEB_TYPES = {
    "post_id": LONG, "virtual": LONG, "downloadable": LONG, "rating_count": LONG,
    "average_rating": DOUBLE, "total_sales": LONG, "post_author": LONG, "post_date": TS,
    "post_date_gmt": TS, "post_modified": TS, "post_modified_gmt": TS, "post_parent": LONG,
    "menu_order": LONG, "comment_count": LONG,
}

# Raw web-shop post export.
RAW_WEB = _struct(
    [("post_id", LONG)]
    + [(c, _RAW_WEB_TYPES.get(c, STRING)) for c in WEB_COLUMNS]
    + [("source_file", STRING), ("source_row", LONG)]
)

_TYPED_WEB_TYPES = dict(
    _RAW_WEB_TYPES,
    virtual=INT, downloadable=INT, rating_count=INT, total_sales=INT, menu_order=INT,
    comment_count=INT,
)

# The web export cast to the clean column types.
TYPED_WEB = _struct(
    [("post_id", LONG)]
    + [(c, _TYPED_WEB_TYPES.get(c, STRING)) for c in WEB_COLUMNS]
    + [("source_file", STRING), ("source_row", LONG)]
)

# Clean ERP products: one row per product_id.
ERP_CLEAN = _struct(
    [
        ("product_id", LONG),
        ("onsale_web", INT),
        ("price", DOUBLE),
        ("stock_quantity", INT),
        ("stock_status", STRING),
    ]
)

# Clean links: one row per product_id.
LIAISON_CLEAN = _struct([("product_id", LONG), ("id_web", STRING)])

# Best web post per normalised SKU.
WEB_CLEAN = _struct(
    [("clean_sku", STRING)]
    + [(c, _TYPED_WEB_TYPES.get(c, STRING)) for c in WEB_COLUMNS if c != "sku"]
)

PRODUCTS_MERGED_COLUMNS = [
    "product_id", "id_web", "sku", "onsale_web", "price", "stock_quantity", "stock_status",
    "total_sales", "post_title", "post_name", "post_type", "post_date", "post_modified",
]

REVENUE_COLUMNS = ["product_id", "sku", "post_title", "price", "total_sales", "revenue"]

SEGMENT_COLUMNS = [
    "product_id", "sku", "post_title", "price", "total_sales", "stock_quantity",
    "stock_status", "price_zscore", "is_premium",
]

CHECK_SCHEMA = _struct(
    [
        ("check_name", STRING),
        ("subject", STRING),
        ("actual", DOUBLE),
        ("expected", DOUBLE),
        ("passed", T.BooleanType()),
    ]
)
