"""DuckDB SQL that states what several jobs return, for testing them.

Each constant is a self-contained query over the extracts registered as
views named ``erp_products``, ``sku_links`` and ``web_posts``.  Survivor
choices that the jobs leave open are pinned to the same rule the jobs use:
newest sheet row for ERP and links, earliest export line for tied posts.
"""

# Normalised text key: edge Unicode space separators removed, empty -> NULL.
_KEY = "nullif(regexp_replace(CAST({c} AS VARCHAR), '^\\p{{Zs}}+|\\p{{Zs}}+\\z', '', 'g'), '')"


def key(column: str) -> str:
    return _KEY.format(c=column)


ERP_CLEAN = """
SELECT product_id,
       CAST(onsale_web AS INTEGER) AS onsale_web,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       CAST(stock_quantity AS INTEGER) AS stock_quantity,
       stock_status
FROM erp_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_file DESC, source_row DESC) = 1
"""

LIAISON_CLEAN = f"""
SELECT product_id, {key('id_web')} AS id_web
FROM sku_links
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_file DESC, source_row DESC) = 1
"""

WEB_WITHOUT_MISSING_SKU = f"""
SELECT * REPLACE ({key('sku')} AS sku)
FROM web_posts
WHERE {key('sku')} IS NOT NULL
"""

WEB_CLEAN = f"""
WITH keyed AS (SELECT *, {key('sku')} AS clean_sku FROM web_posts)
SELECT clean_sku,
       CAST(virtual AS INTEGER) AS virtual, CAST(downloadable AS INTEGER) AS downloadable,
       CAST(rating_count AS INTEGER) AS rating_count,
       CASE WHEN isnan(average_rating) THEN NULL ELSE average_rating END AS average_rating,
       CAST(total_sales AS INTEGER) AS total_sales, tax_status, tax_class, post_author,
       post_date, post_date_gmt, post_content, post_title, post_excerpt, post_status,
       comment_status, ping_status, post_password, post_name, post_modified, post_modified_gmt,
       post_content_filtered, post_parent, guid, CAST(menu_order AS INTEGER) AS menu_order,
       post_type, post_mime_type, CAST(comment_count AS INTEGER) AS comment_count
FROM keyed
WHERE clean_sku IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY clean_sku
  ORDER BY CASE WHEN post_type = 'product' THEN 0 ELSE 1 END,
           post_modified DESC NULLS LAST, source_file, source_row) = 1
"""

ERP_LINK_JOIN = f"""
WITH erp AS ({ERP_CLEAN}), link AS ({LIAISON_CLEAN})
SELECT e.product_id, l.id_web, e.onsale_web, e.price, e.stock_quantity, e.stock_status
FROM erp e JOIN link l USING (product_id)
"""

PRODUCTS_MERGED = f"""
WITH erp AS ({ERP_CLEAN}), link AS ({LIAISON_CLEAN}), web AS ({WEB_CLEAN})
SELECT e.product_id, l.id_web, w.clean_sku AS sku, e.onsale_web, e.price, e.stock_quantity,
       e.stock_status, w.total_sales, w.post_title, w.post_name, w.post_type, w.post_date,
       w.post_modified
FROM erp e
JOIN link l ON e.product_id = l.product_id
JOIN web w ON l.id_web = w.clean_sku
"""

REVENUE_BY_PRODUCT = f"""
WITH pm AS ({PRODUCTS_MERGED})
SELECT product_id, sku, post_title, price, total_sales,
       round(price * total_sales * 100) / 100 AS revenue
FROM pm
"""

TOTAL_REVENUE = f"""
WITH r AS ({REVENUE_BY_PRODUCT})
SELECT CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_revenue FROM r
"""

TOP_REVENUE = f"""
WITH r AS ({REVENUE_BY_PRODUCT})
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank, *
FROM r
ORDER BY revenue DESC NULLS LAST, product_id
LIMIT 10
"""

PRICE_STATS = f"""
WITH pm AS ({PRODUCTS_MERGED})
SELECT count(*) AS products, count(price) AS priced, avg(price) AS price_mean,
       stddev_pop(price) AS price_sd, min(price) AS price_min, max(price) AS price_max
FROM pm
"""

SCORED = f"""
WITH pm AS ({PRODUCTS_MERGED}),
z AS (SELECT pm.*, (price - (SELECT avg(price) FROM pm)) / (SELECT stddev_pop(price) FROM pm) AS price_zscore
      FROM pm)
SELECT product_id, sku, post_title, price, total_sales, stock_quantity, stock_status,
       price_zscore, coalesce(price_zscore > 2.0, false) AS is_premium
FROM z
"""

PRICE_ZSCORES = f"SELECT product_id, price, price_zscore FROM ({SCORED})"

PREMIUM_WINES = f"SELECT * FROM ({SCORED}) WHERE is_premium"

ORDINARY_WINES = f"SELECT * FROM ({SCORED}) WHERE NOT is_premium"

TOP_PREMIUM = f"""
SELECT CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, sku, post_title, price, round(price_zscore * 100) / 100 AS price_zscore
FROM ({PREMIUM_WINES})
ORDER BY price DESC NULLS LAST, product_id
LIMIT 10
"""

KPI_SUMMARY = f"""
WITH s AS ({SCORED}),
r AS (SELECT *, round(price * total_sales * 100) / 100 AS revenue FROM s),
a AS (SELECT CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS t,
             CAST(count(*) AS DOUBLE) AS n,
             CAST(count(*) FILTER (WHERE is_premium) AS DOUBLE) AS p,
             CAST(count(*) FILTER (WHERE NOT is_premium) AS DOUBLE) AS o FROM r)
SELECT 'total_revenue' AS indicator, t AS value FROM a
UNION ALL SELECT 'products_count', n FROM a
UNION ALL SELECT 'premium_wines_count', p FROM a
UNION ALL SELECT 'ordinary_wines_count', o FROM a
"""

REVENUE_BY_STOCK_STATUS = f"""
WITH r AS (SELECT *, round(price * total_sales * 100) / 100 AS revenue FROM ({PRODUCTS_MERGED}))
SELECT stock_status, count(*) AS products, CAST(sum(stock_quantity) AS BIGINT) AS stock_units,
       CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM r GROUP BY stock_status
"""

REVENUE_BY_SEGMENT = f"""
WITH s AS (SELECT *, round(price * total_sales * 100) / 100 AS revenue FROM ({SCORED})),
seg AS (SELECT 'premium' AS segment, true AS flag UNION ALL SELECT 'ordinary', false),
agg AS (
  SELECT seg.segment, count(s.product_id) AS products,
         CAST(coalesce(sum(s.total_sales), 0) AS BIGINT) AS units,
         sum(CAST(round(s.revenue * 100) AS BIGINT)) AS c
  FROM seg LEFT JOIN s ON s.is_premium = seg.flag GROUP BY seg.segment),
withtot AS (SELECT *, (SELECT sum(CAST(round(revenue * 100) AS BIGINT)) FROM s) AS tc FROM agg)
SELECT segment, products, units, CAST(c AS DOUBLE) / 100 AS revenue,
       CASE WHEN tc <> 0 THEN CAST(c AS DOUBLE) / tc END AS revenue_share
FROM withtot
"""

PREMIUM_THRESHOLD_SWEEP = f"""
WITH s AS (SELECT price_zscore AS z, round(price * total_sales * 100) / 100 AS revenue
           FROM ({SCORED})),
t AS (SELECT unnest([1.0, 1.5, 2.0, 2.5, 3.0]::DOUBLE[]) AS threshold),
hits AS (
  SELECT t.threshold, count(s.z) AS premium_count,
         CAST(sum(CAST(round(s.revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS premium_revenue
  FROM t LEFT JOIN s ON s.z > t.threshold GROUP BY t.threshold)
SELECT threshold, premium_count, premium_revenue,
       CASE WHEN (SELECT count(*) FROM s) > 0 THEN premium_count / (SELECT count(*) FROM s) END AS product_share
FROM hits
"""

REVENUE_PARETO = f"""
WITH r AS (
  -- revenue is NULL exactly when price or total_sales is NULL
  SELECT product_id, revenue FROM ({REVENUE_BY_PRODUCT})
  WHERE price IS NOT NULL AND total_sales IS NOT NULL),
c AS (SELECT product_id, revenue, CAST(round(revenue * 100) AS BIGINT) AS rc FROM r)
SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS rank, product_id, revenue,
       CAST(sum(rc) OVER (ORDER BY revenue DESC, product_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100
         AS cumulative_revenue,
       CASE WHEN sum(rc) OVER () <> 0
            THEN CAST(sum(rc) OVER (ORDER BY revenue DESC, product_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
                 / sum(rc) OVER ()
       END AS cumulative_share
FROM c
"""

EXPORT_ORDER = f"""
SELECT 'premium' AS segment,
       row_number() OVER (ORDER BY price DESC NULLS LAST, product_id) AS position, product_id, price
FROM ({PREMIUM_WINES})
UNION ALL
SELECT 'ordinary', row_number() OVER (ORDER BY price DESC NULLS LAST, product_id), product_id, price
FROM ({ORDINARY_WINES})
"""

WEB_POSTS_PER_SKU = f"""
SELECT {key('sku')} AS sku, count(*) AS posts,
       count(*) FILTER (WHERE post_type = 'product') AS product_posts,
       count(*) FILTER (WHERE post_type = 'attachment') AS attachment_posts,
       count(*) FILTER (WHERE post_type IS NULL OR post_type NOT IN ('product', 'attachment')) AS other_posts,
       count(DISTINCT post_id) AS distinct_posts, max(post_modified) AS latest_modified
FROM web_posts WHERE {key('sku')} IS NOT NULL GROUP BY 1
"""

KEY_DISTINCT_COUNTS = f"""
SELECT 'erp_products' AS table_name, 'product_id' AS column_name, count(*) AS rows,
       count(product_id) AS non_null, count(DISTINCT product_id) AS distinct_values FROM erp_products
UNION ALL SELECT 'sku_links', 'product_id', count(*), count(product_id), count(DISTINCT product_id) FROM sku_links
UNION ALL SELECT 'sku_links', 'id_web', count(*), count({key('id_web')}), count(DISTINCT {key('id_web')}) FROM sku_links
UNION ALL SELECT 'web_posts', 'sku', count(*), count({key('sku')}), count(DISTINCT {key('sku')}) FROM web_posts
UNION ALL SELECT 'web_posts', 'post_id', count(*), count(post_id), count(DISTINCT post_id) FROM web_posts
"""

DUPLICATE_KEY_REPORT = """
SELECT 'erp_products' AS source, product_id, count(*) AS copies,
       count(DISTINCT (onsale_web, CASE WHEN isnan(price) THEN NULL ELSE price END, stock_quantity, stock_status)) AS versions,
       count(DISTINCT (onsale_web, CASE WHEN isnan(price) THEN NULL ELSE price END, stock_quantity, stock_status)) > 1 AS conflicting
FROM erp_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'sku_links', product_id, count(*), count(DISTINCT row(id_web)), count(DISTINCT row(id_web)) > 1
FROM sku_links WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
"""

CLEANING_REJECTS = f"""
WITH e AS (
  SELECT source_file, source_row, product_id,
         row_number() OVER (PARTITION BY product_id ORDER BY source_file DESC, source_row DESC) AS rn
  FROM erp_products),
l AS (
  SELECT source_file, source_row, product_id,
         row_number() OVER (PARTITION BY product_id ORDER BY source_file DESC, source_row DESC) AS rn
  FROM sku_links),
w AS (
  SELECT source_file, source_row, {key('sku')} AS k,
         row_number() OVER (PARTITION BY {key('sku')}
           ORDER BY CASE WHEN post_type = 'product' THEN 0 ELSE 1 END,
                    post_modified DESC NULLS LAST, source_file, source_row) AS rn
  FROM web_posts)
SELECT 'erp_products' AS source, source_file, source_row, CAST(product_id AS VARCHAR) AS key_value,
       CASE WHEN product_id IS NULL THEN 'null_key' ELSE 'duplicate' END AS reason
FROM e WHERE product_id IS NULL OR rn > 1
UNION ALL
SELECT 'sku_links', source_file, source_row, CAST(product_id AS VARCHAR),
       CASE WHEN product_id IS NULL THEN 'null_key' ELSE 'duplicate' END
FROM l WHERE product_id IS NULL OR rn > 1
UNION ALL
SELECT 'web_posts', source_file, source_row, k, CASE WHEN k IS NULL THEN 'blank_key' ELSE 'duplicate' END
FROM w WHERE k IS NULL OR rn > 1
"""

UNMATCHED_ERP_PRODUCTS = f"""
WITH erp AS ({ERP_CLEAN}), link AS ({LIAISON_CLEAN}), web AS ({WEB_CLEAN})
SELECT e.product_id, e.price, l.id_web,
       CASE WHEN l.product_id IS NULL THEN 'no_link'
            WHEN l.id_web IS NULL THEN 'no_web_key' ELSE 'unknown_sku' END AS reason
FROM erp e LEFT JOIN link l USING (product_id)
WHERE l.id_web IS NULL OR l.id_web NOT IN (SELECT clean_sku FROM web)
"""

UNMATCHED_WEB_SKUS = f"""
WITH link AS ({LIAISON_CLEAN}), web AS ({WEB_CLEAN})
SELECT clean_sku AS sku, post_type, post_title, total_sales
FROM web WHERE clean_sku NOT IN (SELECT id_web FROM link WHERE id_web IS NOT NULL)
"""

DANGLING_LINKS = f"""
WITH erp AS ({ERP_CLEAN}), link AS ({LIAISON_CLEAN}), web AS ({WEB_CLEAN}),
f AS (
  SELECT product_id, id_web,
         product_id IN (SELECT product_id FROM erp) AS in_erp,
         id_web IN (SELECT clean_sku FROM web) AS sku_found
  FROM link WHERE id_web IS NOT NULL)
SELECT * FROM f WHERE NOT (in_erp AND sku_found)
"""

SHARED_SKU_PRODUCTS = f"""
WITH pm AS ({PRODUCTS_MERGED}),
c AS (SELECT sku, count(*) AS products FROM pm GROUP BY sku HAVING count(*) >= 2)
SELECT pm.sku, pm.product_id, c.products, pm.total_sales, pm.price FROM pm JOIN c USING (sku)
"""

ATTACHMENT_ONLY_MATCHES = f"""
SELECT product_id, sku, post_type, post_title, total_sales, post_modified
FROM ({PRODUCTS_MERGED}) WHERE post_type IS DISTINCT FROM 'product'
"""

NORMALIZE_KEY = f"""
SELECT 'sku_links' AS source, source_file, source_row, id_web AS raw_key, {key('id_web')} AS key FROM sku_links
UNION ALL
SELECT 'web_posts', source_file, source_row, sku, {key('sku')} FROM web_posts
"""

ATTACHMENT_ROOT_POST = """
WITH RECURSIVE ids AS (SELECT DISTINCT post_id FROM web_posts),
par AS (
  SELECT w.post_id, min(w.post_parent) AS parent
  FROM web_posts w JOIN ids i ON w.post_parent = i.post_id
  WHERE w.post_parent <> 0 GROUP BY w.post_id),
nodes AS (SELECT i.post_id, p.parent FROM ids i LEFT JOIN par p USING (post_id)),
n AS (SELECT count(*) AS c FROM nodes),
walk(post_id, cur, depth) AS (
  SELECT post_id, post_id, 0 FROM nodes
  UNION ALL
  SELECT w.post_id, nd.parent, w.depth + 1
  FROM walk w JOIN nodes nd ON nd.post_id = w.cur, n
  WHERE nd.parent IS NOT NULL AND w.depth < n.c),
ends AS (
  SELECT w.post_id, w.cur AS root_post_id, CAST(w.depth AS INTEGER) AS depth
  FROM walk w JOIN nodes nd ON nd.post_id = w.cur WHERE nd.parent IS NULL)
SELECT i.post_id, e.root_post_id, e.depth FROM ids i LEFT JOIN ends e USING (post_id)
"""

KEY_REPAIR_CANDIDATES = f"""
WITH erp AS ({ERP_CLEAN}), link AS ({LIAISON_CLEAN}), web AS ({WEB_CLEAN}),
unknown AS (
  SELECT l.product_id, l.id_web FROM erp e JOIN link l USING (product_id)
  WHERE l.id_web IS NOT NULL AND l.id_web NOT IN (SELECT clean_sku FROM web)),
canon_l AS (
  SELECT *, regexp_replace(regexp_replace(lower(id_web), '^([0-9]+)\\.0+$', '\\1'), '^0+([0-9])', '\\1') AS k
  FROM unknown),
canon_w AS (
  SELECT clean_sku, regexp_replace(regexp_replace(lower(clean_sku), '^([0-9]+)\\.0+$', '\\1'), '^0+([0-9])', '\\1') AS k
  FROM web)
SELECT l.product_id, l.id_web, w.clean_sku AS candidate_sku, l.k AS canonical_key
FROM canon_l l JOIN canon_w w USING (k)
"""


def _profile(table: str, schema) -> str:
    from pyspark.sql import types as T

    parts = []
    for i, f in enumerate(schema.fields):
        missing = f"{f.name} IS NULL"
        if isinstance(f.dataType, T.DoubleType):
            missing += f" OR isnan({f.name})"
        parts.append(
            f"SELECT '{table}' AS source, '{f.name}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
            f"count(*) AS row_count, count(*) FILTER (WHERE {missing}) AS null_count FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


def _inspect_sources() -> str:
    from cellarbook import schemas

    return "\nUNION ALL ".join(
        [_profile("erp_products", schemas.RAW_ERP), _profile("sku_links", schemas.RAW_LINKS), _profile("web_posts", schemas.RAW_WEB)]
    )


INSPECT_SOURCES = _inspect_sources()

STAGE_ROW_COUNTS = f"""
SELECT CAST(1 AS INTEGER) AS stage_order, 'raw_erp' AS table_name, count(*) AS row_count FROM erp_products
UNION ALL SELECT 2, 'raw_liaison', count(*) FROM sku_links
UNION ALL SELECT 3, 'raw_web', count(*) FROM web_posts
UNION ALL SELECT 4, 'erp_clean', count(*) FROM ({ERP_CLEAN})
UNION ALL SELECT 5, 'liaison_clean', count(*) FROM ({LIAISON_CLEAN})
UNION ALL SELECT 6, 'web_without_missing_sku', count(*) FROM ({WEB_WITHOUT_MISSING_SKU})
UNION ALL SELECT 7, 'web_clean', count(*) FROM ({WEB_CLEAN})
UNION ALL SELECT 8, 'products_merged', count(*) FROM ({PRODUCTS_MERGED})
UNION ALL SELECT 9, 'revenue_by_product', count(*) FROM ({REVENUE_BY_PRODUCT})
UNION ALL SELECT 10, 'premium_wines', count(*) FROM ({PREMIUM_WINES})
UNION ALL SELECT 11, 'ordinary_wines', count(*) FROM ({ORDINARY_WINES})
"""

CHECK_UNIQUE = f"""
WITH pm AS ({PRODUCTS_MERGED})
SELECT 'unique' AS check_name, 'products_merged.product_id' AS subject,
       CAST(count(*) - count(DISTINCT product_id) AS DOUBLE) AS actual, 0.0 AS expected,
       count(*) = count(DISTINCT product_id) AS passed FROM pm
UNION ALL
SELECT 'unique', 'products_merged.sku', CAST(count(*) - count(DISTINCT sku) AS DOUBLE), 0.0,
       count(*) = count(DISTINCT sku) FROM pm
"""

CHECK_NON_EMPTY = f"""
SELECT 'non_empty' AS check_name, 'products_merged' AS subject, CAST(count(*) AS DOUBLE) AS actual,
       0.0 AS expected, count(*) > 0 AS passed
FROM ({PRODUCTS_MERGED})
"""

CHECK_VARIANCE = f"""
SELECT 'variance' AS check_name, 'products_merged.price' AS subject, stddev_pop(price) AS actual,
       0.0 AS expected, NOT (count(price) > 0 AND min(price) = max(price)) AS passed
FROM ({PRODUCTS_MERGED})
"""

STOCK_VALUE_BY_STATUS = f"""
SELECT stock_status, count(*) AS products,
       count(*) FILTER (WHERE stock_quantity > 0) AS stocked_products,
       CAST(coalesce(sum(stock_quantity) FILTER (WHERE stock_quantity > 0), 0) AS BIGINT) AS units_in_stock,
       CAST(sum(CAST(round(round(price * stock_quantity * 100) / 100 * 100) AS BIGINT))
            FILTER (WHERE stock_quantity > 0) AS DOUBLE) / 100 AS stock_value,
       count(*) FILTER (WHERE stock_quantity > 0 AND price IS NULL) AS unpriced_stocked_products
FROM ({ERP_CLEAN})
GROUP BY stock_status
"""

PRICE_BAND_REPORT = f"""
WITH r AS (SELECT *, round(price * total_sales * 100) / 100 AS revenue FROM ({PRODUCTS_MERGED})),
b AS (SELECT *, CAST(floor(price / 10.0) * 10.0 AS DOUBLE) AS band_from FROM r)
SELECT band_from, band_from + 10.0 AS band_to, count(*) AS products,
       CAST(coalesce(sum(total_sales), 0) AS BIGINT) AS units,
       CAST(sum(CAST(round(revenue * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM b GROUP BY band_from
"""
