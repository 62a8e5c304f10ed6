"""DuckDB SQL that states what the jobs over dated order lines return, for testing them.

Like ``expected_sql``, with the order lines as a further view ``sales_lines``.
"""

from cellarbook.plans.expected_sql import ERP_LINK_JOIN, PRODUCTS_MERGED, WEB_CLEAN, key

COUNTED_LINES = f"""
SELECT * REPLACE ({key('sku')} AS sku) FROM sales_lines
QUALIFY row_number() OVER (PARTITION BY order_id, order_line ORDER BY source_file DESC, source_row DESC) = 1
"""

REVENUE_BY_MONTH = f"""
WITH lines AS MATERIALIZED (
  SELECT sku, CAST(date_trunc('month', ordered_at) AS DATE) AS month, sum(coalesce(quantity, 0)) AS units FROM ({COUNTED_LINES}) GROUP BY 1, 2
), products AS MATERIALIZED (SELECT sku, price FROM ({PRODUCTS_MERGED})
), months AS (
  SELECT month, sum(units) AS units, sum(CAST(round(price * units * 100) AS BIGINT)) AS cents FROM lines JOIN products USING (sku) GROUP BY month
)
SELECT month, CAST(units AS BIGINT) AS units, cents / 100 AS revenue,
       CASE WHEN month IS NOT NULL THEN (cents - sum(cents) OVER (ORDER BY month RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING)) / 100 END AS change
FROM months
"""

SALES_COUNTER_GAPS = f"""
WITH sold AS (SELECT sku, sum(coalesce(quantity, 0)) AS units FROM ({COUNTED_LINES}) WHERE sku IS NOT NULL GROUP BY sku)
SELECT coalesce(s.sku, w.clean_sku) AS sku, CAST(s.units AS BIGINT) AS sold_units, w.total_sales, CAST(coalesce(s.units, 0) - coalesce(w.total_sales, 0) AS BIGINT) AS gap
FROM sold s FULL JOIN ({WEB_CLEAN}) w ON s.sku = w.clean_sku
WHERE coalesce(s.units, 0) <> coalesce(w.total_sales, 0)
"""

SALES_OUTCOMES = f"""
WITH marked AS (
  SELECT * REPLACE ({key('sku')} AS sku), CAST(date_trunc('month', ordered_at) AS DATE) AS month,
         EXISTS (SELECT 1 FROM sales_lines o WHERE o.order_id = l.order_id AND o.order_line = l.order_line
                 AND (o.source_file > l.source_file OR o.source_file = l.source_file AND o.source_row > l.source_row)) AS superseded
  FROM sales_lines l
), joined AS (
  SELECT l.*, m.product_id, m.price FROM marked l LEFT JOIN ({PRODUCTS_MERGED}) m ON l.sku = m.sku AND NOT l.superseded
)
SELECT source_file, source_row, order_id, order_line,
       CASE WHEN superseded THEN 'superseded' WHEN sku IS NULL THEN 'no_sku' WHEN product_id IS NULL THEN 'unknown_sku' ELSE 'counted' END AS outcome,
       sku, product_id, month, quantity, price, round(price * quantity * 100) / 100 AS revenue
FROM joined
"""

STOCK_COVERAGE = f"""
WITH lines AS (SELECT *, max(ordered_at) OVER () - INTERVAL 365 DAY AS since FROM ({COUNTED_LINES})),
sold AS (
  SELECT sku, max(ordered_at) FILTER (quantity > 0) AS last_sold, sum(quantity) FILTER (ordered_at > since) AS units FROM lines WHERE sku IS NOT NULL GROUP BY sku
)
SELECT m.product_id, m.sku, m.stock_quantity, s.last_sold, CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold,
       CASE WHEN s.units > 0 THEN 365 * m.stock_quantity / s.units END AS days_left
FROM ({PRODUCTS_MERGED}) m LEFT JOIN sold s ON m.sku = s.sku
"""

SHOP_STATUS_CONFLICTS = f"""
SELECT l.product_id, w.clean_sku AS sku, l.onsale_web, w.post_status, l.stock_quantity, CASE l.onsale_web WHEN 1 THEN 'hidden' ELSE 'shown' END AS conflict
FROM ({ERP_LINK_JOIN}) l JOIN ({WEB_CLEAN}) w ON l.id_web = w.clean_sku
WHERE l.onsale_web = 1 AND w.post_status IS DISTINCT FROM 'publish' OR l.onsale_web = 0 AND w.post_status = 'publish'
"""

BOUGHT_TOGETHER = f"""
WITH baskets AS (SELECT DISTINCT order_id, sku FROM ({COUNTED_LINES}) WHERE sku IS NOT NULL AND quantity > 0),
single AS (SELECT sku, count(*) AS n FROM baskets GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (any_value(x.n) * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku < b.sku JOIN single x ON x.sku = a.sku JOIN single y ON y.sku = b.sku
GROUP BY 1, 2
"""

TABLE_SCAN = f"SELECT product_id, sku, post_title, price, total_sales, stock_quantity, stock_status FROM ({PRODUCTS_MERGED})"
