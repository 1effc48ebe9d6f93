-- Months at the extremes of revenue and margin ratio.
WITH so_num AS (
    SELECT *, row_number() OVER () AS _pos FROM shop_orders
), so AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _pos) AS _rn FROM so_num
    ) WHERE _rn = 1
), orders AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS order_date) FROM so
), rev AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month, round(order_total * 100)::BIGINT AS total_c
    FROM orders WHERE status <> 'Cancelled' AND order_date IS NOT NULL
),
lines_num AS (
    SELECT *, row_number() OVER () AS _pos FROM order_lines
), lines AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, product_id, unit_price, quantity ORDER BY _pos) AS _rn FROM lines_num
    ) WHERE _rn = 1
), prods_num AS (
    SELECT *, row_number() OVER () AS _pos FROM products
), prods AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _pos) AS _rn FROM prods_num
    ) WHERE _rn = 1
), items AS (
    SELECT l.order_id, l.product_id, l.quantity, l.unit_price, l.line_total,
           round(l.line_total * 100)::BIGINT AS sales_c,
           l.quantity * round(p.unit_cost * 100)::BIGINT AS cost_c,
           round(l.line_total * 100)::BIGINT - l.quantity * round(p.unit_cost * 100)::BIGINT AS margin_c
    FROM lines l LEFT JOIN prods p ON l.product_id = p.product_id
),
monthly AS (
    SELECT month, sum(total_c) / 100.0 AS total_revenue, count(DISTINCT order_id) AS total_orders,
           (sum(total_c) / 100.0) / count(DISTINCT order_id) AS aov
    FROM rev GROUP BY month
),
mmargin AS (
    SELECT r.month, sum(i.sales_c) / 100.0 AS sales, sum(i.cost_c) / 100.0 AS cogs,
           sum(i.margin_c) / 100.0 AS gross_margin,
           (sum(i.margin_c) / 100.0) / nullif(sum(i.sales_c) / 100.0, 0) AS gross_margin_pct
    FROM items i JOIN rev r ON i.order_id = r.order_id GROUP BY r.month
)
SELECT 'total_revenue' AS measure, 'max' AS extreme, month, total_revenue AS value FROM (
    SELECT * FROM monthly WHERE total_revenue IS NOT NULL ORDER BY total_revenue DESC, month LIMIT 1)
UNION ALL SELECT 'total_revenue', 'min', month, total_revenue FROM (
    SELECT * FROM monthly WHERE total_revenue IS NOT NULL ORDER BY total_revenue, month LIMIT 1)
UNION ALL SELECT 'gross_margin_pct', 'max', month, gross_margin_pct FROM (
    SELECT * FROM mmargin WHERE gross_margin_pct IS NOT NULL ORDER BY gross_margin_pct DESC, month LIMIT 1)
UNION ALL SELECT 'gross_margin_pct', 'min', month, gross_margin_pct FROM (
    SELECT * FROM mmargin WHERE gross_margin_pct IS NOT NULL ORDER BY gross_margin_pct, month LIMIT 1)
