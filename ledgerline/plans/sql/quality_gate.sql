-- Failed critical quality checks.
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
cust_num AS (
    SELECT *, row_number() OVER () AS _pos FROM customers
), cust AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _pos) AS _rn FROM cust_num
    ) WHERE _rn = 1
),
lines_num AS (
    SELECT *, row_number() OVER () AS _pos FROM order_lines
), lines AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, product_id, unit_price, quantity ORDER BY _pos) AS _rn FROM lines_num
    ) WHERE _rn = 1
),
prods_num AS (
    SELECT *, row_number() OVER () AS _pos FROM products
), prods AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _pos) AS _rn FROM prods_num
    ) WHERE _rn = 1
),
ship_num AS (
    SELECT *, row_number() OVER () AS _pos FROM shipments
), ship AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY _pos) AS _rn FROM ship_num
    ) WHERE _rn = 1
)
SELECT * FROM (
SELECT 'orders.order_id unique' AS "check", 'CRITICAL' AS severity, n = 0 AS passed, 'dupes=' || n AS detail
FROM (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM orders)) AS n FROM orders)
UNION ALL SELECT 'orders.customer_id exists in customers', 'CRITICAL', n = 0, 'missing=' || n FROM (
    SELECT count(*) AS n FROM orders o WHERE NOT EXISTS (SELECT 1 FROM cust c WHERE c.customer_id IS NOT DISTINCT FROM o.customer_id))
UNION ALL SELECT 'order_items.order_id exists in orders', 'CRITICAL', n = 0, 'missing=' || n FROM (
    SELECT count(*) AS n FROM lines l WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id IS NOT DISTINCT FROM l.order_id))
UNION ALL SELECT 'order_items.product_id exists in products', 'CRITICAL', n = 0, 'missing=' || n FROM (
    SELECT count(*) AS n FROM lines l WHERE NOT EXISTS (SELECT 1 FROM prods p WHERE p.product_id IS NOT DISTINCT FROM l.product_id))
) WHERE NOT passed
