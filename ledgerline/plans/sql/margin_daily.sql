-- Daily sales, cogs and margin over calendar days of lines of non-cancelled orders.
WITH o_num AS (
    SELECT *, row_number() OVER () AS pos FROM shop_orders
), orders AS (
    SELECT order_id, status,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?')
                THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS order_date
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos) AS rn FROM o_num) WHERE rn = 1
), l_num AS (
    SELECT *, row_number() OVER () AS pos FROM order_lines
), lines AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, product_id, unit_price, quantity ORDER BY pos) AS rn FROM l_num
    ) WHERE rn = 1
), p_num AS (
    SELECT *, row_number() OVER () AS pos FROM products
), prods AS (
    SELECT product_id, unit_cost FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY pos) AS rn FROM p_num
    ) WHERE rn = 1
), items AS (
    SELECT l.order_id,
           round(l.line_total * 100)::BIGINT AS sales_c,
           l.quantity * round(p.unit_cost * 100)::BIGINT AS cost_c,
           round(l.line_total * 100)::BIGINT - l.quantity * round(p.unit_cost * 100)::BIGINT AS margin_c
    FROM lines l LEFT JOIN prods p ON l.product_id = p.product_id
)
SELECT o.order_date AS date,
       sum(i.sales_c) / 100.0 AS sales,
       sum(i.cost_c) / 100.0 AS cogs,
       sum(i.margin_c) / 100.0 AS gross_margin,
       (sum(i.margin_c) / 100.0) / nullif(sum(i.sales_c) / 100.0, 0) AS gross_margin_pct
FROM items i JOIN orders o ON i.order_id = o.order_id
WHERE o.status <> 'Cancelled' AND o.order_date BETWEEN DATE '2024-01-01' AND DATE '2026-03-01'
GROUP BY 1
ORDER BY 1
