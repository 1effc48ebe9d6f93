-- Per product and month: units, sales, change and rolling mean.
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
)
SELECT product_id, month, units, sales,
       sales / nullif(lag(sales) OVER (PARTITION BY product_id ORDER BY month), 0) - 1 AS sales_mom_pct,
       avg(sales) OVER (PARTITION BY product_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
           AS sales_3m_rolling
FROM (SELECT i.product_id, r.month, sum(i.quantity) AS units, sum(i.sales_c) / 100.0 AS sales
      FROM items i JOIN rev r ON i.order_id = r.order_id WHERE i.product_id IS NOT NULL GROUP BY ALL)
