-- Lines subtotal and header arithmetic per order.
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
)
SELECT o.order_id, coalesce(l.n, 0) AS line_count, l.c / 100.0 AS lines_subtotal, o.subtotal,
       coalesce(abs(l.c / 100.0 - o.subtotal) < 0.005, false) AS subtotal_matches,
       coalesce(abs((round(o.subtotal * 100)::BIGINT - round(o.discount * 100)::BIGINT + round(o.tax * 100)::BIGINT + round(o.shipping_fee * 100)::BIGINT) / 100.0
                    - o.order_total) < 0.005, false) AS total_matches
FROM orders o LEFT JOIN (SELECT order_id, count(*) AS n, sum(round(line_total * 100)::BIGINT) AS c FROM lines GROUP BY 1) l
     ON o.order_id = l.order_id
