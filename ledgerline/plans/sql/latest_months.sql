-- Twelve most recent months, oldest first.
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
monthly AS (
    SELECT month, sum(total_c) / 100.0 AS total_revenue, count(DISTINCT order_id) AS total_orders,
           (sum(total_c) / 100.0) / count(DISTINCT order_id) AS aov
    FROM rev GROUP BY month
)
SELECT * FROM (SELECT month, total_revenue, total_orders, aov FROM monthly ORDER BY month DESC LIMIT 12) ORDER BY month
