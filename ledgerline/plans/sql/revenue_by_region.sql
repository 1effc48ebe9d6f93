-- Monthly revenue and orders per customer region.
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
geo_num AS (
    SELECT *, row_number() OVER () AS _pos FROM geo_areas
), geo AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY geo_id ORDER BY _pos) AS _rn FROM geo_num
    ) WHERE _rn = 1
)
SELECT r.month, g.region, sum(r.total_c) / 100.0 AS revenue, count(DISTINCT r.order_id) AS orders
FROM rev r LEFT JOIN cust c ON r.customer_id = c.customer_id LEFT JOIN geo g ON c.geo_id = g.geo_id
GROUP BY ALL
