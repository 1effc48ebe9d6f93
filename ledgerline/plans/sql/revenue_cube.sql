-- Revenue, orders and customers by month, region and segment, with every subtotal.
WITH so_num AS (
    SELECT *, row_number() OVER () AS _pos FROM shop_orders
), so AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _pos) AS _rn FROM so_num
    ) WHERE _rn = 1
), rev AS (
    SELECT *, date_trunc('month', day)::DATE AS month FROM (SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS day FROM so)
    WHERE status <> 'Cancelled' AND day IS NOT NULL
), cust_num AS (
    SELECT *, row_number() OVER () AS _pos FROM customers
), cust AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _pos) AS _rn FROM cust_num
    ) WHERE _rn = 1
), geo_num AS (
    SELECT *, row_number() OVER () AS _pos FROM geo_areas
), geo AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY geo_id ORDER BY _pos) AS _rn FROM geo_num
    ) WHERE _rn = 1
), sold AS (
    SELECT r.month, g.region, c.segment, r.customer_id, round(r.order_total * 100)::BIGINT AS cents
    FROM rev r LEFT JOIN cust c ON r.customer_id = c.customer_id LEFT JOIN geo g ON c.geo_id = g.geo_id
)
SELECT month, region, segment, grouping(month) = 1 AS all_months, grouping(region) = 1 AS all_regions,
       grouping(segment) = 1 AS all_segments, coalesce(sum(cents), 0) / 100.0 AS revenue, count(*) AS orders,
       count(DISTINCT customer_id) AS customers
FROM sold GROUP BY CUBE (month, region, segment)
HAVING count(*) > 0
