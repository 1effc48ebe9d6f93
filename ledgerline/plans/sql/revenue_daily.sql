-- Daily revenue over calendar days 2024-01-01..2026-03-01 of non-cancelled orders.
WITH numbered AS (
    SELECT *, row_number() OVER () AS pos FROM shop_orders
), silver AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos) AS rn FROM numbered
    ) WHERE rn = 1
), typed AS (
    SELECT order_id, status, order_total, discount,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?')
                THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS order_date
    FROM silver
)
SELECT order_date AS date,
       sum(round(order_total * 100)::BIGINT) / 100.0 AS gross_revenue,
       sum(round(discount * 100)::BIGINT) / 100.0 AS discounts,
       count(DISTINCT order_id) AS orders,
       (sum(round(order_total * 100)::BIGINT) / 100.0) / nullif(count(DISTINCT order_id), 0) AS aov
FROM typed
WHERE status <> 'Cancelled' AND order_date BETWEEN DATE '2024-01-01' AND DATE '2026-03-01'
GROUP BY 1
ORDER BY 1
