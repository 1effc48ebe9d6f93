-- Monthly revenue of non-cancelled, dated orders; first row per order_id in input order.
WITH numbered AS (
    SELECT *, row_number() OVER () AS pos FROM shop_orders
), silver AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pos) AS rn FROM numbered
    ) WHERE rn = 1
), typed AS (
    SELECT order_id, status, order_total,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?')
                THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS order_date
    FROM silver
)
SELECT date_trunc('month', order_date)::DATE AS month,
       sum(round(order_total * 100)::BIGINT) / 100.0 AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       (sum(round(order_total * 100)::BIGINT) / 100.0) / count(DISTINCT order_id) AS aov
FROM typed
WHERE status <> 'Cancelled' AND order_date IS NOT NULL
GROUP BY 1
ORDER BY 1
