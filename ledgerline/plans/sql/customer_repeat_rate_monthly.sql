-- Customers of each month who had ordered 1 to 90 days before, without the shared guest account.
WITH numbered AS (
    SELECT *, row_number() OVER () AS _pos FROM shop_orders
), firsts AS (
    SELECT * FROM numbered QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _pos) = 1
), rev AS (
    SELECT customer_id, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS day
    FROM firsts WHERE status <> 'Cancelled' AND customer_id <> 'C000000000001'
), known AS (
    SELECT * FROM rev WHERE day IS NOT NULL
), flagged AS (
    SELECT date_trunc('month', day)::DATE AS month, customer_id,
           EXISTS (SELECT 1 FROM known b WHERE b.customer_id = a.customer_id AND a.day - b.day BETWEEN 1 AND 90) AS again
    FROM known a
)
SELECT month, count(DISTINCT customer_id) AS customers, count(DISTINCT CASE WHEN again THEN customer_id END) AS repeat_customers,
       count(DISTINCT CASE WHEN again THEN customer_id END) / count(DISTINCT customer_id) AS repeat_rate
FROM flagged GROUP BY month
