-- Customers by the month of their first order: who orders in each later month, and for how much.
WITH firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER () AS _pos FROM shop_orders) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _pos) = 1
), known AS (
    SELECT customer_id, order_total, date_trunc('month', CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END)::DATE AS month
    FROM firsts WHERE status <> 'Cancelled' AND customer_id <> 'C000000000001'
), won AS (
    SELECT customer_id, min(month) AS cohort_month FROM known WHERE month IS NOT NULL GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_customers FROM won GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, cohort_customers, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_customers AS retention, coalesce(sum(round(order_total * 100)::BIGINT), 0) / 100.0 AS revenue
FROM known JOIN won USING (customer_id) JOIN sizes USING (cohort_month) WHERE month IS NOT NULL
GROUP BY cohort_month, month, cohort_customers
