-- Monthly revenue as known after each monthly delivery of order rows, where it changed.
WITH sent AS (
    SELECT *, row_number() OVER () AS _pos, date_trunc('month', updated_at)::DATE AS delivered FROM shop_orders
), known AS (
    SELECT d.delivery, s.status, s.order_total, date_trunc('month', CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END)::DATE AS month
    FROM (SELECT DISTINCT delivered AS delivery FROM sent) d JOIN sent s ON s.delivered <= d.delivery
    QUALIFY row_number() OVER (PARTITION BY d.delivery, s.order_id ORDER BY s.updated_at DESC, s._pos DESC) = 1
), figures AS (
    SELECT month, delivery, coalesce(sum(round(order_total * 100)::BIGINT), 0) AS cents, count(*) AS orders
    FROM known WHERE status <> 'Cancelled' AND month IS NOT NULL GROUP BY ALL
), every AS (
    SELECT month, delivery, coalesce(cents, 0) AS cents, coalesce(orders, 0) AS orders
    FROM (SELECT DISTINCT month FROM figures) CROSS JOIN (SELECT DISTINCT delivery FROM known) LEFT JOIN figures USING (month, delivery)
), changes AS (
    SELECT *, lag(cents, 1, 0) OVER w AS old_cents, lag(orders, 1, 0) OVER w AS old_orders FROM every WINDOW w AS (PARTITION BY month ORDER BY delivery)
)
SELECT month, delivery, cents / 100.0 AS total_revenue, orders AS total_orders, (cents - old_cents) / 100.0 AS revenue_change
FROM changes WHERE cents <> old_cents OR orders <> old_orders
