-- Orders, revenue, refunds and support cases of every customer.
WITH cu AS (
    SELECT * FROM (SELECT *, row_number() OVER () AS _pos FROM customers)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _pos) = 1
), so AS (
    SELECT * FROM (SELECT *, row_number() OVER () AS _pos FROM shop_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _pos) = 1
), ret AS (
    SELECT * FROM (SELECT *, row_number() OVER () AS _pos FROM order_returns)
    QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY _pos) = 1
), sc AS (
    SELECT * FROM (SELECT *, row_number() OVER () AS _pos FROM support_cases)
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY _pos) = 1
), rev AS (
    SELECT order_id, customer_id, round(order_total * 100)::BIGINT AS total_c,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS day
    FROM so WHERE status <> 'Cancelled'
)
SELECT c.customer_id, c.segment,
       (SELECT count(*) FROM rev r WHERE r.customer_id = c.customer_id AND r.day IS NOT NULL) AS orders,
       (SELECT coalesce(sum(total_c), 0) / 100.0 FROM rev r WHERE r.customer_id = c.customer_id AND r.day IS NOT NULL) AS revenue,
       (SELECT min(day) FROM rev r WHERE r.customer_id = c.customer_id) AS first_order_date,
       (SELECT max(day) FROM rev r WHERE r.customer_id = c.customer_id) AS last_order_date,
       (SELECT coalesce(sum(round(x.refund_amount * 100)::BIGINT), 0) / 100.0 FROM ret x JOIN rev r ON x.order_id = r.order_id
        WHERE x.status = 'Refunded' AND r.customer_id = c.customer_id AND r.day IS NOT NULL) AS refunded_amount,
       (SELECT count(*) FROM sc s WHERE s.customer_id = c.customer_id) AS cases,
       (SELECT avg(csat_score) FROM sc s WHERE s.customer_id = c.customer_id) AS avg_csat
FROM cu c
