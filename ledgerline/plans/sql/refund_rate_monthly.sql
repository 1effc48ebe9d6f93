-- Refunded amount against revenue per order month.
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
ret_num AS (
    SELECT *, row_number() OVER () AS _pos FROM order_returns
), ret AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY return_id ORDER BY _pos) AS _rn FROM ret_num
    ) WHERE _rn = 1
)
SELECT r.month, sum(r.total_c) / 100.0 AS revenue, count(DISTINCT r.order_id) AS orders,
       coalesce(sum(x.n), 0) AS returns_count, coalesce(sum(x.c), 0) / 100.0 AS refunded_amount,
       (coalesce(sum(x.c), 0) / 100.0) / nullif(sum(r.total_c) / 100.0, 0) AS refund_rate
FROM rev r LEFT JOIN (SELECT order_id, count(*) AS n, sum(round(refund_amount * 100)::BIGINT) AS c FROM ret
                      WHERE status = 'Refunded' GROUP BY order_id) x ON r.order_id = x.order_id
GROUP BY r.month
