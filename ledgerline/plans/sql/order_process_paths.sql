-- The dated steps of each revenue order in sequence, and how many orders share them.
WITH o AS (
    SELECT order_id, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS day
    FROM (SELECT * FROM (SELECT *, row_number() OVER () AS _pos FROM shop_orders) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _pos) = 1) WHERE status <> 'Cancelled'
), steps AS (
    SELECT order_id, day, 0 AS place, 'Ordered' AS step FROM o
    UNION ALL SELECT order_id, CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(payment_date, 1, 10), '%Y-%m-%d')::DATE END, 1, 'Payment ' || status
    FROM (SELECT * FROM (SELECT *, row_number() OVER () AS _pos FROM payments) QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _pos) = 1)
    UNION ALL SELECT order_id, CASE WHEN regexp_full_match(ship_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(ship_date, 1, 10), '%Y-%m-%d')::DATE END, 2, 'Shipped'
    FROM (SELECT * FROM (SELECT *, row_number() OVER () AS _pos FROM shipments) QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY _pos) = 1)
    UNION ALL SELECT order_id, CASE WHEN regexp_full_match(delivered_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(delivered_date, 1, 10), '%Y-%m-%d')::DATE END, 3, 'Delivered'
    FROM (SELECT * FROM (SELECT *, row_number() OVER () AS _pos FROM shipments) QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY _pos) = 1)
    UNION ALL SELECT order_id, CASE WHEN regexp_full_match(return_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(return_date, 1, 10), '%Y-%m-%d')::DATE END, 4, 'Returned'
    FROM (SELECT * FROM (SELECT *, row_number() OVER () AS _pos FROM order_returns) QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY _pos) = 1)
), paths AS (
    SELECT order_id, string_agg(step, ' > ' ORDER BY day, place, step) AS path, max(day) - min(day) AS days
    FROM steps WHERE day IS NOT NULL AND order_id IN (SELECT order_id FROM o WHERE day IS NOT NULL)
    GROUP BY order_id
)
SELECT path, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share, avg(days) AS avg_days FROM paths GROUP BY path
