-- Per warehouse: revenue orders, revenue, shipments and on-time share.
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
ss_num AS (
    SELECT *, row_number() OVER () AS _pos FROM shipments
), ss AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY _pos) AS _rn FROM ss_num
    ) WHERE _rn = 1
), ship AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(ship_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(ship_date, 1, 10), '%Y-%m-%d')::DATE END AS ship_date, CASE WHEN regexp_full_match(estimated_delivery, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(estimated_delivery, 1, 10), '%Y-%m-%d')::DATE END AS estimated_delivery,
                      CASE WHEN regexp_full_match(delivered_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(delivered_date, 1, 10), '%Y-%m-%d')::DATE END AS delivered_date) FROM ss
), ship_fact AS (
    SELECT shipment_id, order_id, carrier, (year(ship_date) * 10000 + month(ship_date) * 100 + day(ship_date))::BIGINT AS ship_date_key, shipping_cost,
           coalesce(delivered_date <= estimated_delivery, false) AS is_on_time
    FROM ship
),
wh_num AS (
    SELECT *, row_number() OVER () AS _pos FROM warehouses
), wh AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY warehouse_id ORDER BY _pos) AS _rn FROM wh_num
    ) WHERE _rn = 1
)
SELECT p.warehouse_id, wh.warehouse_name, p.orders, p.revenue, coalesce(s.shipments, 0) AS shipments, s.on_time_rate
FROM (SELECT warehouse_id, count(DISTINCT order_id) AS orders, sum(total_c) / 100.0 AS revenue FROM rev GROUP BY 1) p
LEFT JOIN (SELECT r.warehouse_id, count(*) AS shipments,
                  avg(CASE WHEN f.is_on_time THEN 1.0 ELSE 0.0 END) AS on_time_rate
           FROM ship_fact f JOIN rev r ON f.order_id = r.order_id GROUP BY 1) s
       ON p.warehouse_id IS NOT DISTINCT FROM s.warehouse_id
LEFT JOIN wh ON p.warehouse_id = wh.warehouse_id
