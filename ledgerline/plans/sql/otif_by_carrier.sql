-- Per carrier: orders delivered on time and without a fulfilment-defect return.
WITH ss_num AS (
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
ret_num AS (
    SELECT *, row_number() OVER () AS _pos FROM order_returns
), ret AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY return_id ORDER BY _pos) AS _rn FROM ret_num
    ) WHERE _rn = 1
)
SELECT carrier, count(*) AS orders, count_if(on_time) AS on_time_orders, count_if(in_full) AS in_full_orders,
       count_if(on_time AND in_full) AS otif_orders, count_if(on_time AND in_full) / count(*) AS otif_rate
FROM (SELECT f.carrier, f.order_id, bool_and(f.is_on_time) AS on_time,
             f.order_id NOT IN (SELECT order_id FROM ret WHERE reason IN ('Damaged', 'Wrong Item')) AS in_full
      FROM ship_fact f WHERE f.order_id IS NOT NULL GROUP BY f.carrier, f.order_id)
GROUP BY carrier
