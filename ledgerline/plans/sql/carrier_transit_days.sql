-- Per carrier: delivered shipments and days from shipping to delivery.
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
)
SELECT carrier, count(*) AS delivered_shipments, avg(date_diff('day', ship_date, delivered_date)) AS avg_transit_days,
       min(date_diff('day', ship_date, delivered_date)) AS min_transit_days,
       max(date_diff('day', ship_date, delivered_date)) AS max_transit_days,
       count_if(delivered_date > estimated_delivery) AS late_shipments
FROM ship WHERE ship_date IS NOT NULL AND delivered_date IS NOT NULL GROUP BY carrier
