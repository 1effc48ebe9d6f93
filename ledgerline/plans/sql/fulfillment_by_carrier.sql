-- Shipments and on-time share per carrier text; first row per shipment_id.
WITH numbered AS (
    SELECT *, row_number() OVER () AS pos FROM shipments
), silver AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY pos) AS rn FROM numbered
    ) WHERE rn = 1
), typed AS (
    SELECT carrier,
           CASE WHEN regexp_full_match(estimated_delivery, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?')
                THEN try_strptime(substr(estimated_delivery, 1, 10), '%Y-%m-%d')::DATE END AS est,
           CASE WHEN regexp_full_match(delivered_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?')
                THEN try_strptime(substr(delivered_date, 1, 10), '%Y-%m-%d')::DATE END AS delivered
    FROM silver
)
SELECT carrier,
       count(*) AS shipments,
       avg(CASE WHEN delivered <= est THEN 1.0 ELSE 0.0 END) AS on_time_rate
FROM typed
GROUP BY carrier
ORDER BY shipments DESC, carrier NULLS LAST
