-- Stock on hand by age: each unit that came in is numbered from the newest, and as many stay as are on hand.
WITH moves AS (
    SELECT *, movement_ts::DATE AS day, movement_type IN ('RECEIPT', 'TRANSFER_IN', 'ADJUSTMENT') AS came
    FROM (SELECT * FROM (SELECT *, row_number() OVER () AS _pos FROM inventory_movements) QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY _pos) = 1)
    WHERE quantity >= 1 AND movement_ts::DATE <= DATE '2026-03-01'
), stock AS (
    SELECT warehouse_id, product_id, sum(CASE WHEN came THEN quantity ELSE -quantity END) AS on_hand FROM moves GROUP BY ALL
), units AS (
    SELECT warehouse_id, product_id, day, row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY day DESC) AS nth
    FROM (SELECT *, unnest(range(quantity)) FROM moves WHERE came)
)
SELECT warehouse_id, product_id, on_hand, min(day) AS oldest_day, avg(DATE '2026-03-01' - day) AS avg_age_days,
       count_if(DATE '2026-03-01' - day > 180) AS old_units
FROM stock JOIN units USING (warehouse_id, product_id) WHERE nth <= on_hand GROUP BY ALL
