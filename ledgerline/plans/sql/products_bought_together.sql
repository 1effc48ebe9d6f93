-- Pairs of products that share an order, and their lift.
WITH so_num AS (
    SELECT *, row_number() OVER () AS _pos FROM shop_orders
), so AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _pos) AS _rn FROM so_num
    ) WHERE _rn = 1
), rev AS (
    SELECT *, date_trunc('month', day)::DATE AS month FROM (SELECT *, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS day FROM so)
    WHERE status <> 'Cancelled' AND day IS NOT NULL
), held AS (
    SELECT DISTINCT order_id, product_id FROM order_lines SEMI JOIN rev USING (order_id) WHERE product_id IS NOT NULL
), orders AS (
    SELECT product_id, count(*) AS n FROM held GROUP BY 1
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT p.*, a.n AS orders_a, b.n AS orders_b,
       p.orders_together * (SELECT count(DISTINCT order_id) FROM held)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN orders a ON a.product_id = product_a JOIN orders b ON b.product_id = product_b
