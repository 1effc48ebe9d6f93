-- Revenue orders without a succeeded payment up to two days after the order date.
WITH so_num AS (
    SELECT *, row_number() OVER () AS _pos FROM shop_orders
), so AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _pos) AS _rn FROM so_num
    ) WHERE _rn = 1
), pay_num AS (
    SELECT *, row_number() OVER () AS _pos FROM payments
), pay AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY _pos) AS _rn FROM pay_num
    ) WHERE _rn = 1
), placed AS (
    SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS order_date, order_total FROM so WHERE status <> 'Cancelled'
), paid AS (
    SELECT order_id, CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(payment_date, 1, 10), '%Y-%m-%d')::DATE END AS paid_on FROM pay WHERE status = 'Succeeded'
)
SELECT * FROM placed WHERE order_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM paid WHERE paid.order_id = placed.order_id AND paid_on <= placed.order_date + 2)
