-- Current customers: per customer_id, the greatest updated_at, ties to the later row in input order.
WITH numbered AS (
    SELECT *, row_number() OVER () AS _pos FROM customers
)
SELECT * EXCLUDE (_pos, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, _pos DESC) AS _rn
    FROM numbered WHERE customer_id IS NOT NULL
) WHERE _rn = 1
