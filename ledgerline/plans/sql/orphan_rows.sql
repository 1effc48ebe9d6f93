-- Child rows whose reference has no parent row, per foreign key, on silver tables.
WITH s_geo_areas_num AS (
    SELECT *, row_number() OVER () AS _pos FROM geo_areas
), s_geo_areas AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY geo_id ORDER BY _pos) AS _rn FROM s_geo_areas_num
    ) WHERE _rn = 1
),
s_products_num AS (
    SELECT *, row_number() OVER () AS _pos FROM products
), s_products AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _pos) AS _rn FROM s_products_num
    ) WHERE _rn = 1
),
s_warehouses_num AS (
    SELECT *, row_number() OVER () AS _pos FROM warehouses
), s_warehouses AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY warehouse_id ORDER BY _pos) AS _rn FROM s_warehouses_num
    ) WHERE _rn = 1
),
s_customers_num AS (
    SELECT *, row_number() OVER () AS _pos FROM customers
), s_customers AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _pos) AS _rn FROM s_customers_num
    ) WHERE _rn = 1
),
s_crm_accounts_num AS (
    SELECT *, row_number() OVER () AS _pos FROM crm_accounts
), s_crm_accounts AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _pos) AS _rn FROM s_crm_accounts_num
    ) WHERE _rn = 1
),
s_crm_opportunities_num AS (
    SELECT *, row_number() OVER () AS _pos FROM crm_opportunities
), s_crm_opportunities AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY _pos) AS _rn FROM s_crm_opportunities_num
    ) WHERE _rn = 1
),
s_shop_orders_num AS (
    SELECT *, row_number() OVER () AS _pos FROM shop_orders
), s_shop_orders AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _pos) AS _rn FROM s_shop_orders_num
    ) WHERE _rn = 1
),
s_order_lines_num AS (
    SELECT *, row_number() OVER () AS _pos FROM order_lines
), s_order_lines AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, product_id, unit_price, quantity ORDER BY _pos) AS _rn FROM s_order_lines_num
    ) WHERE _rn = 1
),
s_payments_num AS (
    SELECT *, row_number() OVER () AS _pos FROM payments
), s_payments AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY _pos) AS _rn FROM s_payments_num
    ) WHERE _rn = 1
),
s_shipments_num AS (
    SELECT *, row_number() OVER () AS _pos FROM shipments
), s_shipments AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY _pos) AS _rn FROM s_shipments_num
    ) WHERE _rn = 1
),
s_order_returns_num AS (
    SELECT *, row_number() OVER () AS _pos FROM order_returns
), s_order_returns AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY return_id ORDER BY _pos) AS _rn FROM s_order_returns_num
    ) WHERE _rn = 1
),
s_support_cases_num AS (
    SELECT *, row_number() OVER () AS _pos FROM support_cases
), s_support_cases AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY _pos) AS _rn FROM s_support_cases_num
    ) WHERE _rn = 1
)
SELECT 'shop_orders.customer_id -> customers.customer_id' AS relation, (SELECT count(*) FROM s_shop_orders x WHERE NOT EXISTS (SELECT 1 FROM s_customers y WHERE y.customer_id IS NOT DISTINCT FROM x.customer_id)) AS orphan_rows
UNION ALL SELECT 'support_cases.customer_id -> customers.customer_id' AS relation, (SELECT count(*) FROM s_support_cases x WHERE NOT EXISTS (SELECT 1 FROM s_customers y WHERE y.customer_id IS NOT DISTINCT FROM x.customer_id)) AS orphan_rows
UNION ALL SELECT 'order_lines.order_id -> shop_orders.order_id' AS relation, (SELECT count(*) FROM s_order_lines x WHERE NOT EXISTS (SELECT 1 FROM s_shop_orders y WHERE y.order_id IS NOT DISTINCT FROM x.order_id)) AS orphan_rows
UNION ALL SELECT 'payments.order_id -> shop_orders.order_id' AS relation, (SELECT count(*) FROM s_payments x WHERE NOT EXISTS (SELECT 1 FROM s_shop_orders y WHERE y.order_id IS NOT DISTINCT FROM x.order_id)) AS orphan_rows
UNION ALL SELECT 'shipments.order_id -> shop_orders.order_id' AS relation, (SELECT count(*) FROM s_shipments x WHERE NOT EXISTS (SELECT 1 FROM s_shop_orders y WHERE y.order_id IS NOT DISTINCT FROM x.order_id)) AS orphan_rows
UNION ALL SELECT 'order_returns.order_id -> shop_orders.order_id' AS relation, (SELECT count(*) FROM s_order_returns x WHERE NOT EXISTS (SELECT 1 FROM s_shop_orders y WHERE y.order_id IS NOT DISTINCT FROM x.order_id)) AS orphan_rows
UNION ALL SELECT 'order_lines.product_id -> products.product_id' AS relation, (SELECT count(*) FROM s_order_lines x WHERE NOT EXISTS (SELECT 1 FROM s_products y WHERE y.product_id IS NOT DISTINCT FROM x.product_id)) AS orphan_rows
UNION ALL SELECT 'crm_opportunities.account_id -> crm_accounts.account_id' AS relation, (SELECT count(*) FROM s_crm_opportunities x WHERE NOT EXISTS (SELECT 1 FROM s_crm_accounts y WHERE y.account_id IS NOT DISTINCT FROM x.account_id)) AS orphan_rows
UNION ALL SELECT 'shop_orders.warehouse_id -> warehouses.warehouse_id' AS relation, (SELECT count(*) FROM s_shop_orders x WHERE NOT EXISTS (SELECT 1 FROM s_warehouses y WHERE y.warehouse_id IS NOT DISTINCT FROM x.warehouse_id)) AS orphan_rows
UNION ALL SELECT 'customers.geo_id -> geo_areas.geo_id' AS relation, (SELECT count(*) FROM s_customers x WHERE NOT EXISTS (SELECT 1 FROM s_geo_areas y WHERE y.geo_id IS NOT DISTINCT FROM x.geo_id)) AS orphan_rows
