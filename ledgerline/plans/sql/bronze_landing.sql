-- Rows landed per source table: every row, repeats included.
SELECT 'geo_areas' AS table_name, count(*) AS rows_landed FROM geo_areas
UNION ALL SELECT 'products' AS table_name, count(*) AS rows_landed FROM products
UNION ALL SELECT 'warehouses' AS table_name, count(*) AS rows_landed FROM warehouses
UNION ALL SELECT 'customers' AS table_name, count(*) AS rows_landed FROM customers
UNION ALL SELECT 'crm_accounts' AS table_name, count(*) AS rows_landed FROM crm_accounts
UNION ALL SELECT 'crm_opportunities' AS table_name, count(*) AS rows_landed FROM crm_opportunities
UNION ALL SELECT 'shop_orders' AS table_name, count(*) AS rows_landed FROM shop_orders
UNION ALL SELECT 'order_lines' AS table_name, count(*) AS rows_landed FROM order_lines
UNION ALL SELECT 'payments' AS table_name, count(*) AS rows_landed FROM payments
UNION ALL SELECT 'shipments' AS table_name, count(*) AS rows_landed FROM shipments
UNION ALL SELECT 'order_returns' AS table_name, count(*) AS rows_landed FROM order_returns
UNION ALL SELECT 'support_cases' AS table_name, count(*) AS rows_landed FROM support_cases
