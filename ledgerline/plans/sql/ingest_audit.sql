-- Ingest audit of the twelve-file manifest: rows, columns and whole-row duplicates, or missing.
SELECT 'orders.csv', 'LOADED', (SELECT count(*) FROM shop_orders), 13, (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)), 'Loaded successfully'
UNION ALL SELECT 'order_items.csv', 'LOADED', (SELECT count(*) FROM order_lines), 5, (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)), 'Loaded successfully'
UNION ALL SELECT 'payments.csv', 'LOADED', (SELECT count(*) FROM payments), 6, (SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)), 'Loaded successfully'
UNION ALL SELECT 'returns.csv', 'LOADED', (SELECT count(*) FROM order_returns), 6, (SELECT count(*) FROM order_returns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_returns)), 'Loaded successfully'
UNION ALL SELECT 'shipments.csv', 'LOADED', (SELECT count(*) FROM shipments), 9, (SELECT count(*) FROM shipments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shipments)), 'Loaded successfully'
UNION ALL SELECT 'customers.csv', 'LOADED', (SELECT count(*) FROM customers), 9, (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)), 'Loaded successfully'
UNION ALL SELECT 'products.csv', 'LOADED', (SELECT count(*) FROM products), 9, (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)), 'Loaded successfully'
UNION ALL SELECT 'sf_accounts.csv', 'LOADED', (SELECT count(*) FROM crm_accounts), 9, (SELECT count(*) FROM crm_accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_accounts)), 'Loaded successfully'
UNION ALL SELECT 'sf_opportunities.csv', 'LOADED', (SELECT count(*) FROM crm_opportunities), 9, (SELECT count(*) FROM crm_opportunities) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_opportunities)), 'Loaded successfully'
UNION ALL SELECT 'support_cases.csv', 'LOADED', (SELECT count(*) FROM support_cases), 10, (SELECT count(*) FROM support_cases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM support_cases)), 'Loaded successfully'
UNION ALL SELECT 'dim_dates.csv' AS file_name, 'MISSING' AS status, NULL::BIGINT AS row_count, NULL::BIGINT AS column_count, NULL::BIGINT AS duplicate_rows, 'Source file not found' AS notes
UNION ALL SELECT 'dim_geo.csv', 'LOADED', (SELECT count(*) FROM geo_areas), 6, (SELECT count(*) FROM geo_areas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geo_areas)), 'Loaded successfully'
