-- Surplus rows per dedup key in every source table before cleaning.
SELECT table_name, key_columns, row_count, distinct_keys, row_count - distinct_keys AS dupes FROM (
    SELECT 'geo_areas' AS table_name, 'geo_id' AS key_columns, (SELECT count(*) FROM geo_areas) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT geo_id FROM geo_areas)) AS distinct_keys
    UNION ALL SELECT 'products' AS table_name, 'product_id' AS key_columns, (SELECT count(*) FROM products) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products)) AS distinct_keys
    UNION ALL SELECT 'warehouses' AS table_name, 'warehouse_id' AS key_columns, (SELECT count(*) FROM warehouses) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT warehouse_id FROM warehouses)) AS distinct_keys
    UNION ALL SELECT 'customers' AS table_name, 'customer_id' AS key_columns, (SELECT count(*) FROM customers) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers)) AS distinct_keys
    UNION ALL SELECT 'crm_accounts' AS table_name, 'account_id' AS key_columns, (SELECT count(*) FROM crm_accounts) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT account_id FROM crm_accounts)) AS distinct_keys
    UNION ALL SELECT 'crm_opportunities' AS table_name, 'opportunity_id' AS key_columns, (SELECT count(*) FROM crm_opportunities) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT opportunity_id FROM crm_opportunities)) AS distinct_keys
    UNION ALL SELECT 'shop_orders' AS table_name, 'order_id' AS key_columns, (SELECT count(*) FROM shop_orders) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS distinct_keys
    UNION ALL SELECT 'order_lines' AS table_name, 'order_id,product_id,unit_price,quantity' AS key_columns, (SELECT count(*) FROM order_lines) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity FROM order_lines)) AS distinct_keys
    UNION ALL SELECT 'payments' AS table_name, 'payment_id' AS key_columns, (SELECT count(*) FROM payments) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT payment_id FROM payments)) AS distinct_keys
    UNION ALL SELECT 'shipments' AS table_name, 'shipment_id' AS key_columns, (SELECT count(*) FROM shipments) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT shipment_id FROM shipments)) AS distinct_keys
    UNION ALL SELECT 'order_returns' AS table_name, 'return_id' AS key_columns, (SELECT count(*) FROM order_returns) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT return_id FROM order_returns)) AS distinct_keys
    UNION ALL SELECT 'support_cases' AS table_name, 'case_id' AS key_columns, (SELECT count(*) FROM support_cases) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT case_id FROM support_cases)) AS distinct_keys
)
