-- Fact row counts of the warehouse build: staged rows, and order lines times matching product rows.
SELECT 'fact_orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'fact_order_items', count(*) FROM order_lines l LEFT JOIN products p ON l.product_id = p.product_id
UNION ALL SELECT 'fact_payments', count(*) FROM payments
UNION ALL SELECT 'fact_returns', count(*) FROM order_returns
UNION ALL SELECT 'fact_shipments', count(*) FROM shipments
UNION ALL SELECT 'fact_pipeline', count(*) FROM crm_opportunities
