-- Every column of every source table: type, rows, nulls, null percentage, distinct values (NULL counts once).
SELECT 'geo_areas' AS dataset, 'geo_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(geo_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(geo_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT geo_id) + (count(*) > count(geo_id))::INT AS distinct_count FROM geo_areas
UNION ALL SELECT 'geo_areas' AS dataset, 'country' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(country) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(country)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT country) + (count(*) > count(country))::INT AS distinct_count FROM geo_areas
UNION ALL SELECT 'geo_areas' AS dataset, 'state' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(state) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(state)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT state) + (count(*) > count(state))::INT AS distinct_count FROM geo_areas
UNION ALL SELECT 'geo_areas' AS dataset, 'city' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(city) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(city)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT city) + (count(*) > count(city))::INT AS distinct_count FROM geo_areas
UNION ALL SELECT 'geo_areas' AS dataset, 'postal_code' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(postal_code) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(postal_code)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT postal_code) + (count(*) > count(postal_code))::INT AS distinct_count FROM geo_areas
UNION ALL SELECT 'geo_areas' AS dataset, 'region' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(region) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(region)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT region) + (count(*) > count(region))::INT AS distinct_count FROM geo_areas
UNION ALL SELECT 'products' AS dataset, 'product_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(product_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(product_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT product_id) + (count(*) > count(product_id))::INT AS distinct_count FROM products
UNION ALL SELECT 'products' AS dataset, 'sku' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(sku) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(sku)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT sku) + (count(*) > count(sku))::INT AS distinct_count FROM products
UNION ALL SELECT 'products' AS dataset, 'product_name' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(product_name) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(product_name)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT product_name) + (count(*) > count(product_name))::INT AS distinct_count FROM products
UNION ALL SELECT 'products' AS dataset, 'category' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(category) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(category)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT category) + (count(*) > count(category))::INT AS distinct_count FROM products
UNION ALL SELECT 'products' AS dataset, 'unit_cost' AS "column", 'double' AS dtype, count(*) AS row_count, count(*) - count(unit_cost) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(unit_cost)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT unit_cost) + (count(*) > count(unit_cost))::INT AS distinct_count FROM products
UNION ALL SELECT 'products' AS dataset, 'list_price' AS "column", 'double' AS dtype, count(*) AS row_count, count(*) - count(list_price) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(list_price)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT list_price) + (count(*) > count(list_price))::INT AS distinct_count FROM products
UNION ALL SELECT 'products' AS dataset, 'is_active' AS "column", 'boolean' AS dtype, count(*) AS row_count, count(*) - count(is_active) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(is_active)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT is_active) + (count(*) > count(is_active))::INT AS distinct_count FROM products
UNION ALL SELECT 'products' AS dataset, 'created_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(created_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(created_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT created_at) + (count(*) > count(created_at))::INT AS distinct_count FROM products
UNION ALL SELECT 'products' AS dataset, 'updated_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(updated_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(updated_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT updated_at) + (count(*) > count(updated_at))::INT AS distinct_count FROM products
UNION ALL SELECT 'warehouses' AS dataset, 'warehouse_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(warehouse_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(warehouse_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT warehouse_id) + (count(*) > count(warehouse_id))::INT AS distinct_count FROM warehouses
UNION ALL SELECT 'warehouses' AS dataset, 'warehouse_name' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(warehouse_name) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(warehouse_name)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT warehouse_name) + (count(*) > count(warehouse_name))::INT AS distinct_count FROM warehouses
UNION ALL SELECT 'warehouses' AS dataset, 'geo_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(geo_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(geo_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT geo_id) + (count(*) > count(geo_id))::INT AS distinct_count FROM warehouses
UNION ALL SELECT 'warehouses' AS dataset, 'capacity_units' AS "column", 'bigint' AS dtype, count(*) AS row_count, count(*) - count(capacity_units) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(capacity_units)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT capacity_units) + (count(*) > count(capacity_units))::INT AS distinct_count FROM warehouses
UNION ALL SELECT 'warehouses' AS dataset, 'created_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(created_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(created_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT created_at) + (count(*) > count(created_at))::INT AS distinct_count FROM warehouses
UNION ALL SELECT 'warehouses' AS dataset, 'updated_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(updated_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(updated_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT updated_at) + (count(*) > count(updated_at))::INT AS distinct_count FROM warehouses
UNION ALL SELECT 'customers' AS dataset, 'customer_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(customer_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(customer_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT customer_id) + (count(*) > count(customer_id))::INT AS distinct_count FROM customers
UNION ALL SELECT 'customers' AS dataset, 'email' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(email) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(email)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT email) + (count(*) > count(email))::INT AS distinct_count FROM customers
UNION ALL SELECT 'customers' AS dataset, 'first_name' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(first_name) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(first_name)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT first_name) + (count(*) > count(first_name))::INT AS distinct_count FROM customers
UNION ALL SELECT 'customers' AS dataset, 'last_name' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(last_name) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(last_name)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT last_name) + (count(*) > count(last_name))::INT AS distinct_count FROM customers
UNION ALL SELECT 'customers' AS dataset, 'geo_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(geo_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(geo_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT geo_id) + (count(*) > count(geo_id))::INT AS distinct_count FROM customers
UNION ALL SELECT 'customers' AS dataset, 'segment' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(segment) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(segment)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT segment) + (count(*) > count(segment))::INT AS distinct_count FROM customers
UNION ALL SELECT 'customers' AS dataset, 'created_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(created_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(created_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT created_at) + (count(*) > count(created_at))::INT AS distinct_count FROM customers
UNION ALL SELECT 'customers' AS dataset, 'updated_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(updated_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(updated_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT updated_at) + (count(*) > count(updated_at))::INT AS distinct_count FROM customers
UNION ALL SELECT 'customers' AS dataset, 'is_deleted' AS "column", 'bigint' AS dtype, count(*) AS row_count, count(*) - count(is_deleted) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(is_deleted)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT is_deleted) + (count(*) > count(is_deleted))::INT AS distinct_count FROM customers
UNION ALL SELECT 'crm_accounts' AS dataset, 'account_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(account_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(account_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT account_id) + (count(*) > count(account_id))::INT AS distinct_count FROM crm_accounts
UNION ALL SELECT 'crm_accounts' AS dataset, 'account_name' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(account_name) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(account_name)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT account_name) + (count(*) > count(account_name))::INT AS distinct_count FROM crm_accounts
UNION ALL SELECT 'crm_accounts' AS dataset, 'industry' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(industry) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(industry)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT industry) + (count(*) > count(industry))::INT AS distinct_count FROM crm_accounts
UNION ALL SELECT 'crm_accounts' AS dataset, 'tier' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(tier) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(tier)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT tier) + (count(*) > count(tier))::INT AS distinct_count FROM crm_accounts
UNION ALL SELECT 'crm_accounts' AS dataset, 'employees' AS "column", 'bigint' AS dtype, count(*) AS row_count, count(*) - count(employees) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(employees)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT employees) + (count(*) > count(employees))::INT AS distinct_count FROM crm_accounts
UNION ALL SELECT 'crm_accounts' AS dataset, 'geo_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(geo_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(geo_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT geo_id) + (count(*) > count(geo_id))::INT AS distinct_count FROM crm_accounts
UNION ALL SELECT 'crm_accounts' AS dataset, 'created_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(created_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(created_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT created_at) + (count(*) > count(created_at))::INT AS distinct_count FROM crm_accounts
UNION ALL SELECT 'crm_accounts' AS dataset, 'updated_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(updated_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(updated_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT updated_at) + (count(*) > count(updated_at))::INT AS distinct_count FROM crm_accounts
UNION ALL SELECT 'crm_accounts' AS dataset, 'is_deleted' AS "column", 'bigint' AS dtype, count(*) AS row_count, count(*) - count(is_deleted) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(is_deleted)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT is_deleted) + (count(*) > count(is_deleted))::INT AS distinct_count FROM crm_accounts
UNION ALL SELECT 'crm_opportunities' AS dataset, 'opportunity_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(opportunity_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(opportunity_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT opportunity_id) + (count(*) > count(opportunity_id))::INT AS distinct_count FROM crm_opportunities
UNION ALL SELECT 'crm_opportunities' AS dataset, 'account_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(account_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(account_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT account_id) + (count(*) > count(account_id))::INT AS distinct_count FROM crm_opportunities
UNION ALL SELECT 'crm_opportunities' AS dataset, 'opportunity_name' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(opportunity_name) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(opportunity_name)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT opportunity_name) + (count(*) > count(opportunity_name))::INT AS distinct_count FROM crm_opportunities
UNION ALL SELECT 'crm_opportunities' AS dataset, 'stage' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(stage) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(stage)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT stage) + (count(*) > count(stage))::INT AS distinct_count FROM crm_opportunities
UNION ALL SELECT 'crm_opportunities' AS dataset, 'amount' AS "column", 'double' AS dtype, count(*) AS row_count, count(*) - count(amount) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(amount)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT amount) + (count(*) > count(amount))::INT AS distinct_count FROM crm_opportunities
UNION ALL SELECT 'crm_opportunities' AS dataset, 'probability' AS "column", 'bigint' AS dtype, count(*) AS row_count, count(*) - count(probability) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(probability)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT probability) + (count(*) > count(probability))::INT AS distinct_count FROM crm_opportunities
UNION ALL SELECT 'crm_opportunities' AS dataset, 'created_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(created_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(created_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT created_at) + (count(*) > count(created_at))::INT AS distinct_count FROM crm_opportunities
UNION ALL SELECT 'crm_opportunities' AS dataset, 'close_date' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(close_date) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(close_date)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT close_date) + (count(*) > count(close_date))::INT AS distinct_count FROM crm_opportunities
UNION ALL SELECT 'crm_opportunities' AS dataset, 'updated_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(updated_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(updated_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT updated_at) + (count(*) > count(updated_at))::INT AS distinct_count FROM crm_opportunities
UNION ALL SELECT 'shop_orders' AS dataset, 'order_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(order_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(order_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT order_id) + (count(*) > count(order_id))::INT AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS dataset, 'customer_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(customer_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(customer_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT customer_id) + (count(*) > count(customer_id))::INT AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS dataset, 'order_date' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(order_date) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(order_date)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT order_date) + (count(*) > count(order_date))::INT AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS dataset, 'channel' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(channel) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(channel)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT channel) + (count(*) > count(channel))::INT AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS dataset, 'status' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(status) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(status)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT status) + (count(*) > count(status))::INT AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS dataset, 'warehouse_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(warehouse_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(warehouse_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT warehouse_id) + (count(*) > count(warehouse_id))::INT AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS dataset, 'subtotal' AS "column", 'double' AS dtype, count(*) AS row_count, count(*) - count(subtotal) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(subtotal)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT subtotal) + (count(*) > count(subtotal))::INT AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS dataset, 'discount' AS "column", 'double' AS dtype, count(*) AS row_count, count(*) - count(discount) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(discount)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT discount) + (count(*) > count(discount))::INT AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS dataset, 'tax' AS "column", 'double' AS dtype, count(*) AS row_count, count(*) - count(tax) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(tax)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT tax) + (count(*) > count(tax))::INT AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS dataset, 'shipping_fee' AS "column", 'double' AS dtype, count(*) AS row_count, count(*) - count(shipping_fee) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(shipping_fee)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT shipping_fee) + (count(*) > count(shipping_fee))::INT AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS dataset, 'order_total' AS "column", 'double' AS dtype, count(*) AS row_count, count(*) - count(order_total) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(order_total)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT order_total) + (count(*) > count(order_total))::INT AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS dataset, 'created_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(created_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(created_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT created_at) + (count(*) > count(created_at))::INT AS distinct_count FROM shop_orders
UNION ALL SELECT 'shop_orders' AS dataset, 'updated_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(updated_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(updated_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT updated_at) + (count(*) > count(updated_at))::INT AS distinct_count FROM shop_orders
UNION ALL SELECT 'order_lines' AS dataset, 'order_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(order_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(order_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT order_id) + (count(*) > count(order_id))::INT AS distinct_count FROM order_lines
UNION ALL SELECT 'order_lines' AS dataset, 'product_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(product_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(product_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT product_id) + (count(*) > count(product_id))::INT AS distinct_count FROM order_lines
UNION ALL SELECT 'order_lines' AS dataset, 'quantity' AS "column", 'bigint' AS dtype, count(*) AS row_count, count(*) - count(quantity) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(quantity)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT quantity) + (count(*) > count(quantity))::INT AS distinct_count FROM order_lines
UNION ALL SELECT 'order_lines' AS dataset, 'unit_price' AS "column", 'double' AS dtype, count(*) AS row_count, count(*) - count(unit_price) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(unit_price)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT unit_price) + (count(*) > count(unit_price))::INT AS distinct_count FROM order_lines
UNION ALL SELECT 'order_lines' AS dataset, 'line_total' AS "column", 'double' AS dtype, count(*) AS row_count, count(*) - count(line_total) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(line_total)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT line_total) + (count(*) > count(line_total))::INT AS distinct_count FROM order_lines
UNION ALL SELECT 'payments' AS dataset, 'payment_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(payment_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(payment_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT payment_id) + (count(*) > count(payment_id))::INT AS distinct_count FROM payments
UNION ALL SELECT 'payments' AS dataset, 'order_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(order_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(order_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT order_id) + (count(*) > count(order_id))::INT AS distinct_count FROM payments
UNION ALL SELECT 'payments' AS dataset, 'payment_date' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(payment_date) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(payment_date)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT payment_date) + (count(*) > count(payment_date))::INT AS distinct_count FROM payments
UNION ALL SELECT 'payments' AS dataset, 'method' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(method) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(method)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT method) + (count(*) > count(method))::INT AS distinct_count FROM payments
UNION ALL SELECT 'payments' AS dataset, 'amount' AS "column", 'double' AS dtype, count(*) AS row_count, count(*) - count(amount) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(amount)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT amount) + (count(*) > count(amount))::INT AS distinct_count FROM payments
UNION ALL SELECT 'payments' AS dataset, 'status' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(status) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(status)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT status) + (count(*) > count(status))::INT AS distinct_count FROM payments
UNION ALL SELECT 'shipments' AS dataset, 'shipment_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(shipment_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(shipment_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT shipment_id) + (count(*) > count(shipment_id))::INT AS distinct_count FROM shipments
UNION ALL SELECT 'shipments' AS dataset, 'order_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(order_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(order_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT order_id) + (count(*) > count(order_id))::INT AS distinct_count FROM shipments
UNION ALL SELECT 'shipments' AS dataset, 'carrier' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(carrier) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(carrier)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT carrier) + (count(*) > count(carrier))::INT AS distinct_count FROM shipments
UNION ALL SELECT 'shipments' AS dataset, 'ship_date' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(ship_date) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(ship_date)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT ship_date) + (count(*) > count(ship_date))::INT AS distinct_count FROM shipments
UNION ALL SELECT 'shipments' AS dataset, 'estimated_delivery' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(estimated_delivery) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(estimated_delivery)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT estimated_delivery) + (count(*) > count(estimated_delivery))::INT AS distinct_count FROM shipments
UNION ALL SELECT 'shipments' AS dataset, 'delivered_date' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(delivered_date) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(delivered_date)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT delivered_date) + (count(*) > count(delivered_date))::INT AS distinct_count FROM shipments
UNION ALL SELECT 'shipments' AS dataset, 'shipping_cost' AS "column", 'double' AS dtype, count(*) AS row_count, count(*) - count(shipping_cost) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(shipping_cost)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT shipping_cost) + (count(*) > count(shipping_cost))::INT AS distinct_count FROM shipments
UNION ALL SELECT 'shipments' AS dataset, 'created_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(created_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(created_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT created_at) + (count(*) > count(created_at))::INT AS distinct_count FROM shipments
UNION ALL SELECT 'shipments' AS dataset, 'updated_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(updated_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(updated_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT updated_at) + (count(*) > count(updated_at))::INT AS distinct_count FROM shipments
UNION ALL SELECT 'order_returns' AS dataset, 'return_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(return_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(return_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT return_id) + (count(*) > count(return_id))::INT AS distinct_count FROM order_returns
UNION ALL SELECT 'order_returns' AS dataset, 'order_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(order_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(order_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT order_id) + (count(*) > count(order_id))::INT AS distinct_count FROM order_returns
UNION ALL SELECT 'order_returns' AS dataset, 'return_date' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(return_date) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(return_date)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT return_date) + (count(*) > count(return_date))::INT AS distinct_count FROM order_returns
UNION ALL SELECT 'order_returns' AS dataset, 'reason' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(reason) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(reason)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT reason) + (count(*) > count(reason))::INT AS distinct_count FROM order_returns
UNION ALL SELECT 'order_returns' AS dataset, 'refund_amount' AS "column", 'double' AS dtype, count(*) AS row_count, count(*) - count(refund_amount) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(refund_amount)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT refund_amount) + (count(*) > count(refund_amount))::INT AS distinct_count FROM order_returns
UNION ALL SELECT 'order_returns' AS dataset, 'status' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(status) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(status)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT status) + (count(*) > count(status))::INT AS distinct_count FROM order_returns
UNION ALL SELECT 'support_cases' AS dataset, 'case_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(case_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(case_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT case_id) + (count(*) > count(case_id))::INT AS distinct_count FROM support_cases
UNION ALL SELECT 'support_cases' AS dataset, 'customer_id' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(customer_id) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(customer_id)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT customer_id) + (count(*) > count(customer_id))::INT AS distinct_count FROM support_cases
UNION ALL SELECT 'support_cases' AS dataset, 'case_type' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(case_type) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(case_type)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT case_type) + (count(*) > count(case_type))::INT AS distinct_count FROM support_cases
UNION ALL SELECT 'support_cases' AS dataset, 'priority' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(priority) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(priority)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT priority) + (count(*) > count(priority))::INT AS distinct_count FROM support_cases
UNION ALL SELECT 'support_cases' AS dataset, 'status' AS "column", 'string' AS dtype, count(*) AS row_count, count(*) - count(status) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(status)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT status) + (count(*) > count(status))::INT AS distinct_count FROM support_cases
UNION ALL SELECT 'support_cases' AS dataset, 'created_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(created_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(created_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT created_at) + (count(*) > count(created_at))::INT AS distinct_count FROM support_cases
UNION ALL SELECT 'support_cases' AS dataset, 'first_response_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(first_response_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(first_response_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT first_response_at) + (count(*) > count(first_response_at))::INT AS distinct_count FROM support_cases
UNION ALL SELECT 'support_cases' AS dataset, 'resolved_at' AS "column", 'timestamp_ntz' AS dtype, count(*) AS row_count, count(*) - count(resolved_at) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(resolved_at)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT resolved_at) + (count(*) > count(resolved_at))::INT AS distinct_count FROM support_cases
UNION ALL SELECT 'support_cases' AS dataset, 'sla_hours' AS "column", 'double' AS dtype, count(*) AS row_count, count(*) - count(sla_hours) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(sla_hours)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT sla_hours) + (count(*) > count(sla_hours))::INT AS distinct_count FROM support_cases
UNION ALL SELECT 'support_cases' AS dataset, 'csat_score' AS "column", 'double' AS dtype, count(*) AS row_count, count(*) - count(csat_score) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(csat_score)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT csat_score) + (count(*) > count(csat_score))::INT AS distinct_count FROM support_cases
