-- Every column of the three marts: type, nulls, null percentage, distinct values.
WITH so_num AS (
    SELECT *, row_number() OVER () AS _pos FROM shop_orders
), so AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _pos) AS _rn FROM so_num
    ) WHERE _rn = 1
), orders AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS order_date) FROM so
), rev AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month, round(order_total * 100)::BIGINT AS total_c
    FROM orders WHERE status <> 'Cancelled' AND order_date IS NOT NULL
),
lines_num AS (
    SELECT *, row_number() OVER () AS _pos FROM order_lines
), lines AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, product_id, unit_price, quantity ORDER BY _pos) AS _rn FROM lines_num
    ) WHERE _rn = 1
), prods_num AS (
    SELECT *, row_number() OVER () AS _pos FROM products
), prods AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _pos) AS _rn FROM prods_num
    ) WHERE _rn = 1
), items AS (
    SELECT l.order_id, l.product_id, l.quantity, l.unit_price, l.line_total,
           round(l.line_total * 100)::BIGINT AS sales_c,
           l.quantity * round(p.unit_cost * 100)::BIGINT AS cost_c,
           round(l.line_total * 100)::BIGINT - l.quantity * round(p.unit_cost * 100)::BIGINT AS margin_c
    FROM lines l LEFT JOIN prods p ON l.product_id = p.product_id
),
so2_num AS (
    SELECT *, row_number() OVER () AS _pos FROM crm_opportunities
), so2 AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY _pos) AS _rn FROM so2_num
    ) WHERE _rn = 1
), opps AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(close_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(close_date, 1, 10), '%Y-%m-%d')::DATE END AS close_date) FROM so2
),
monthly AS (
    SELECT month, sum(total_c) / 100.0 AS total_revenue, count(DISTINCT order_id) AS total_orders,
           (sum(total_c) / 100.0) / count(DISTINCT order_id) AS aov
    FROM rev GROUP BY month
),
mmargin AS (
    SELECT r.month, sum(i.sales_c) / 100.0 AS sales, sum(i.cost_c) / 100.0 AS cogs,
           sum(i.margin_c) / 100.0 AS gross_margin,
           (sum(i.margin_c) / 100.0) / nullif(sum(i.sales_c) / 100.0, 0) AS gross_margin_pct
    FROM items i JOIN rev r ON i.order_id = r.order_id GROUP BY r.month
),
stages AS (
    SELECT stage, count(*) AS opp_count, sum(round(amount * 100)::BIGINT) / 100.0 AS pipeline_amount,
           avg(probability) AS avg_probability
    FROM opps GROUP BY stage
)
SELECT 'monthly_revenue' AS dataset, 'month' AS "column", 'date' AS dtype, count(*) - count(month) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(month)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT month) + (count(*) > count(month))::INT AS distinct_count FROM monthly
UNION ALL SELECT 'monthly_revenue' AS dataset, 'total_revenue' AS "column", 'double' AS dtype, count(*) - count(total_revenue) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(total_revenue)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT total_revenue) + (count(*) > count(total_revenue))::INT AS distinct_count FROM monthly
UNION ALL SELECT 'monthly_revenue' AS dataset, 'total_orders' AS "column", 'bigint' AS dtype, count(*) - count(total_orders) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(total_orders)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT total_orders) + (count(*) > count(total_orders))::INT AS distinct_count FROM monthly
UNION ALL SELECT 'monthly_revenue' AS dataset, 'aov' AS "column", 'double' AS dtype, count(*) - count(aov) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(aov)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT aov) + (count(*) > count(aov))::INT AS distinct_count FROM monthly
UNION ALL SELECT 'monthly_margin' AS dataset, 'month' AS "column", 'date' AS dtype, count(*) - count(month) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(month)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT month) + (count(*) > count(month))::INT AS distinct_count FROM mmargin
UNION ALL SELECT 'monthly_margin' AS dataset, 'sales' AS "column", 'double' AS dtype, count(*) - count(sales) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(sales)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT sales) + (count(*) > count(sales))::INT AS distinct_count FROM mmargin
UNION ALL SELECT 'monthly_margin' AS dataset, 'cogs' AS "column", 'double' AS dtype, count(*) - count(cogs) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(cogs)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT cogs) + (count(*) > count(cogs))::INT AS distinct_count FROM mmargin
UNION ALL SELECT 'monthly_margin' AS dataset, 'gross_margin' AS "column", 'double' AS dtype, count(*) - count(gross_margin) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(gross_margin)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT gross_margin) + (count(*) > count(gross_margin))::INT AS distinct_count FROM mmargin
UNION ALL SELECT 'monthly_margin' AS dataset, 'gross_margin_pct' AS "column", 'double' AS dtype, count(*) - count(gross_margin_pct) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(gross_margin_pct)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT gross_margin_pct) + (count(*) > count(gross_margin_pct))::INT AS distinct_count FROM mmargin
UNION ALL SELECT 'pipeline_stage' AS dataset, 'stage' AS "column", 'string' AS dtype, count(*) - count(stage) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(stage)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT stage) + (count(*) > count(stage))::INT AS distinct_count FROM stages
UNION ALL SELECT 'pipeline_stage' AS dataset, 'opp_count' AS "column", 'bigint' AS dtype, count(*) - count(opp_count) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(opp_count)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT opp_count) + (count(*) > count(opp_count))::INT AS distinct_count FROM stages
UNION ALL SELECT 'pipeline_stage' AS dataset, 'pipeline_amount' AS "column", 'double' AS dtype, count(*) - count(pipeline_amount) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(pipeline_amount)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT pipeline_amount) + (count(*) > count(pipeline_amount))::INT AS distinct_count FROM stages
UNION ALL SELECT 'pipeline_stage' AS dataset, 'avg_probability' AS "column", 'double' AS dtype, count(*) - count(avg_probability) AS null_count, CASE WHEN count(*) > 0 THEN round_even((count(*) - count(avg_probability)) * 100.0 / count(*), 2) ELSE 0.0 END AS null_pct, count(DISTINCT avg_probability) + (count(*) > count(avg_probability))::INT AS distinct_count FROM stages
