-- Rows per sheet of the analysis bundle.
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
trends AS (
    SELECT month, total_revenue, total_orders, aov,
           CASE WHEN total_revenue IS NOT NULL AND last_value(total_revenue IGNORE NULLS) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <> 0 THEN total_revenue / last_value(total_revenue IGNORE NULLS) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 END AS revenue_mom_pct,
           CASE WHEN total_orders::DOUBLE IS NOT NULL AND last_value(total_orders::DOUBLE IGNORE NULLS) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <> 0 THEN total_orders::DOUBLE / last_value(total_orders::DOUBLE IGNORE NULLS) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 END AS orders_mom_pct,
           CASE WHEN aov IS NOT NULL AND last_value(aov IGNORE NULLS) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <> 0 THEN aov / last_value(aov IGNORE NULLS) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 END AS aov_mom_pct,
           avg(total_revenue) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS revenue_3m_rolling,
           avg(total_orders) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS orders_3m_rolling,
           avg(aov) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS aov_3m_rolling,
           total_revenue / nullif(first_value(total_revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) * 100 AS revenue_index_100,
           total_orders::DOUBLE / nullif(first_value(total_orders::DOUBLE) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) * 100 AS orders_index_100
    FROM monthly
),
mmargin AS (
    SELECT r.month, sum(i.sales_c) / 100.0 AS sales, sum(i.cost_c) / 100.0 AS cogs,
           sum(i.margin_c) / 100.0 AS gross_margin,
           (sum(i.margin_c) / 100.0) / nullif(sum(i.sales_c) / 100.0, 0) AS gross_margin_pct
    FROM items i JOIN rev r ON i.order_id = r.order_id GROUP BY r.month
),
banded AS (
    SELECT month, sales, cogs, gross_margin, gross_margin_pct,
           CASE WHEN gross_margin_pct IS NOT NULL AND last_value(gross_margin_pct IGNORE NULLS) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <> 0 THEN gross_margin_pct / last_value(gross_margin_pct IGNORE NULLS) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 END AS margin_mom_pct,
           avg(gross_margin_pct) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS margin_3m_rolling,
           avg(gross_margin_pct) OVER () - stddev_samp(gross_margin_pct) OVER () AS margin_lower_band,
           avg(gross_margin_pct) OVER () + stddev_samp(gross_margin_pct) OVER () AS margin_upper_band
    FROM mmargin
), bands AS (
    SELECT *, CASE WHEN gross_margin_pct < margin_lower_band THEN 'Below Expected Range'
                   WHEN gross_margin_pct > margin_upper_band THEN 'Above Expected Range'
                   ELSE 'Within Expected Range' END AS margin_status
    FROM banded
),
stages AS (
    SELECT stage, count(*) AS opp_count, sum(round(amount * 100)::BIGINT) / 100.0 AS pipeline_amount,
           avg(probability) AS avg_probability
    FROM opps GROUP BY stage
),
shares AS (
    SELECT stage, opp_count, pipeline_amount, avg_probability,
           pipeline_amount / nullif(sum(pipeline_amount) OVER (), 0) AS pipeline_share_pct,
           opp_count / nullif(sum(opp_count) OVER (), 0) AS opp_share_pct,
           pipeline_amount * avg_probability / 100.0 AS weighted_pipeline_amount
    FROM stages
)
SELECT 'data_quality_profile' AS sheet, 13::BIGINT AS row_count
UNION ALL SELECT 'schema_check', 3
UNION ALL SELECT 'monthly_revenue', (SELECT count(*) FROM trends)
UNION ALL SELECT 'monthly_margin', (SELECT count(*) FROM bands)
UNION ALL SELECT 'pipeline_stage', (SELECT count(*) FROM shares)
UNION ALL SELECT 'revenue_alerts', (SELECT count(*) FROM (
    SELECT *, last_value(total_revenue IGNORE NULLS) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING
                                                           AND 1 PRECEDING) AS prev FROM trends)
    WHERE abs(revenue_mom_pct) > 0.10 OR (prev = 0 AND total_revenue IS NOT NULL AND total_revenue <> 0))
UNION ALL SELECT 'margin_alerts', (SELECT count(*) FROM bands WHERE margin_status <> 'Within Expected Range')
UNION ALL SELECT 'pipeline_alerts', (SELECT count(*) FROM shares WHERE pipeline_share_pct > 0.35)
