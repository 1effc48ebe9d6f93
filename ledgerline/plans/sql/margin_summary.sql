-- One-row summary of monthly margin.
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
msum AS (
    SELECT avg(gross_margin_pct) AS avg_margin_pct, stddev_samp(gross_margin_pct) AS margin_std_dev,
           max(gross_margin_pct) AS max_margin_pct, min(gross_margin_pct) AS min_margin_pct,
           count_if(margin_status = 'Below Expected Range') AS months_below_expected,
           count_if(margin_status = 'Above Expected Range') AS months_above_expected
    FROM bands
)
SELECT * FROM msum
