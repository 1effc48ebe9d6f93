-- Months whose revenue moved more than 10% from the previous month.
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
)
SELECT month, total_revenue, revenue_mom_pct, total_orders, orders_mom_pct, aov
FROM (SELECT *, last_value(total_revenue IGNORE NULLS) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING
                                                                 AND 1 PRECEDING) AS prev FROM trends)
WHERE abs(revenue_mom_pct) > 0.10 OR (prev = 0 AND total_revenue IS NOT NULL AND total_revenue <> 0)
