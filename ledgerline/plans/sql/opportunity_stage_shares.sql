-- Stages with value and count shares and weighted amount.
WITH so2_num AS (
    SELECT *, row_number() OVER () AS _pos FROM crm_opportunities
), so2 AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY _pos) AS _rn FROM so2_num
    ) WHERE _rn = 1
), opps AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(close_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(close_date, 1, 10), '%Y-%m-%d')::DATE END AS close_date) FROM so2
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
SELECT * FROM shares
