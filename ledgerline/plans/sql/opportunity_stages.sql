-- Opportunity count, amount and mean probability per stage text; first row per opportunity_id.
WITH numbered AS (
    SELECT *, row_number() OVER () AS pos FROM crm_opportunities
), silver AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY pos) AS rn FROM numbered
    ) WHERE rn = 1
)
SELECT stage,
       count(*) AS opp_count,
       sum(round(amount * 100)::BIGINT) / 100.0 AS pipeline_amount,
       avg(probability) AS avg_probability
FROM silver
GROUP BY stage
ORDER BY pipeline_amount DESC NULLS LAST, stage NULLS LAST
