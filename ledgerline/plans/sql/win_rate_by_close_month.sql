-- Won and lost deals, won amount and win rate per close month.
WITH so2_num AS (
    SELECT *, row_number() OVER () AS _pos FROM crm_opportunities
), so2 AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY _pos) AS _rn FROM so2_num
    ) WHERE _rn = 1
), opps AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(close_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(close_date, 1, 10), '%Y-%m-%d')::DATE END AS close_date) FROM so2
)
SELECT date_trunc('month', close_date)::DATE AS close_month, count_if(stage = 'Closed Won') AS won,
       count_if(stage = 'Closed Lost') AS lost,
       coalesce(sum(CASE WHEN stage = 'Closed Won' THEN round(amount * 100)::BIGINT END), 0) / 100.0 AS won_amount,
       count_if(stage = 'Closed Won') / count(*) AS win_rate
FROM opps WHERE stage IN ('Closed Won', 'Closed Lost') AND close_date IS NOT NULL
GROUP BY 1
