-- Won deals, amount and average contract value per account tier.
WITH so2_num AS (
    SELECT *, row_number() OVER () AS _pos FROM crm_opportunities
), so2 AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY _pos) AS _rn FROM so2_num
    ) WHERE _rn = 1
), opps AS (
    SELECT * REPLACE (CASE WHEN regexp_full_match(close_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(close_date, 1, 10), '%Y-%m-%d')::DATE END AS close_date) FROM so2
),
acc_num AS (
    SELECT *, row_number() OVER () AS _pos FROM crm_accounts
), acc AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _pos) AS _rn FROM acc_num
    ) WHERE _rn = 1
)
SELECT a.tier, count(*) AS won_deals, sum(round(o.amount * 100)::BIGINT) / 100.0 AS won_amount, avg(o.amount) AS avg_contract_value
FROM opps o LEFT JOIN acc a ON o.account_id = a.account_id
WHERE o.stage = 'Closed Won'
GROUP BY a.tier
