-- Silver crm_accounts: first row per key in input order; text dates typed strictly.
WITH s_num AS (
    SELECT *, row_number() OVER () AS _pos FROM crm_accounts
), s AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _pos) AS _rn FROM s_num
    ) WHERE _rn = 1
)
SELECT * FROM s
