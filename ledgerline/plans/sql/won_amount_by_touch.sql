-- Won amounts split evenly over the activities between a deal's creation and its close day.
WITH opp_num AS (
    SELECT *, row_number() OVER () AS _pos FROM crm_opportunities
), opp AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY _pos) AS _rn FROM opp_num
    ) WHERE _rn = 1
), act_num AS (
    SELECT *, row_number() OVER () AS _pos FROM crm_activities
), act AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY _pos) AS _rn FROM act_num
    ) WHERE _rn = 1
), won AS (
    SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(close_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(close_date, 1, 10), '%Y-%m-%d')::DATE END AS close_day FROM opp)
    WHERE stage = 'Closed Won' AND close_day IS NOT NULL AND amount IS NOT NULL
), touches AS (
    SELECT w.opportunity_id, w.amount, a.activity_id, a.activity_type, count(a.activity_id) OVER (PARTITION BY w.opportunity_id) AS n
    FROM won w LEFT JOIN act a
      ON a.account_id = w.account_id AND a.activity_ts >= w.created_at AND a.activity_ts < w.close_day + INTERVAL 1 DAY
)
SELECT activity_type, count(activity_id) AS touches, count(DISTINCT opportunity_id) AS deals,
       sum(amount / greatest(n, 1)) AS credited_amount
FROM touches GROUP BY activity_type
