-- Support case fact with the SLA flag.
WITH cases_num AS (
    SELECT *, row_number() OVER () AS _pos FROM support_cases
), cases AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY _pos) AS _rn FROM cases_num
    ) WHERE _rn = 1
), case_fact AS (
    SELECT *, coalesce((epoch(first_response_at) - epoch(created_at)) / 3600.0 <= sla_hours, false) AS sla_met
    FROM cases
)
SELECT case_id, customer_id, (year(created_at::DATE) * 10000 + month(created_at::DATE) * 100 + day(created_at::DATE))::BIGINT AS created_date_key, case_type, priority, status,
       sla_hours, sla_met, csat_score
FROM case_fact
