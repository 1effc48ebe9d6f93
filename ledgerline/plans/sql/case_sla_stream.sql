-- Final state of the stream: the same rows as the batch mart over all input.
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
SELECT priority, count(*) AS cases, count_if(sla_met) AS sla_met_cases, count_if(sla_met) / count(*) AS sla_attainment
FROM case_fact GROUP BY priority
