-- Recorded SLA hours against the priority table.
WITH cases_num AS (
    SELECT *, row_number() OVER () AS _pos FROM support_cases
), cases AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY _pos) AS _rn FROM cases_num
    ) WHERE _rn = 1
)
SELECT case_id, priority, sla_hours, expected_sla_hours, coalesce(sla_hours = expected_sla_hours, false) AS matches
FROM (SELECT *, CASE priority WHEN 'Low' THEN 72 WHEN 'Medium' THEN 48 WHEN 'High' THEN 24 WHEN 'Critical' THEN 6
                END::DOUBLE AS expected_sla_hours FROM cases)
