-- Case volume, share, open backlog and critical cases per case type.
WITH cases_num AS (
    SELECT *, row_number() OVER () AS _pos FROM support_cases
), cases AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY _pos) AS _rn FROM cases_num
    ) WHERE _rn = 1
)
SELECT case_type, count(*) AS cases, count(*) / sum(count(*)) OVER () AS case_share,
       count_if(status IN ('New', 'Open', 'Pending')) AS open_cases, count_if(priority = 'Critical') AS critical_cases
FROM cases GROUP BY case_type
