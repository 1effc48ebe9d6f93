-- Cases, rated cases and mean satisfaction per case type.
WITH cases_num AS (
    SELECT *, row_number() OVER () AS _pos FROM support_cases
), cases AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY _pos) AS _rn FROM cases_num
    ) WHERE _rn = 1
)
SELECT case_type, count(*) AS cases, count(csat_score) AS rated_cases, avg(csat_score) AS avg_csat
FROM cases GROUP BY case_type
