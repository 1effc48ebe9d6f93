-- Per payment month: payments, amounts by status, failure share and retries.
WITH s_num AS (
    SELECT *, row_number() OVER () AS _pos FROM payments
), s AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY _pos) AS _rn FROM s_num
    ) WHERE _rn = 1
)
SELECT date_trunc('month', pd)::DATE AS month, count(*) AS payments,
       coalesce(sum(CASE WHEN status = 'Succeeded' THEN round(amount * 100)::BIGINT END), 0) / 100.0 AS succeeded_amount,
       coalesce(sum(CASE WHEN status = 'Failed' THEN round(amount * 100)::BIGINT END), 0) / 100.0 AS failed_amount,
       coalesce(sum(CASE WHEN status = 'Pending' THEN round(amount * 100)::BIGINT END), 0) / 100.0 AS pending_amount,
       count_if(status = 'Failed') AS failed_payments, count_if(status = 'Failed') / count(*) AS failed_share,
       count_if(payment_id LIKE '%-R1') AS retries
FROM (SELECT *, CASE WHEN regexp_full_match(payment_date, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?') THEN try_strptime(substr(payment_date, 1, 10), '%Y-%m-%d')::DATE END AS pd FROM s) WHERE pd IS NOT NULL
GROUP BY 1
