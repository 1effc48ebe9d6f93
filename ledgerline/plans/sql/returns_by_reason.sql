-- Per return reason: returns, share, refunded returns and amount, denials.
WITH s_num AS (
    SELECT *, row_number() OVER () AS _pos FROM order_returns
), s AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY return_id ORDER BY _pos) AS _rn FROM s_num
    ) WHERE _rn = 1
)
SELECT reason, count(*) AS returns, count(*) / sum(count(*)) OVER () AS return_share,
       count_if(status = 'Refunded') AS refunded_returns,
       coalesce(sum(CASE WHEN status = 'Refunded' THEN round(refund_amount * 100)::BIGINT END), 0) / 100.0 AS refunded_amount,
       count_if(status = 'Denied') AS denied_returns
FROM s GROUP BY reason
