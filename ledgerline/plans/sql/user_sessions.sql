-- Visits: events of a user with no pause of over six hours between them.
WITH ev_num AS (
    SELECT *, row_number() OVER () AS _pos FROM events
), ev AS (
    SELECT * EXCLUDE (_pos, _rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY _pos) AS _rn FROM ev_num
    ) WHERE _rn = 1
), marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 6 HOUR, TRUE) AS fresh
    FROM ev WHERE ts IS NOT NULL AND user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
    SELECT *, sum(fresh::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases, epoch_us(max(ts) - min(ts)) / 1e6 AS duration_seconds
FROM numbered GROUP BY user_id, visit
