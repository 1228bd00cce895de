WITH paused AS (
    SELECT *, epoch_us(requested_at) - lag(epoch_us(requested_at))
        OVER (PARTITION BY visitor_id ORDER BY requested_at) AS pause
    FROM ${distinct_requests}
    WHERE visitor_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60000000)
        OVER (PARTITION BY visitor_id ORDER BY requested_at) AS visit
    FROM paused
)
SELECT visitor_id, min(requested_at) AS session_start, max(requested_at) AS session_end,
       count(*) AS n_requests, count(DISTINCT normalized_key) AS n_keys,
       max(page) FILTER (page >= 0) AS max_page
FROM numbered
GROUP BY visitor_id, visit
