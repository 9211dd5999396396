WITH aged AS (
    SELECT timestamp,
           date_trunc('second', timestamp) + INTERVAL 30 DAY
               <= TIMESTAMPTZ '2025-04-05 09:30:00+00' AS expired
    FROM stored_logs
)
SELECT timestamp::DATE AS log_date,
       count(*) FILTER (expired) AS removed,
       count(*) FILTER (NOT expired) AS kept,
       min(timestamp) FILTER (NOT expired) AS oldest_kept,
       CASE WHEN kept = 0 THEN 'dropped' WHEN removed = 0 THEN 'untouched'
            ELSE 'trimmed' END AS action
FROM aged
GROUP BY log_date
