WITH rates AS (
    SELECT client_ip,
           timestamp,
           response_status,
           count(*) OVER (
               PARTITION BY client_ip ORDER BY epoch_us(timestamp) RANGE 59999999 PRECEDING
           ) AS rate
    FROM stored_logs
    WHERE client_ip <> '' AND response_status > 0
)
SELECT client_ip,
       count(*) AS requests,
       count(*) FILTER (response_status IN (401, 403, 429)) AS refused,
       max(rate) AS peak_requests,
       first(timestamp ORDER BY rate DESC, timestamp) AS peak_at
FROM rates
GROUP BY client_ip
