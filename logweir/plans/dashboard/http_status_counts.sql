SELECT response_status, count(*) AS logs, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM stored_logs
WHERE response_status > 0
GROUP BY response_status
