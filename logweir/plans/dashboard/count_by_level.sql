SELECT log_level,
       count(*) AS logs,
       (row_number() OVER (ORDER BY count(*) DESC, log_level))::INT AS place
FROM stored_logs
GROUP BY log_level
