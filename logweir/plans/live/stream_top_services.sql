SELECT log_date,
       (row_number() OVER (PARTITION BY log_date ORDER BY logs DESC, service))::INT AS place,
       service,
       logs
FROM (SELECT timestamp::DATE AS log_date, service, count(*) AS logs FROM stored_logs GROUP BY ALL)
QUALIFY place <= 10
