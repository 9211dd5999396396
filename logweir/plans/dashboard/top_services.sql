SELECT (row_number() OVER (ORDER BY count(*) DESC, service))::INT AS place,
       service,
       count(*) AS logs
FROM stored_logs
GROUP BY service
QUALIFY place <= 10
