WITH options AS (
    SELECT 'service' AS filter_name, service AS option_value FROM stored_logs
    UNION SELECT 'environment', environment FROM stored_logs
    UNION SELECT 'log_level', log_level FROM stored_logs
    UNION SELECT 'host', host FROM stored_logs
)
SELECT *, (row_number() OVER (PARTITION BY filter_name ORDER BY option_value))::INT AS place
FROM options
