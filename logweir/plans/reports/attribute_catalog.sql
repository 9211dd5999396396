WITH entries AS (
    SELECT service, unnest(map_keys(attrs)) AS attr_key, unnest(map_values(attrs)) AS attr_value
    FROM stored_logs
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY attr_key, attr_value) AS value_logs FROM entries
)
SELECT attr_key,
       count(*) AS logs,
       count(DISTINCT service) AS services,
       count(*) FILTER (attr_value = '') AS empty_values,
       count(DISTINCT attr_value) AS distinct_values,
       first(attr_value ORDER BY value_logs DESC, attr_value) AS top_value,
       max(value_logs) AS top_value_logs
FROM counted
GROUP BY attr_key
