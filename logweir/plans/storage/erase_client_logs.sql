WITH marked AS (
    SELECT timestamp::date AS log_date, request_id, message, list_has_any(
        list_append(map_values(attrs), client_ip), ['203.0.113.9', '10.0.0.1', '2001:db8::0:4']
    ) AS direct
    FROM stored_logs
), judged AS (
    SELECT *, direct OR request_id IN (
        SELECT request_id FROM marked WHERE direct AND request_id NOT IN ('', '-')) AS erased
    FROM marked
)
SELECT log_date, count(*) FILTER (direct) AS direct_rows,
       count(*) FILTER (erased AND NOT direct) AS linked_rows, count(*) FILTER (NOT erased) AS kept,
       coalesce(sum(strlen(message)) FILTER (NOT erased), 0)::bigint AS kept_message_bytes
FROM judged
GROUP BY log_date
