SELECT * EXCLUDE (entries)
FROM (
    SELECT * EXCLUDE (attrs, ingested_at),
           list_sort(map_entries(attrs)) AS entries,
           ${attrs_as_text} AS attrs_text,
           min(ingested_at) AS ingested_at,
           count(*) AS copies
    FROM stored_logs
    GROUP BY ALL
)
