WITH arrivals AS (
    SELECT host,
           ingested_at AS silent_from,
           lead(ingested_at) OVER (PARTITION BY host ORDER BY ingested_at) AS next_at
    FROM stored_logs
    WHERE host <> ''
), gaps AS (
    SELECT *, coalesce(next_at, (SELECT max(ingested_at) FROM stored_logs)) AS silent_until
    FROM arrivals
)
SELECT host,
       silent_from,
       silent_until,
       epoch_ms(silent_until) - epoch_ms(silent_from) AS silent_ms,
       next_at IS NULL AS ongoing
FROM gaps
WHERE silent_ms > 6 * 3600 * 1000
