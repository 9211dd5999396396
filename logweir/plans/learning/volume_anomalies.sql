WITH counts AS (
    SELECT service, date_trunc('hour', timestamp) AS bucket, count(*) AS logs
    FROM stored_logs
    GROUP BY ALL
), calendar AS (
    SELECT service, TIMESTAMPTZ '2025-03-01 00:00:00+00' + to_hours(unnest(range(35 * 24))) AS bucket
    FROM (
        SELECT DISTINCT service FROM counts
        WHERE bucket::DATE BETWEEN DATE '2025-03-01' AND DATE '2025-03-28'
    )
), hours AS (
    SELECT service, bucket, hour(bucket) AS hour_of_day, coalesce(logs, 0) AS logs,
           bucket::DATE >= DATE '2025-03-29' AS is_scored
    FROM calendar LEFT JOIN counts USING (service, bucket)
), baselines AS (
    SELECT service, hour_of_day, avg(logs) AS expected, greatest(stddev_pop(logs), 1) AS spread
    FROM hours
    WHERE NOT is_scored
    GROUP BY ALL
)
SELECT service, bucket, logs, expected, spread, (logs - expected) / spread AS score
FROM hours JOIN baselines USING (service, hour_of_day)
WHERE is_scored AND abs(round(score, 6)) >= 3
