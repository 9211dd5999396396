SELECT ingested_at::DATE AS ingest_date,
       service,
       count(*) AS logs,
       count(*) FILTER (lag_ms < 0) AS ahead,
       count(*) FILTER (lag_ms > 300000) AS late,
       count(*) FILTER (timestamp::DATE < ingested_at::DATE) AS backdated,
       quantile_cont(lag_ms, 0.5) AS p50_lag_ms,
       quantile_cont(lag_ms, 0.99) AS p99_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM (SELECT *, epoch_ms(ingested_at) - epoch_ms(timestamp) AS lag_ms FROM stored_logs)
GROUP BY ALL
