SELECT timestamp, id, log_level, host, request_id, message
FROM stored_logs
WHERE service = 'quay-edge'
  AND timestamp >= TIMESTAMPTZ '2025-03-16 13:30:00+00'
  AND timestamp < TIMESTAMPTZ '2025-03-23 06:00:00+00'
