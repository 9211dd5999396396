SELECT v.view_id, l.*
FROM dashboard_views AS v
JOIN stored_logs AS l
  ON l.timestamp >= coalesce(v.time_from, v.time_to - INTERVAL 1 HOUR) AND l.timestamp < v.time_to
WHERE regexp_matches(l.service, coalesce(v.service_pattern, ''))
  AND regexp_matches(l.environment, coalesce(v.environment_pattern, ''))
  AND regexp_matches(l.log_level, coalesce(v.log_level_pattern, ''))
  AND regexp_matches(l.host, coalesce(v.host_pattern, ''))
  AND contains(lower(l.message), lower(coalesce(v.search_text, '')))
