WITH RECURSIVE spans AS MATERIALIZED (${spans}),
rooted AS (
    SELECT s.trace_id, s.span_id, s.span_id AS root_span_id, 0 AS depth,
           s.parent_id IS NOT NULL AND parent.span_id IS NULL AS orphaned
    FROM spans AS s
    LEFT JOIN spans AS parent ON parent.trace_id = s.trace_id AND parent.span_id = s.parent_id
    WHERE parent.span_id IS NULL OR parent.span_id = s.span_id
    UNION ALL
    SELECT s.trace_id, s.span_id, above.root_span_id, above.depth + 1, above.orphaned
    FROM rooted AS above
    JOIN spans AS s ON s.trace_id = above.trace_id AND s.parent_id = above.span_id
    WHERE s.span_id <> s.parent_id
)
SELECT trace_id, span_id, root_span_id, depth, orphaned
FROM spans LEFT JOIN rooted USING (trace_id, span_id)
