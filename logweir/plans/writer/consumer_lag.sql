WITH positions AS (
    SELECT group_name, topic, partition_no, next_offset AS committed_offset
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY committed_at DESC, next_offset DESC
    ) = 1
), records_by_group AS (
    SELECT *, unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name
    FROM (SELECT DISTINCT topic, partition_no, offset_no, appended_at FROM topic_records)
)
SELECT group_name, topic, partition_no, committed_offset,
       max(offset_no) + 1 AS end_offset,
       count(*) FILTER (coalesce(offset_no >= committed_offset, true)) AS pending,
       min(appended_at) FILTER (coalesce(offset_no >= committed_offset, true)) AS oldest_pending_at
FROM records_by_group LEFT JOIN positions USING (group_name, topic, partition_no)
GROUP BY ALL
