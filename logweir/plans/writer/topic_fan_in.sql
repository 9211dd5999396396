SELECT topic,
       partition_no,
       count(*) AS deliveries,
       count(DISTINCT offset_no) AS records,
       min(offset_no) AS first_offset,
       max(offset_no) AS last_offset,
       last_offset - first_offset + 1 - records AS skipped_offsets,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM topic_records
GROUP BY topic, partition_no
