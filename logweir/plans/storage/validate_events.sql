SELECT batch_no, seq_no, reason,
       coalesce(nullif(${trimmed_level}, ''), 'INFO') AS normal_level,
       count(reason) OVER (PARTITION BY batch_no) = 0 AS batch_valid
FROM (SELECT *, ${first_broken_rule} AS reason FROM event_batches)
