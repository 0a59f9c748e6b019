SELECT
    topic, partition_no, count(*) AS records,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    last_offset - first_offset + 1 - records AS missing_offsets
FROM trade_frames
GROUP BY topic, partition_no
