SELECT
    topic,
    partition_no,
    lag(log_offset) OVER records + 1 AS first_missing,
    log_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_offsets,
    lag(appended_at) OVER records AS appended_before,
    appended_at AS appended_after
FROM trade_frames
WINDOW records AS (PARTITION BY topic, partition_no ORDER BY log_offset)
QUALIFY missing_offsets > 0
