WITH samples AS (SELECT *, max(ts) OVER (PARTITION BY site) AS site_seen FROM ${usable_samples})
SELECT
    site,
    labels.run_id,
    min(ts) AS first_seen,
    max(ts) AS last_seen,
    if(last_seen >= max(site_seen) - INTERVAL 60 SECOND, 'active', 'stopped') AS run_status,
    last(reading ORDER BY ts, reading) FILTER (metric = 'spark_streaming_input_rate')
        AS input_rate,
    last(reading ORDER BY ts, reading) FILTER (metric = 'spark_streaming_processing_rate')
        AS processing_rate,
    last(reading ORDER BY ts, reading) FILTER (metric = 'spark_streaming_latency') AS latency,
    last(reading ORDER BY ts, reading) FILTER (metric = 'spark_streaming_state_rows_total')
        AS state_rows_total
FROM samples
WHERE starts_with(metric, 'spark_streaming_') AND labels.run_id IS NOT NULL
GROUP BY site, labels.run_id
