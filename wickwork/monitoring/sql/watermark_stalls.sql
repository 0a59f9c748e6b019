WITH watermarks AS (
    SELECT site, run_id, tick, max(reading) AS watermark_ms
    FROM ${metric_minute_readings}
    WHERE metric = 'spark_streaming_other' AND label_metric = 'eventTime-watermark'
        AND run_id IS NOT NULL
    GROUP BY site, run_id, tick
),
stretches AS (
    SELECT
        *,
        tick - to_minutes(row_number() OVER (PARTITION BY site, run_id, watermark_ms ORDER BY tick))
            AS stretch
    FROM watermarks
)
SELECT
    site, run_id, min(tick) AS stall_start, max(tick) AS stall_end,
    count(*) - 1 AS stalled_minutes, watermark_ms
FROM stretches
GROUP BY site, run_id, watermark_ms, stretch
HAVING count(*) >= 2
