WITH sizes AS (
    SELECT
        site, run_id, tick,
        max(reading) FILTER (metric = 'spark_streaming_state_rows_total') AS state_rows,
        max(reading) FILTER (metric = 'spark_streaming_state_used_bytes') AS state_bytes
    FROM ${metric_minute_readings}
    WHERE run_id IS NOT NULL
    GROUP BY site, run_id, tick
    HAVING state_rows IS NOT NULL AND state_bytes IS NOT NULL
),
steps AS (
    SELECT
        *,
        lag(tick) OVER run = tick - INTERVAL 1 MINUTE
            AND state_rows > lag(state_rows) OVER run
            AND state_bytes > lag(state_bytes) OVER run AS rises
    FROM sizes
    WINDOW run AS (PARTITION BY site, run_id ORDER BY tick)
)
SELECT
    site, run_id, tick, state_rows, state_bytes,
    if(state_rows > 0, state_bytes / state_rows, NULL) AS bytes_per_row,
    date_diff(
        'minute',
        max(tick) FILTER (rises IS NOT TRUE) OVER (PARTITION BY site, run_id ORDER BY tick),
        tick
    ) AS rising_minutes
FROM steps
