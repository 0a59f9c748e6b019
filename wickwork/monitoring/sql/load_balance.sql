WITH rates AS (
    SELECT
        site, run_id, tick,
        max(reading) FILTER (metric = 'spark_streaming_input_rate') AS input_rate,
        max(reading) FILTER (metric = 'spark_streaming_processing_rate') AS processing_rate,
        max(reading) FILTER (metric = 'spark_streaming_latency') AS latency,
        input_rate > processing_rate AS is_behind
    FROM ${metric_minute_readings}
    WHERE run_id IS NOT NULL
    GROUP BY site, run_id, tick
    HAVING is_behind IS NOT NULL
),
stretches AS (
    SELECT
        *,
        tick - to_minutes(row_number() OVER (PARTITION BY site, run_id, is_behind ORDER BY tick))
            AS stretch
    FROM rates
)
SELECT
    * EXCLUDE (stretch),
    count(*) FILTER (is_behind) OVER (PARTITION BY site, run_id, is_behind, stretch ORDER BY tick)
        AS minutes_behind
FROM stretches
