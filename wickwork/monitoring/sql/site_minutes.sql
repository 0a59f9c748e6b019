WITH readings AS ${metric_minute_readings},
ticks AS (
    SELECT site, unnest(generate_series(min(tick), max(tick), INTERVAL 1 MINUTE)) AS tick
    FROM readings
    GROUP BY site
)
SELECT
    site,
    tick,
    sum(reading) FILTER (metric = 'spark_streaming_input_rate') AS input_rate,
    avg(reading) FILTER (metric = 'spark_streaming_latency') AS latency,
    sum(reading) FILTER (metric = 'jvm_memory_bytes_used' AND area = 'heap') AS heap_used,
    sum(reading) FILTER (metric = 'jvm_memory_bytes_max' AND area = 'heap') AS heap_max
FROM ticks LEFT JOIN readings USING (site, tick)
GROUP BY site, tick
