WITH heap AS (
    SELECT
        site, instance, tick,
        sum(reading) FILTER (metric = 'jvm_memory_bytes_used') AS heap_used,
        sum(reading) FILTER (metric = 'jvm_memory_bytes_max') AS heap_max,
        if(heap_max > 0, 100 * heap_used / heap_max, NULL) AS heap_percent
    FROM ${metric_minute_readings}
    WHERE area = 'heap'
    GROUP BY site, instance, tick
    HAVING heap_used IS NOT NULL
),
collections AS (
    SELECT site, instance, tick, sum(increase) / 60 AS gc_share
    FROM ${counter_increases}
    WHERE metric = 'jvm_gc_collection_seconds_sum'
    GROUP BY site, instance, tick
)
SELECT
    *,
    coalesce(heap_percent * (1 - 1e-9) > 85, false) AS heap_warning,
    coalesce(gc_share * (1 - 1e-9) > 0.1, false) AS gc_warning
FROM heap LEFT JOIN collections USING (site, instance, tick)
