WITH judged AS (
    SELECT
        site, tick,
        last_value(if(heap_max > 0, 100 * heap_used / heap_max, NULL) IGNORE NULLS) OVER (
            PARTITION BY site ORDER BY tick ROWS 4 PRECEDING
        ) AS alert_value,
        alert_value * (1 - 1e-9) > 85 AS holds
    FROM ${site_minutes}
)
SELECT
    site, tick, alert_value,
    CASE
        WHEN count(*) FILTER (holds) OVER (PARTITION BY site ORDER BY tick ROWS 5 PRECEDING) = 6
            THEN 'firing'
        WHEN holds THEN 'pending'
        ELSE 'normal'
    END AS alert_state
FROM judged
