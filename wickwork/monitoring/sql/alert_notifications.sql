WITH steps AS (
    SELECT
        *,
        alert_state = 'firing' AS fires,
        lag(fires, 1, false) OVER (PARTITION BY site, rule_name ORDER BY tick) AS fired
    FROM ${alert_states}
),
episodes AS (
    SELECT
        *,
        max(tick) FILTER (fires AND NOT fired) OVER (PARTITION BY site, rule_name ORDER BY tick)
            AS firing_since
    FROM steps
)
SELECT
    site, rule_name, tick,
    CASE
        WHEN fires AND NOT fired THEN 'firing'
        WHEN fires AND date_diff('minute', firing_since, tick) % 240 = 0 THEN 'reminder'
        WHEN fired AND NOT fires THEN 'resolved'
    END AS notice,
    severity, firing_since
FROM episodes
WHERE notice IS NOT NULL
