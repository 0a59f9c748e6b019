WITH states AS (
    SELECT
        *,
        alert_state IS DISTINCT FROM lag(alert_state) OVER (
            PARTITION BY site, rule_name ORDER BY tick
        ) AS changed
    FROM ${alert_states}
)
SELECT
    site,
    rule_name,
    max(tick) AS last_tick,
    arg_max(alert_state, tick) AS alert_state,
    max(tick) FILTER (changed) AS state_since,
    count(*) FILTER (changed AND alert_state = 'firing') AS firings,
    count(*) FILTER (alert_state = 'firing') AS firing_minutes
FROM states
GROUP BY site, rule_name
