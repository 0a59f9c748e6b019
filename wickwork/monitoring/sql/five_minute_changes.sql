SELECT
    site, instance, metric, labels,
    tick + to_minutes(minutes_later) AS last_tick,
    arg_max(reading, ts) - arg_min(reading, ts) AS change
FROM (SELECT *, unnest(range(5)) AS minutes_later FROM ${usable_samples})
GROUP BY site, job, instance, metric, labels, last_tick
HAVING count(*) >= 2
