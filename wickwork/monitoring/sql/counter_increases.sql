SELECT
    site, instance, metric, labels, tick,
    if(reading < lag(reading) OVER series, reading, reading - lag(reading) OVER series) AS increase
FROM ${usable_samples}
WINDOW series AS (PARTITION BY site, job, instance, metric, labels ORDER BY ts)
QUALIFY lag(ts) OVER series >= ts - INTERVAL 60 SECOND
