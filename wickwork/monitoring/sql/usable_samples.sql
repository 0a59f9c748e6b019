SELECT
    site, job, instance, metric, labels, ts,
    date_trunc('minute', ts - INTERVAL 1 MICROSECOND) + INTERVAL 1 MINUTE AS tick,
    max(reading) AS reading
FROM metric_samples
WHERE isfinite(reading)
GROUP BY site, job, instance, metric, labels, ts
