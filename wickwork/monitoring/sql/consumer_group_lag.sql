SELECT
    site, instance, consumergroup, topic, tick, sum(reading) AS total_lag, count(*) AS series_count
FROM ${metric_minute_readings}
WHERE metric = 'kafka_consumergroup_lag'
GROUP BY ALL
