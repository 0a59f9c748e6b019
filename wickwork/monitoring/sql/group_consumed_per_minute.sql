SELECT
    site, instance, labels.consumergroup, labels.topic, last_tick AS tick,
    sum(change) / 5 AS consumed_per_minute
FROM ${five_minute_changes}
WHERE metric = 'kafka_consumergroup_current_offset'
GROUP BY ALL
