SELECT site, instance, labels.topic, last_tick AS tick, sum(change) / 5 AS messages_per_minute
FROM ${five_minute_changes}
WHERE metric = 'kafka_topic_partition_current_offset'
GROUP BY ALL
