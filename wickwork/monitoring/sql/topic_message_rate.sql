SELECT site, instance, labels.topic, tick, sum(increase) / 60 AS messages_per_second
FROM ${counter_increases}
WHERE metric = 'kafka_topic_partition_current_offset'
GROUP BY ALL
